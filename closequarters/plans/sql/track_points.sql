-- uses: ordered_fixes
SELECT mmsi, ts,
  CASE WHEN min(f.lat) = max(f.lat) THEN min(f.lat) ELSE avg(f.lat) END AS lat,
  CASE WHEN min(f.lon) = max(f.lon) THEN min(f.lon) ELSE avg(f.lon) END AS lon,
  first(f.sog ORDER BY place) AS sog, first(f.cog ORDER BY place) AS cog, count(*) AS fixes
FROM ordered_fixes f
GROUP BY mmsi, ts
