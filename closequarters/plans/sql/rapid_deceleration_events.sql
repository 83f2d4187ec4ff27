-- uses: track_points
SELECT p.mmsi, p.ts, p.lat, p.lon, p.sog, first(e.ts ORDER BY e.sog DESC, e.ts DESC) AS peak_ts,
  max(e.sog) AS peak_sog, max(e.sog) - p.sog AS lost_kn
FROM (SELECT *, ts - to_seconds(unnest(range(1, 61))) AS earlier FROM track_points) p
JOIN track_points e ON e.mmsi = p.mmsi AND e.ts = p.earlier
GROUP BY p.mmsi, p.ts, p.lat, p.lon, p.sog
HAVING lost_kn >= 3
