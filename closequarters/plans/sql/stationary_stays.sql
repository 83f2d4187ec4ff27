-- uses: track_steps, usable_areas
WITH stays AS (
  SELECT mmsi, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS points,
    avg(s.lat) AS lat, avg(s.lon) AS lon
  FROM (
    SELECT *, count(*) FILTER (sog >= 0.5 OR elapsed_s > 600)
      OVER (PARTITION BY mmsi ORDER BY ts) AS run
    FROM track_steps
  ) s
  WHERE sog < 0.5
  GROUP BY mmsi, run
  HAVING seconds(start_ts, end_ts) >= 600
)
SELECT stays.*, first(a.area_id ORDER BY radius_m, a.area_id) AS area_id
FROM stays
LEFT JOIN usable_areas a ON area_kind IN ('harbour', 'anchorage')
  AND abs(lat - center_lat) <= lat_reach AND abs(lon - center_lon) <= lon_reach
  AND great_circle_m(center_lat, center_lon, lat, lon) <= radius_m
GROUP BY ALL
