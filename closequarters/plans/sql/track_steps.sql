-- uses: track_points
SELECT *, seconds(prev.ts, ts) AS elapsed_s, great_circle_m(prev.lat, prev.lon, lat, lon) AS step_m
FROM (
  SELECT *, lag(p) OVER track AS prev, lead(p) OVER track AS next
  FROM track_points p
  WINDOW track AS (PARTITION BY mmsi ORDER BY ts)
)
