-- uses: track_steps
SELECT mmsi, min(ts) AS start_ts, max(ts) AS end_ts,
  arg_min(lat, ts) AS start_lat, arg_min(lon, ts) AS start_lon,
  arg_max(lat, ts) AS end_lat, arg_max(lon, ts) AS end_lon, count(*) AS points,
  coalesce(sum(step_m) FILTER (elapsed_s <= 1800), 0) AS distance_m,
  avg(sog) AS mean_sog, max(sog) AS max_sog
FROM (
  SELECT *, count(*) FILTER (elapsed_s > 1800) OVER (PARTITION BY mmsi ORDER BY ts) AS voyage
  FROM track_steps
)
GROUP BY mmsi, voyage
