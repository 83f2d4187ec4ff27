-- uses: case_fixes
SELECT mmsi_a, mmsi_b, ts_a, side, count(*) AS fixes, count(DISTINCT ts) AS distinct_times,
  min(ts) AS first_ts, arg_min(lat, seq) AS first_lat, arg_min(lon, seq) AS first_lon,
  max(ts) AS last_ts, arg_max(lat, seq) AS last_lat, arg_max(lon, seq) AS last_lon,
  min(sog_delta) AS min_sog_delta, max(seconds(prev_ts, ts)) AS longest_gap_s,
  min(count(*)) OVER (PARTITION BY mmsi_a, mmsi_b, ts_a) > 1 AS refinable
FROM case_fixes
GROUP BY mmsi_a, mmsi_b, ts_a, side
