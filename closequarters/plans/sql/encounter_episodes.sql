-- uses: ranked_encounters
WITH times AS (
  SELECT *, lag(ts_a) OVER (PARTITION BY mmsi_a, mmsi_b ORDER BY ts_a) AS prev_ts
  FROM (SELECT DISTINCT mmsi_a, mmsi_b, ts_a FROM ranked_encounters)
), numbered AS (
  SELECT *, count(*) FILTER (seconds(prev_ts, ts_a) > 600)
    OVER (PARTITION BY mmsi_a, mmsi_b ORDER BY ts_a) AS episode
  FROM times
)
SELECT mmsi_a, mmsi_b, min(ts_a) AS start_ts, max(ts_a) AS end_ts, count(*) AS encounters,
  arg_min(ts_a, place) AS closest_ts, min(e.sep_m) AS sep_m, arg_min(lat_a, place) AS lat,
  arg_min(lon_a, place) AS lon, bool_or(cog_anomaly_detected) AS sharp_turn
FROM ranked_encounters e JOIN numbered USING (mmsi_a, mmsi_b, ts_a)
GROUP BY mmsi_a, mmsi_b, episode
