-- uses: separation_profiles
SELECT mmsi_a, mmsi_b, ts_a, min(ts) AS from_ts, max(ts) AS to_ts, count(*) AS ticks,
  count(*) FILTER (held) AS held_ticks, min(sep_m) AS min_sep_m
FROM (
  SELECT *, count(*) FILTER (within_limit IS NOT TRUE)
    OVER (PARTITION BY mmsi_a, mmsi_b, ts_a ORDER BY ts) AS run
  FROM separation_profiles
)
WHERE within_limit
GROUP BY mmsi_a, mmsi_b, ts_a, run
