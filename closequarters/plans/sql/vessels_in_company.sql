-- uses: proximity_pairs
WITH marked AS (
  SELECT *, lag(minute_ts) OVER (PARTITION BY mmsi_a, mmsi_b ORDER BY minute_ts) AS prev_ts
  FROM proximity_pairs
  WHERE min_sog >= 2
), numbered AS (
  SELECT *, count(*) FILTER (seconds(prev_ts, minute_ts) > 180)
    OVER (PARTITION BY mmsi_a, mmsi_b ORDER BY minute_ts) AS spell
  FROM marked
)
SELECT mmsi_a, mmsi_b, min(minute_ts) AS start_ts, max(minute_ts) AS end_ts,
  count(*) AS close_minutes, min(n.min_sep_m) AS min_sep_m, avg(n.min_sep_m) AS mean_sep_m
FROM numbered n
GROUP BY mmsi_a, mmsi_b, spell
HAVING seconds(start_ts, end_ts) >= 600
