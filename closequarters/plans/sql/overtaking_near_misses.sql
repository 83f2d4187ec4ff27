-- uses: fix_pairs
SELECT mmsi_a, mmsi_b, minute_ts, count(*) OVER pair_minute AS fix_pairs,
  ts_a, ts_b, sog_a, sog_b, sep_m,
  CASE WHEN sog_a > sog_b THEN mmsi_a WHEN sog_a < sog_b THEN mmsi_b END AS faster_mmsi
FROM fix_pairs
WHERE same_minute AND in_band AND at_speed AND hull AND NOT crossing
WINDOW pair_minute AS (PARTITION BY mmsi_a, mmsi_b, minute_ts)
QUALIFY row_number() OVER (pair_minute ORDER BY sep_m, ts_a, ts_b, sog_a, sog_b) = 1
