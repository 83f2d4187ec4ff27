-- uses: fix_pairs
SELECT mmsi_a, mmsi_b, minute_ts, count(*) AS fix_pairs, min(sep_m) AS min_sep_m,
  min(least(sog_a, sog_b)) AS min_sog
FROM fix_pairs
WHERE same_minute AND in_band
GROUP BY ALL
