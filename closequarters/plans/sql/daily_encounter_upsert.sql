-- uses: ranked_encounters
SELECT mmsi_a, mmsi_b, minute_ts, count(*) AS encounters, min(sep_m) AS min_sep_m,
  bool_or(cog_anomaly_detected) AS sharp_turn, min(known) AS first_known, max(known) AS last_known
FROM ranked_encounters
GROUP BY ALL
