-- uses: ranked_encounters
SELECT mmsi_a, name_a, ts_a, lat_a, lon_a, sog_a, hdg_a, len_a,
  mmsi_b, name_b, ts_b, lat_b, lon_b, sog_b, hdg_b, len_b,
  sep_m, cog_anomaly_detected, max_observed_cog_delta
FROM ranked_encounters
