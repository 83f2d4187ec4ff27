-- uses: cases, closest_ticks, encounter_track_summaries
SELECT mmsi_a, mmsi_b, ts_a, name_a, name_b, sep_m,
  coalesce(t.cpa_ts, ts_a) AS cpa_ts, coalesce(t.cpa_sep_m, sep_m) AS cpa_sep_m,
  coalesce(t.cpa_lat, lat_a) AS cpa_lat, coalesce(t.cpa_lon, lon_a) AS cpa_lon,
  a.min_sog_delta AS min_sog_delta_a, b.min_sog_delta AS min_sog_delta_b,
  max_observed_cog_delta, cog_anomaly_detected, a.refinable
FROM cases
JOIN (FROM encounter_track_summaries WHERE side = 'a') a USING (mmsi_a, mmsi_b, ts_a)
JOIN (FROM encounter_track_summaries WHERE side = 'b') b USING (mmsi_a, mmsi_b, ts_a)
LEFT JOIN closest_ticks t USING (mmsi_a, mmsi_b, ts_a)
