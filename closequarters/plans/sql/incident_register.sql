-- uses: encounter_episodes, reconstruct_encounters
SELECT e.mmsi_a, e.mmsi_b, start_ts, end_ts, encounters, closest_ts, e.sep_m, sharp_turn, name_a,
  name_b, refinable, cpa_ts, cpa_sep_m, cpa_lat, cpa_lon, min_sog_delta_a, min_sog_delta_b
FROM encounter_episodes e
JOIN reconstruct_encounters c ON c.mmsi_a = e.mmsi_a AND c.mmsi_b = e.mmsi_b AND ts_a = closest_ts
