-- uses: encounter_episodes, reconstruct_encounters
SELECT row_number() OVER (ORDER BY cpa_sep_m, e.mmsi_a, e.mmsi_b, start_ts) AS cpa_rank,
  row_number() OVER (ORDER BY e.sep_m, e.mmsi_a, e.mmsi_b, start_ts) AS raw_rank,
  e.mmsi_a, e.mmsi_b, start_ts, e.sep_m, cpa_ts, cpa_sep_m, refinable
FROM encounter_episodes e
JOIN reconstruct_encounters r ON r.mmsi_a = e.mmsi_a AND r.mmsi_b = e.mmsi_b AND ts_a = closest_ts
QUALIFY cpa_rank <= 100
