-- reports: completed_reports
-- uses: ranked_encounters
SELECT mmsi_a, mmsi_b, ts_a, ts_b, name_a, name_b, type_a, type_b, len_a, len_b, sep_m
FROM ranked_encounters
