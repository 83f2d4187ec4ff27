-- uses: ranked_encounters
SELECT mmsi_a, name_a, mmsi_b, name_b, ts_a, ts_b, round(sep_m, 1) AS sep_m
FROM ranked_encounters
ORDER BY place
