-- uses: ranked_encounters
SELECT place::INT AS sep_rank, mmsi_a, name_a, mmsi_b, name_b, ts_a, ts_b, round(sep_m, 1) AS sep_m
FROM ranked_encounters
WHERE place <= 100
