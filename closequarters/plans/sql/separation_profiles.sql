-- uses: paired_ticks
SELECT mmsi_a, mmsi_b, ts_a, ts, sep_m, sep_m <= 60 AS within_limit, held FROM paired_ticks
