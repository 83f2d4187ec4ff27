-- uses: paired_ticks
SELECT mmsi_a, mmsi_b, ts_a, ts AS cpa_ts, sep_m AS cpa_sep_m, lat_a AS cpa_lat, lon_a AS cpa_lon
FROM paired_ticks
QUALIFY row_number() OVER (PARTITION BY mmsi_a, mmsi_b, ts_a ORDER BY sep_m NULLS LAST, ts) = 1
