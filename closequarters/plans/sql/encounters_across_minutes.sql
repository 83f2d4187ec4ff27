-- uses: fix_pairs
SELECT mmsi_a, mmsi_b, ts_a, ts_b, sep_m, cog_anomaly_detected, same_minute
FROM fix_pairs
WHERE abs(seconds(ts_a, ts_b)) < 60 AND in_band AND crossing AND at_speed AND roles AND hull
