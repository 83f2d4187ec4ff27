-- uses: fix_pairs
SELECT mmsi_a, mmsi_b, ts_a, ts_b, type_a, type_b, sep_m, cog_anomaly_detected, NOT roles AS added
FROM fix_pairs
WHERE same_minute AND in_band AND crossing AND at_speed AND hull
  AND (roles OR contains(lower(type_b), 'cargo')
    AND regexp_matches(lower(type_a), 'tug|towing|craft|work|service|other|unknown'))
