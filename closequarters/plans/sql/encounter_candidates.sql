-- uses: fix_pairs
SELECT mmsi_a, name_a, ts_a, lat_a, lon_a, sog_a, hdg_a, len_a, cog_delta_a,
  mmsi_b, name_b, ts_b, lat_b, lon_b, sog_b, hdg_b, len_b, cog_delta_b
FROM fix_pairs
WHERE same_minute AND in_band AND crossing AND at_speed AND roles
