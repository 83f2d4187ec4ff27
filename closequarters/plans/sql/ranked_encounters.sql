-- uses: fix_pairs
SELECT *, row_number() OVER (
    ORDER BY sep_m, mmsi_a, mmsi_b, ts_a, ts_b, max_observed_cog_delta DESC,
      name_a NULLS FIRST, lat_a, lon_a, sog_a, hdg_a, len_a,
      name_b NULLS FIRST, lat_b, lon_b, sog_b, hdg_b, len_b
  ) AS place
FROM fix_pairs
WHERE same_minute AND in_band AND crossing AND at_speed AND roles AND hull
