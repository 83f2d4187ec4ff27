-- uses: fix_pairs
SELECT band_m, crossing_deg, combined_sog, hull_margin_m, count(mmsi_a) AS encounters,
  count(DISTINCT (mmsi_a, mmsi_b)) FILTER (mmsi_a IS NOT NULL) AS vessel_pairs,
  count(*) FILTER (cog_anomaly_detected) AS flagged
FROM (
  FROM unnest([150, 300, 600]) b(band_m), unnest([20, 36, 60]) c(crossing_deg),
    unnest([10, 14, 18]) s(combined_sog), unnest([0, 50, 100]) h(hull_margin_m)
)
LEFT JOIN (FROM fix_pairs WHERE same_minute AND roles AND lat_apart < 0.01)
  ON lat_apart <= band_m / 111132 AND lon_apart <= band_m / (111132 * cos(radians(55.225)))
  AND abs(hdg_a - hdg_b) > crossing_deg AND abs(hdg_a - hdg_b) < 360 - crossing_deg
  AND sog_a + sog_b >= combined_sog AND sep_m <= (len_a + len_b) / 2 + hull_margin_m
GROUP BY ALL
