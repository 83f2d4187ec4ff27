-- uses: reconstruct_encounters, case_fixes
SELECT mmsi_a, mmsi_b, ts_a,
  coalesce(nullif(name_a, ''), 'MMSI ' || mmsi_a) AS label_a,
  coalesce(nullif(name_b, ''), 'MMSI ' || mmsi_b) AS label_b,
  south - lat_pad AS lat_min, north + lat_pad AS lat_max,
  west - lon_pad AS lon_min, east + lon_pad AS lon_max, cpa_lat, cpa_lon,
  printf('%s vs %s: closest approach %.1f m at %s UTC', label_a, label_b, cpa_sep_m,
    strftime(cpa_ts, '%Y-%m-%d %H:%M:%S'))
    || CASE WHEN cog_anomaly_detected THEN ' [HARD MANEUVER DETECTED]' ELSE '' END AS caption
FROM reconstruct_encounters
JOIN (
  SELECT mmsi_a, mmsi_b, ts_a, min(lat) AS south, max(lat) AS north, min(lon) AS west, max(lon) AS east,
    greatest((north - south) * 0.35, 0.03) AS lat_pad, greatest((east - west) * 0.35, 0.05) AS lon_pad
  FROM case_fixes
  GROUP BY mmsi_a, mmsi_b, ts_a
) USING (mmsi_a, mmsi_b, ts_a)
