-- uses: encounter_episodes, ordered_fixes
SELECT mmsi_a, mmsi_b, start_ts, mmsi AS witness_mmsi, count(*) AS fixes, min(away_m) AS nearest_m,
  first(ts ORDER BY away_m, ts) AS nearest_ts
FROM (
  SELECT mmsi_a, mmsi_b, start_ts, mmsi, ts, great_circle_m(e.lat, e.lon, f.lat, f.lon) AS away_m
  FROM encounter_episodes e
  JOIN ordered_fixes f ON ts BETWEEN closest_ts - INTERVAL 600 SECOND AND closest_ts + INTERVAL 600 SECOND
)
WHERE away_m <= 3704 AND mmsi NOT IN (mmsi_a, mmsi_b)
GROUP BY ALL
