-- uses: fleet_minute_positions
SELECT p.mmsi, p.ts, if(p.mmsi % 5 = 0, 'test', 'train') AS split, l.lat AS true_lat, l.lon AS true_lon,
  great_circle_m(p.lat, p.lon, l.lat, l.lon) AS moved_m
FROM fleet_minute_positions p
JOIN fleet_minute_positions l ON l.mmsi = p.mmsi AND l.ts = p.ts + INTERVAL 300 SECOND
