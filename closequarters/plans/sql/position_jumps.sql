-- uses: track_steps
SELECT mmsi, ts, lat, lon, elapsed_s, step_m AS distance_m,
  step_m / elapsed_s * 3600 / 1852 AS implied_kn,
  (great_circle_m(lat, lon, next.lat, next.lon) / seconds(ts, next.ts) * 3600 / 1852 > 50
    AND great_circle_m(prev.lat, prev.lon, next.lat, next.lon) / seconds(prev.ts, next.ts)
      * 3600 / 1852 <= 50) IS TRUE AS is_spike
FROM track_steps
WHERE implied_kn > 50
