-- uses: track_steps
SELECT mmsi, ts, lat, lon, true AS observed FROM track_steps WHERE second(ts) = 0
UNION ALL
SELECT mmsi, tick,
  prev.lat + (lat - prev.lat) * seconds(prev.ts, tick) / elapsed_s,
  prev.lon + (lon - prev.lon) * seconds(prev.ts, tick) / elapsed_s, false
FROM (
  SELECT *, unnest(generate_series(date_trunc('minute', prev.ts), ts, INTERVAL 1 MINUTE)) AS tick
  FROM track_steps
  WHERE elapsed_s <= 600
)
WHERE tick > prev.ts AND tick < ts
