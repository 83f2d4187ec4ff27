-- uses: case_fixes, track_points
WITH observations AS (
  SELECT DISTINCT mmsi_a, mmsi_b, ts_a, side, ts, p.lat, p.lon
  FROM case_fixes JOIN track_points p USING (mmsi, ts)
), ticks AS (
  SELECT *, ts_a + to_seconds(unnest(range(-600, 601, 5))) AS ts
  FROM (SELECT DISTINCT mmsi_a, mmsi_b, ts_a, side FROM observations)
)
SELECT t.*,
  coalesce(b.lat + (n.lat - b.lat) * seconds(b.ts, t.ts) / seconds(b.ts, n.ts), b.lat) AS lat,
  coalesce(b.lon + (n.lon - b.lon) * seconds(b.ts, t.ts) / seconds(b.ts, n.ts), b.lon) AS lon,
  n.ts IS NULL AND t.ts > b.ts AS held
FROM ticks t
ASOF LEFT JOIN observations b ON b.mmsi_a = t.mmsi_a AND b.mmsi_b = t.mmsi_b AND b.ts_a = t.ts_a
  AND b.side = t.side AND b.ts <= t.ts
ASOF LEFT JOIN observations n ON n.mmsi_a = t.mmsi_a AND n.mmsi_b = t.mmsi_b AND n.ts_a = t.ts_a
  AND n.side = t.side AND n.ts > t.ts
