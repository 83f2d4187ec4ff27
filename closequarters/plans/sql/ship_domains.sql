-- uses: fleet_minute_positions, vessel_directory_upsert
WITH runs AS (
  SELECT p.*, (n.lat - p.lat) * 111132 AS north,
    (n.lon - p.lon) * (111132 * cos(radians(55.225))) AS east
  FROM fleet_minute_positions p
  JOIN fleet_minute_positions n ON n.mmsi = p.mmsi AND n.ts = p.ts + INTERVAL 1 MINUTE
), neighbours AS (
  SELECT r.mmsi, r.ts, (o.lat - r.lat) * 111132 AS dy,
    (o.lon - r.lon) * (111132 * cos(radians(55.225))) AS dx, sqrt(dy * dy + dx * dx) AS distance,
    degrees(atan2(dx, dy)) - degrees(atan2(east, north)) + 15 AS angle
  FROM runs r JOIN fleet_minute_positions o ON o.ts = r.ts AND o.mmsi <> r.mmsi
  WHERE sqrt(north * north + east * east) BETWEEN 150 AND 1500
), nearest AS (
  SELECT mmsi, ts, floor(if(angle < 0, angle + 360, angle) % 360 / 30)::INT AS sector,
    min(distance) AS clearance
  FROM neighbours WHERE distance > 0 AND distance <= 1852 GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (alike ORDER BY clearance) AS place, count(*) OVER alike AS total
  FROM (
    SELECT nearest.*, CASE WHEN length_m IS NULL THEN 'unknown' WHEN length_m < 50 THEN 'small'
      WHEN length_m < 150 THEN 'medium' ELSE 'large' END AS length_class
    FROM nearest LEFT JOIN vessel_directory_upsert USING (mmsi)
  )
  WINDOW alike AS (PARTITION BY length_class, sector)
)
SELECT length_class, sector, count(*) AS clearances, count(DISTINCT mmsi) AS vessels,
  min(clearance) FILTER (20 * place >= total) AS p05_m,
  min(clearance) FILTER (2 * place >= total) AS median_m
FROM ranked GROUP BY length_class, sector
