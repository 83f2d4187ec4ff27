-- uses: encounter_episodes, paired_ticks, ordered_fixes
WITH hulls AS (
  SELECT mmsi, ts, greatest(length_m, 0) * sin(radians(heading)) AS dx,
    greatest(length_m, 0) * cos(radians(heading)) AS dy
  FROM ordered_fixes
  QUALIFY place = max(place) OVER (PARTITION BY mmsi, ts)
), segments AS (
  SELECT e.mmsi_a, e.mmsi_b, start_ts, t.ts,
    {'x': -a.dx / 2, 'y': -a.dy / 2, 'dx': a.dx, 'dy': a.dy} AS p,
    {'x': (lon_b - lon_a) * 111132 * cos(radians(55.225)) - b.dx / 2,
     'y': (lat_b - lat_a) * 111132 - b.dy / 2, 'dx': b.dx, 'dy': b.dy} AS q
  FROM encounter_episodes e
  JOIN paired_ticks t ON t.mmsi_a = e.mmsi_a AND t.mmsi_b = e.mmsi_b AND ts_a = closest_ts
  ASOF JOIN hulls a ON a.mmsi = e.mmsi_a AND a.ts <= t.ts
  ASOF JOIN hulls b ON b.mmsi = e.mmsi_b AND b.ts <= t.ts
  WHERE t.sep_m IS NOT NULL
), ends AS (
  SELECT *, p.dx * q.dy - p.dy * q.dx AS skew, unnest([q, q, p, p]) AS other,
    unnest([p.x - q.x, p.x + p.dx - q.x, q.x - p.x, q.x + q.dx - p.x]) AS x,
    unnest([p.y - q.y, p.y + p.dy - q.y, q.y - p.y, q.y + q.dy - p.y]) AS y
  FROM segments
), gaps AS (
  SELECT *,
    least(greatest((x * other.dx + y * other.dy) / nullif(other.dx ^ 2 + other.dy ^ 2, 0), 0), 1) AS foot,
    CASE WHEN abs(skew) > 1e-6
      AND ((q.x - p.x) * q.dy - (q.y - p.y) * q.dx) / skew BETWEEN 0 AND 1
      AND ((q.x - p.x) * p.dy - (q.y - p.y) * p.dx) / skew BETWEEN 0 AND 1 THEN 0
    ELSE round(sqrt((x - foot * other.dx) ^ 2 + (y - foot * other.dy) ^ 2), 9) END AS gap
  FROM ends
)
SELECT mmsi_a, mmsi_b, start_ts, min(ts) AS gap_ts, min(gap) AS min_gap_m, min(gap) = 0 AS contact
FROM (FROM gaps QUALIFY gap <= min(gap) OVER (PARTITION BY mmsi_a, mmsi_b, start_ts) + 0.001)
GROUP BY ALL
