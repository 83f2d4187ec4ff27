-- uses: ordered_fixes
WITH RECURSIVE slow AS (
  SELECT *, floor(lat * 200)::BIGINT AS y, floor(lon * 100)::BIGINT AS x
  FROM ordered_fixes
  WHERE sog < 0.5
), dense AS (
  SELECT y, x FROM slow GROUP BY y, x HAVING count(DISTINCT (mmsi, minute_ts)) >= 5
), reached AS (
  SELECT y, x, y AS cell_y, x AS cell_x FROM dense
  UNION
  SELECT d.y, d.x, cell_y, cell_x
  FROM reached r JOIN dense d ON abs(d.y - r.y) <= 1 AND abs(d.x - r.x) <= 1
)
SELECT cell_y, cell_x, count(DISTINCT (y, x)) AS cells, count(DISTINCT mmsi) AS vessels,
  min(lat) AS lat_min, max(lat) AS lat_max, min(lon) AS lon_min, max(lon) AS lon_max
FROM slow
JOIN (FROM reached QUALIFY row_number() OVER (PARTITION BY y, x ORDER BY cell_y, cell_x) = 1)
  USING (y, x)
GROUP BY cell_y, cell_x
