-- uses: track_steps
WITH steps AS (
  SELECT mmsi, epoch(prev.ts) AS t0, epoch(ts) AS t1,
    (prev.lat - 55.225) * 111132 AS y, (prev.lon - 14.245) * 111132 * cos(radians(55.225)) AS x,
    (lat - prev.lat) * 111132 / elapsed_s AS vy,
    (lon - prev.lon) * 111132 * cos(radians(55.225)) / elapsed_s AS vx,
    sqrt(vx * vx + vy * vy) * 3600 / 1852 AS knots,
    unnest(generate_series(date_trunc('minute', prev.ts), ts, INTERVAL 1 MINUTE)) AS minute_ts
  FROM track_steps
  WHERE elapsed_s <= 600 AND knots <= 50
), pairs AS (
  SELECT a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, greatest(a.t0, b.t0) AS since,
    b.x + b.vx * (since - b.t0) - a.x - a.vx * (since - a.t0) AS dx, b.vx - a.vx AS ux,
    b.y + b.vy * (since - b.t0) - a.y - a.vy * (since - a.t0) AS dy, b.vy - a.vy AS uy,
    least(greatest(-(dx * ux + dy * uy) / nullif(ux * ux + uy * uy, 0), 0), least(a.t1, b.t1) - since)
      AS later,
    sqrt((dx + ux * later) ^ 2 + (dy + uy * later) ^ 2) AS cpa_sep_m,
    make_timestamp(since::BIGINT * 1000000 + round(later * 1000)::BIGINT * 1000) AS cpa_ts,
    greatest(least(since - a.t0 + later, a.t1 - since - later),
      least(since - b.t0 + later, b.t1 - since - later)) AS unseen_s
  FROM steps a
  JOIN steps b ON a.minute_ts = b.minute_ts AND a.t0 <= b.t1 AND b.t0 <= a.t1
  WHERE a.mmsi < b.mmsi AND a.knots + b.knots >= 14
), marked AS (
  SELECT *, epoch_ms(cpa_ts) // 1000
    - lag(epoch_ms(cpa_ts) // 1000) OVER (PARTITION BY mmsi_a, mmsi_b ORDER BY cpa_ts) AS pause_s
  FROM pairs
  WHERE cpa_sep_m <= 60
)
SELECT mmsi_a, mmsi_b, cpa_ts, cpa_sep_m, unseen_s
FROM (
  SELECT *, count(*) FILTER (pause_s > 600) OVER (PARTITION BY mmsi_a, mmsi_b ORDER BY cpa_ts) AS pass
  FROM marked
)
QUALIFY row_number() OVER (PARTITION BY mmsi_a, mmsi_b, pass ORDER BY cpa_sep_m, cpa_ts) = 1
