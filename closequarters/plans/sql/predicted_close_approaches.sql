-- uses: downsampled_tracks
WITH movers AS (
  SELECT *, (lat - 55.225) * 111132 AS y, (lon - 14.245) * 111132 * cos(radians(55.225)) AS x,
    sog * 1852 / 3600 * cos(radians(cog)) AS vy, sog * 1852 / 3600 * sin(radians(cog)) AS vx
  FROM downsampled_tracks
  WHERE cog >= 0 AND cog < 360
), pairs AS (
  SELECT a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, a.minute_ts, greatest(a.ts, b.ts) AS later,
    sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2) AS range_m,
    b.x + b.vx * seconds(b.ts, later) - a.x - a.vx * seconds(a.ts, later) AS dx,
    b.y + b.vy * seconds(b.ts, later) - a.y - a.vy * seconds(a.ts, later) AS dy,
    b.vx - a.vx AS ux, b.vy - a.vy AS uy
  FROM movers a
  JOIN movers b ON a.minute_ts = b.minute_ts AND a.mmsi < b.mmsi AND a.sog + b.sog >= 14
)
SELECT mmsi_a, mmsi_b, minute_ts, range_m,
  sqrt((dx + ux * ahead) ^ 2 + (dy + uy * ahead) ^ 2) AS predicted_sep_m, ahead AS seconds_ahead
FROM (
  SELECT *, CASE WHEN ux = 0 AND uy = 0 THEN 0
    ELSE least(greatest(-(dx * ux + dy * uy) / (ux * ux + uy * uy), 0), 600) END AS ahead
  FROM pairs
)
WHERE range_m <= 1852 AND predicted_sep_m <= 60
