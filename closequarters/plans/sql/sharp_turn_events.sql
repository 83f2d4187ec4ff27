-- uses: track_steps
WITH marked AS (
  SELECT *, least(abs(cog - prev.cog), 360 - abs(cog - prev.cog)) AS turn,
    (cog >= 0 AND cog < 360 AND prev.cog >= 0 AND prev.cog < 360 AND elapsed_s <= 600
      AND turn >= 15) IS TRUE AS sharp
  FROM track_steps
), numbered AS (
  SELECT *, count(*) FILTER (NOT sharp) OVER (PARTITION BY mmsi ORDER BY ts) AS run FROM marked
)
SELECT mmsi, min(prev.ts) AS start_ts, max(ts) AS end_ts, arg_min(prev.lat, ts) AS lat,
  arg_min(prev.lon, ts) AS lon, arg_min(prev.sog, ts) AS sog, count(*) AS steps,
  sum(turn) AS total_turn_deg, max(turn) AS max_turn_deg
FROM numbered
WHERE sharp
GROUP BY mmsi, run
