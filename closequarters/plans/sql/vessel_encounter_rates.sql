-- uses: episode_vessels, ordered_fixes
SELECT mmsi, moving_minutes, count(start_ts) AS episodes, count(*) FILTER (sharp_turn) AS sharp_episodes,
  count(DISTINCT mmsi_a + mmsi_b - mmsi) AS partners, min(sep_m) AS min_sep_m,
  episodes * 6000 / nullif(moving_minutes, 0) AS episodes_per_100h
FROM (
  SELECT mmsi, count(DISTINCT minute_ts) FILTER (sog >= 1) AS moving_minutes
  FROM ordered_fixes
  GROUP BY mmsi
)
LEFT JOIN episode_vessels USING (mmsi)
GROUP BY mmsi, moving_minutes
