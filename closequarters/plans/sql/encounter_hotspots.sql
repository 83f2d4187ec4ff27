-- uses: encounter_episodes, ordered_fixes
SELECT cell_y, cell_x, vessels, vessel_minutes, count(start_ts) AS episodes,
  count(start_ts) * 6000 / vessel_minutes AS episodes_per_100h
FROM (
  SELECT floor(lat * 50)::BIGINT AS cell_y, floor(lon * 25)::BIGINT AS cell_x,
    count(DISTINCT mmsi) AS vessels, count(DISTINCT (mmsi, minute_ts)) AS vessel_minutes
  FROM ordered_fixes
  GROUP BY ALL
)
LEFT JOIN encounter_episodes ON floor(lat * 50) = cell_y AND floor(lon * 25) = cell_x
GROUP BY cell_y, cell_x, vessels, vessel_minutes
