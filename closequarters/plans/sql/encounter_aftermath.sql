-- uses: episode_vessels, track_points
SELECT mmsi_a, mmsi_b, start_ts, mmsi,
  avg(sog) FILTER (later_s BETWEEN -600 AND 0) AS sog_before,
  avg(sog) FILTER (later_s BETWEEN 121 AND 600) AS sog_after,
  CASE WHEN sog_after IS NULL THEN 'silent'
       WHEN min(sog) FILTER (later_s BETWEEN 121 AND 600) < 1 THEN 'stopped'
       ELSE 'continued' END AS fate,
  min(ts) FILTER (later_s > 120) AS next_heard_ts
FROM (SELECT *, seconds(closest_ts, ts) AS later_s FROM episode_vessels JOIN track_points USING (mmsi))
GROUP BY mmsi_a, mmsi_b, start_ts, mmsi
