-- uses: encounter_episodes, episode_vessels, ordered_fixes
WITH latest AS (
  SELECT mmsi_a, mmsi_b, start_ts, mmsi, f.lat, f.lon, sog, heading
  FROM episode_vessels JOIN ordered_fixes f USING (mmsi)
  WHERE seconds(ts, closest_ts) BETWEEN 120 AND 600
  QUALIFY place = max(place) OVER (PARTITION BY mmsi_a, mmsi_b, start_ts, mmsi)
), views AS (
  SELECT mmsi_a, mmsi_b, start_ts, a.mmsi, great_circle_m(a.lat, a.lon, b.lat, b.lon) AS range_m,
    CASE WHEN range_m > 0 THEN ((degrees(atan2(
      sin(radians(b.lon - a.lon)) * cos(radians(b.lat)),
      cos(radians(a.lat)) * sin(radians(b.lat))
        - sin(radians(a.lat)) * cos(radians(b.lat)) * cos(radians(b.lon - a.lon))
    )) - a.heading) % 360 + 360) % 360 END AS bearing,
    least(abs(a.heading - b.heading) % 360, 360 - abs(a.heading - b.heading) % 360) AS angle,
    sqrt(greatest(a.sog ^ 2 + b.sog ^ 2 - 2 * a.sog * b.sog * cos(radians(angle)), 0)) AS closing
  FROM latest a JOIN latest b USING (mmsi_a, mmsi_b, start_ts)
  WHERE a.mmsi <> b.mmsi
)
SELECT mmsi_a, mmsi_b, start_ts, a.range_m, a.bearing AS bearing_from_a, b.bearing AS bearing_from_b,
  a.angle AS heading_angle, a.closing AS relative_speed_kn,
  CASE WHEN a.angle IS NULL THEN 'unknown' WHEN round(a.angle, 6) <= 36 THEN 'parallel'
       WHEN round(a.angle, 6) >= 170 THEN 'head_on' ELSE 'crossing' END AS situation
FROM encounter_episodes
LEFT JOIN (FROM views WHERE mmsi = mmsi_a) a USING (mmsi_a, mmsi_b, start_ts)
LEFT JOIN (FROM views WHERE mmsi = mmsi_b) b USING (mmsi_a, mmsi_b, start_ts)
