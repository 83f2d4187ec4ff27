-- uses: episode_vessels, sharp_turn_events, rapid_deceleration_events
WITH firsts AS (
  SELECT mmsi_a, mmsi_b, start_ts, mmsi, closest_ts,
    (SELECT min(t.start_ts) FROM sharp_turn_events t
     WHERE t.mmsi = v.mmsi AND seconds(t.start_ts, closest_ts) BETWEEN 0 AND 600) AS first_turn_ts,
    (SELECT min(ts) FROM rapid_deceleration_events b
     WHERE b.mmsi = v.mmsi AND seconds(ts, closest_ts) BETWEEN 0 AND 600) AS first_brake_ts
  FROM episode_vessels v
), leads AS (
  SELECT * EXCLUDE (closest_ts),
    greatest(seconds(first_turn_ts, closest_ts), seconds(first_brake_ts, closest_ts)) AS lead_s
  FROM firsts
)
SELECT own.*, own.lead_s IS NOT NULL AND coalesce(other.lead_s < own.lead_s, true) AS acted_first
FROM leads own JOIN leads other USING (mmsi_a, mmsi_b, start_ts)
WHERE own.mmsi <> other.mmsi
