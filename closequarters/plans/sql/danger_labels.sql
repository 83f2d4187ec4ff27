-- uses: encounter_episodes
SELECT mmsi_a, mmsi_b, start_ts,
  EXISTS (
    FROM incident_notices
    WHERE (reporter_mmsi = mmsi_a AND other_mmsi = mmsi_b OR reporter_mmsi = mmsi_b AND other_mmsi = mmsi_a)
      AND abs(epoch_us(occurred_at) - epoch_us(closest_ts)) <= 600000000
      AND outcome IN ('collision', 'near miss')
  ) AS label,
  if((mmsi_a + mmsi_b) % 3 = 0, 'test', 'train') AS split
FROM encounter_episodes
