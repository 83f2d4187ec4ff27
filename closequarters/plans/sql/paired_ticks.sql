-- uses: resampled_encounter_tracks, encounter_track_summaries
SELECT mmsi_a, mmsi_b, ts_a, ts, a.lat AS lat_a, a.lon AS lon_a, b.lat AS lat_b, b.lon AS lon_b,
  great_circle_m(a.lat, a.lon, b.lat, b.lon) AS sep_m, a.held OR b.held AS held
FROM resampled_encounter_tracks a
JOIN resampled_encounter_tracks b USING (mmsi_a, mmsi_b, ts_a, ts)
SEMI JOIN (FROM encounter_track_summaries WHERE refinable) USING (mmsi_a, mmsi_b, ts_a)
WHERE a.side = 'a' AND b.side = 'b'
