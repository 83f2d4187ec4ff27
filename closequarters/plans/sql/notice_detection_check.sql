-- uses: fix_pairs
SELECT notice_id, outcome,
  ['minute', 'band', 'heading', 'speed', 'roles', 'hull', NULL][max(
    CASE WHEN mmsi_a IS NULL THEN 1 WHEN NOT in_band THEN 2 WHEN NOT crossing THEN 3
         WHEN NOT at_speed THEN 4 WHEN NOT roles THEN 5 WHEN NOT hull THEN 6 ELSE 7 END
  )] AS lost_at,
  count(*) FILTER (in_band AND crossing AND at_speed AND roles AND hull) AS encounters,
  min(sep_m) FILTER (in_band AND crossing AND at_speed AND roles AND hull) AS min_sep_m
FROM incident_notices
LEFT JOIN (FROM fix_pairs WHERE same_minute)
  ON mmsi_a = least(reporter_mmsi, other_mmsi) AND mmsi_b = greatest(reporter_mmsi, other_mmsi)
  AND abs(epoch_us(ts_a) - epoch_us(occurred_at)) <= 600000000
WHERE occurred_at IS NOT NULL AND reporter_mmsi <> other_mmsi
GROUP BY notice_id, outcome
