SELECT least(reporter_mmsi, other_mmsi) AS mmsi_a, greatest(reporter_mmsi, other_mmsi) AS mmsi_b,
  date_trunc('second', make_timestamp(epoch_us(occurred_at))) AS ts_a, list(notice_id) AS notice_ids
FROM incident_notices
WHERE occurred_at IS NOT NULL AND reporter_mmsi <> other_mmsi
GROUP BY ALL
