SELECT mmsi,
  first(name ORDER BY ts DESC, name DESC) FILTER (name <> '') AS name,
  first(ship_type ORDER BY ts DESC, ship_type DESC) FILTER (ship_type <> '') AS ship_type,
  first(length_m ORDER BY ts DESC, length_m DESC) FILTER (length_m > 0) AS length_m,
  min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS reports
FROM (
  SELECT as_mmsi(r.mmsi) AS mmsi, as_time(report_time) AS ts, trim(vessel_name, ' ') AS name,
    trim(r.ship_type, ' ') AS ship_type, as_number(vessel_length) AS length_m
  FROM position_reports r
)
WHERE mmsi BETWEEN 200000000 AND 799999999 AND ts IS NOT NULL
GROUP BY mmsi
