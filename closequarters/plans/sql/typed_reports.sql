-- uses: reports
SELECT
  p.mmsi, ts, lat, lon, sog, cog, heading_raw,
  CASE WHEN heading_raw <= 360 THEN heading_raw ELSE coalesce(cog, 0) END AS heading,
  coalesce(length_raw, 20) AS length_m, name, nav_status,
  coalesce(o.vessel_type, ship_type, 'Unknown') AS vessel_type,
  coalesce(ship_type, 'Unknown') AS reported_type, source_file, file_date
FROM (
  SELECT
    as_mmsi(r.mmsi) AS mmsi, as_time(report_time) AS ts,
    as_number(latitude) AS lat, as_number(longitude) AS lon,
    as_number(r.sog) AS sog, as_number(r.cog) AS cog, as_number(heading) AS heading_raw,
    as_number(vessel_length) AS length_raw,
    vessel_name AS name, nav_status, ship_type, source_file, file_date
  FROM reports r
) p
LEFT JOIN type_overrides o ON o.mmsi = p.mmsi
