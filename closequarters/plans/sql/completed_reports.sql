-- uses: vessel_directory_upsert
SELECT r.* REPLACE (
  coalesce(r.vessel_name, d.name) AS vessel_name,
  coalesce(r.ship_type, d.ship_type) AS ship_type,
  coalesce(as_number(r.vessel_length), d.length_m)::VARCHAR AS vessel_length
)
FROM position_reports r
LEFT JOIN vessel_directory_upsert d ON d.mmsi = as_mmsi(r.mmsi)
