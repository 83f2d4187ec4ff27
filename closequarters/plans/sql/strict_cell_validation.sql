WITH cells AS (
  SELECT source_file, unnest([
    {'column_name': 'mmsi', 'cell': mmsi, 'unread': as_mmsi(mmsi) IS NULL},
    {'column_name': 'report_time', 'cell': report_time, 'unread': as_time(report_time) IS NULL},
    {'column_name': 'latitude', 'cell': latitude, 'unread': as_number(latitude) IS NULL},
    {'column_name': 'longitude', 'cell': longitude, 'unread': as_number(longitude) IS NULL},
    {'column_name': 'sog', 'cell': sog, 'unread': as_number(sog) IS NULL},
    {'column_name': 'cog', 'cell': cog, 'unread': as_number(cog) IS NULL},
    {'column_name': 'heading', 'cell': heading, 'unread': as_number(heading) IS NULL},
    {'column_name': 'vessel_length', 'cell': vessel_length, 'unread': as_number(vessel_length) IS NULL}
  ], recursive := true)
  FROM position_reports
)
SELECT *, max(malformed) OVER (PARTITION BY source_file) = 0 AS file_passes
FROM (
  SELECT source_file, column_name, count(*) AS cells, count(*) - count(cell) AS missing,
    count(cell) FILTER (unread) AS malformed, min(cell) FILTER (unread) AS example
  FROM cells
  GROUP BY source_file, column_name
)
