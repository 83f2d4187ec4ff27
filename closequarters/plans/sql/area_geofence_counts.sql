-- uses: area_reports, usable_areas
SELECT area_id, box_reports IS NOT NULL AS usable, box_reports, box_vessels, circle_reports,
  circle_vessels
FROM watch_areas
LEFT JOIN (
  SELECT area_id, count(mmsi) AS box_reports, count(DISTINCT mmsi) AS box_vessels,
    count(*) FILTER (in_circle) AS circle_reports,
    count(DISTINCT mmsi) FILTER (in_circle) AS circle_vessels
  FROM usable_areas LEFT JOIN area_reports USING (area_id)
  GROUP BY area_id
) USING (area_id)
