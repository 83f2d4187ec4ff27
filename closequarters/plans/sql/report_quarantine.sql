-- uses: typed_reports
SELECT source_file,
  CASE WHEN mmsi IS NULL OR mmsi NOT BETWEEN 200000000 AND 799999999 THEN 'bad_mmsi'
       WHEN ts IS NULL THEN 'bad_time'
       WHEN lat IS NULL OR lon IS NULL OR abs(lat) > 90 OR abs(lon) > 180 THEN 'bad_position'
       WHEN abs(lat - 55.225) > 92600 / 111132
         OR abs(lon - 14.245) > 92600 / (111132 * cos(radians(55.225))) THEN 'outside_area'
       WHEN sog IS NULL OR sog NOT BETWEEN 0 AND 50 THEN 'bad_speed'
       ELSE 'accepted' END AS verdict,
  count(*) AS reports, count(DISTINCT mmsi) AS vessels
FROM typed_reports
GROUP BY ALL
