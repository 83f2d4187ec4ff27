-- uses: ordered_fixes, fix_pairs
SELECT report_date, fixes, count(mmsi_a) AS minute_pairs,
  count(*) FILTER (in_band) AS band_pairs,
  count(*) FILTER (in_band AND crossing) AS heading_pairs,
  count(*) FILTER (in_band AND crossing AND at_speed) AS speed_pairs,
  count(*) FILTER (in_band AND crossing AND at_speed AND roles) AS role_pairs,
  count(*) FILTER (in_band AND crossing AND at_speed AND roles AND hull) AS encounters
FROM (SELECT ts::DATE AS report_date, count(*) AS fixes FROM ordered_fixes GROUP BY ALL)
LEFT JOIN (FROM fix_pairs WHERE same_minute) ON ts_a::DATE = report_date
GROUP BY ALL
