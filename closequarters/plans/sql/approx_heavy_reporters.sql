-- uses: typed_reports
SELECT file_date, mmsi, count(*) AS reports,
  (sum(count(*)) OVER (PARTITION BY file_date))::BIGINT AS day_reports
FROM typed_reports
WHERE mmsi IS NOT NULL
GROUP BY file_date, mmsi
QUALIFY count(*) > day_reports * 0.01::DOUBLE
