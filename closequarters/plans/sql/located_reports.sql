-- uses: typed_reports
SELECT * FROM typed_reports
WHERE mmsi BETWEEN 200000000 AND 799999999 AND ts IS NOT NULL AND sog BETWEEN 0 AND 50
  AND abs(lat) <= 90 AND abs(lon) <= 180
