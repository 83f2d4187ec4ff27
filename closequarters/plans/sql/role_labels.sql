-- uses: track_points, vessel_directory_upsert
SELECT mmsi,
  CASE WHEN ship_type IS NULL OR lower(ship_type) IN ('undefined', 'unknown') THEN NULL
       WHEN contains(lower(ship_type), 'cargo') THEN 'cargo'
       WHEN regexp_matches(lower(ship_type), 'tug|towing|craft|work|service|other') THEN 'tug_like'
       ELSE 'neither' END AS label,
  CASE WHEN label IS NULL THEN 'unlabelled' WHEN mmsi % 5 = 0 THEN 'test' ELSE 'train' END AS split
FROM vessel_directory_upsert
WHERE mmsi IN (SELECT mmsi FROM track_points GROUP BY mmsi HAVING count(*) >= 20)
