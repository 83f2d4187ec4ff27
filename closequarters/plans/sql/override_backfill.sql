-- uses: fix_pairs
SELECT mmsi_a, mmsi_b,
  count(*) FILTER (
    contains(lower(reported_a), 'cargo')
      AND regexp_matches(lower(reported_b), 'tug|towing|craft|work|service|other|unknown')
    OR contains(lower(reported_a), 'tug') AND contains(lower(reported_b), 'cargo')
  ) AS encounters_before,
  count(*) FILTER (roles) AS encounters_after,
  CASE WHEN encounters_before = 0 THEN 'added' WHEN encounters_after = 0 THEN 'removed'
       ELSE 'changed' END AS effect,
  min(sep_m) FILTER (roles) AS min_sep_m
FROM fix_pairs
WHERE same_minute AND in_band AND crossing AND at_speed AND hull
GROUP BY mmsi_a, mmsi_b
HAVING encounters_before <> encounters_after
