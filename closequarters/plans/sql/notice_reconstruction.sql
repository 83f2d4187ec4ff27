-- cases: notice_cases
-- uses: cases, case_fixes, closest_ticks
SELECT notice_id,
  CASE WHEN fixes_a IS NULL THEN 'incomplete' WHEN least(fixes_a, fixes_b) < 2 THEN 'too_few_fixes'
       ELSE 'reconstructed' END AS verdict,
  fixes_a, fixes_b, cpa_ts, cpa_sep_m, cpa_lat, cpa_lon
FROM incident_notices
LEFT JOIN (
  SELECT unnest(notice_ids) AS notice_id, mmsi_a, mmsi_b, ts_a,
    count(*) FILTER (side = 'a') AS fixes_a, count(*) FILTER (side = 'b') AS fixes_b
  FROM cases LEFT JOIN case_fixes USING (mmsi_a, mmsi_b, ts_a)
  GROUP BY notice_ids, mmsi_a, mmsi_b, ts_a
) USING (notice_id)
LEFT JOIN closest_ticks USING (mmsi_a, mmsi_b, ts_a)
