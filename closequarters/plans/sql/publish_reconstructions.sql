-- uses: reconstruct_encounters, case_fixes
SELECT ts_a::DATE AS encounter_date, count(*) AS cases, count(*) FILTER (refinable) AS refinable_cases,
  sum(n)::BIGINT AS track_rows, 241 * refinable_cases AS profile_rows, min(cpa_sep_m) AS min_cpa_sep_m
FROM reconstruct_encounters
JOIN (SELECT mmsi_a, mmsi_b, ts_a, count(*) AS n FROM case_fixes GROUP BY ALL)
  USING (mmsi_a, mmsi_b, ts_a)
GROUP BY encounter_date
