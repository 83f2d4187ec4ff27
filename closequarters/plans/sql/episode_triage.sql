-- uses: encounter_episodes, reconstruct_encounters
-- uses: shared_id_conflicts, position_jumps, vessels_in_company
SELECT * EXCLUDE (refinable),
  CASE WHEN shared_id OR position_jump THEN 'bad_data' WHEN in_company THEN 'in_company'
       WHEN NOT refinable THEN 'unconfirmed' WHEN cpa_sep_m > 60 THEN 'passed_clear'
       ELSE 'close_call' END AS verdict
FROM (
  SELECT e.mmsi_a, e.mmsi_b, e.start_ts, e.sep_m, cpa_sep_m, refinable,
    EXISTS (
      FROM shared_id_conflicts WHERE mmsi IN (e.mmsi_a, e.mmsi_b) AND report_date = closest_ts::DATE
    ) AS shared_id,
    EXISTS (
      FROM position_jumps WHERE mmsi IN (e.mmsi_a, e.mmsi_b) AND abs(seconds(ts, closest_ts)) <= 60
    ) AS position_jump,
    EXISTS (
      FROM vessels_in_company c
      WHERE c.mmsi_a = e.mmsi_a AND c.mmsi_b = e.mmsi_b
        AND date_trunc('minute', closest_ts) BETWEEN c.start_ts AND c.end_ts
    ) AS in_company
  FROM encounter_episodes e
  JOIN reconstruct_encounters r ON r.mmsi_a = e.mmsi_a AND r.mmsi_b = e.mmsi_b AND ts_a = closest_ts
)
