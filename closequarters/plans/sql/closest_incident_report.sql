-- uses: approach_report, cases
SELECT * FROM approach_report SEMI JOIN (FROM cases WHERE place = 1) USING (mmsi_a, mmsi_b, ts_a)
