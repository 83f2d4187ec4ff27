-- uses: ordered_fixes
SELECT ts::DATE AS report_date, mmsi, count(*) AS fixes,
  count(*) FILTER (file_date > ts::DATE) AS late_fixes,
  count(*) FILTER (cog_delta >= 15) AS sharp_turns, min(ts) AS first_ts, max(ts) AS last_ts
FROM ordered_fixes
GROUP BY ALL
