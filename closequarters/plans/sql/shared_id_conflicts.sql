-- uses: ordered_fixes
WITH minutes AS (
  SELECT mmsi, ts::DATE AS report_date, minute_ts,
    min(lat) AS south, min(lon) AS west, max(lat) AS north, max(lon) AS east
  FROM ordered_fixes
  GROUP BY ALL
), names AS (
  SELECT mmsi, ts::DATE AS report_date,
    count(DISTINCT nullif(upper(trim(name, ' ')), '')) AS distinct_names
  FROM ordered_fixes
  GROUP BY ALL
)
SELECT mmsi, report_date, count(*) AS active_minutes,
  count(*) FILTER (great_circle_m(south, west, north, east) > 1852) AS conflict_minutes,
  max(great_circle_m(south, west, north, east)) AS max_spread_m, distinct_names
FROM minutes JOIN names USING (mmsi, report_date)
GROUP BY ALL
HAVING conflict_minutes >= 5
