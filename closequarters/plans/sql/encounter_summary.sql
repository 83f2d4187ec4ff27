-- uses: ranked_encounters
SELECT coalesce(day, 'ALL') AS report_day, coalesce(a, 'ALL') AS type_a, coalesce(b, 'ALL') AS type_b,
  count(*) AS encounters, count(DISTINCT (mmsi_a, mmsi_b)) AS vessel_pairs,
  len(list_distinct(list(mmsi_a) || list(mmsi_b))) AS vessels,
  count(*) FILTER (sep_m <= 60) AS within_limit, min(sep_m) AS min_sep_m
FROM (
  SELECT *, strftime(ts_a, '%Y-%m-%d') AS day,
    lower(trim(type_a, ' ')) AS a, lower(trim(type_b, ' ')) AS b
  FROM ranked_encounters
)
GROUP BY GROUPING SETS ((day, a, b), (day), (a, b), ())
HAVING count(*) > 0
