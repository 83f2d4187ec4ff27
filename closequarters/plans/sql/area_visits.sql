-- uses: area_reports
WITH heard AS (
  SELECT area_id, mmsi, ts, count(*) AS n, min(sog) AS slowest, max(sog) AS fastest,
    lag(ts) OVER (PARTITION BY area_id, mmsi ORDER BY ts) AS prev_ts
  FROM area_reports
  WHERE in_circle
  GROUP BY area_id, mmsi, ts
)
SELECT area_id, mmsi, min(ts) AS entered_ts, max(ts) AS left_ts, sum(n)::BIGINT AS reports,
  min(slowest) AS min_sog, max(fastest) AS max_sog
FROM (
  SELECT *, count(*) FILTER (seconds(prev_ts, ts) > 1800)
    OVER (PARTITION BY area_id, mmsi ORDER BY ts) AS visit
  FROM heard
)
GROUP BY area_id, mmsi, visit
