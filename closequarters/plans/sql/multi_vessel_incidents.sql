-- uses: encounter_episodes
WITH RECURSIVE numbered AS (
  SELECT *, row_number() OVER (ORDER BY start_ts, mmsi_a, mmsi_b) AS id FROM encounter_episodes
), links AS (
  SELECT p.id, q.id AS other
  FROM numbered p
  JOIN numbered q ON seconds(q.end_ts, p.start_ts) <= 600 AND seconds(p.end_ts, q.start_ts) <= 600
    AND list_has_any([p.mmsi_a, p.mmsi_b], [q.mmsi_a, q.mmsi_b])
), reached AS (
  SELECT id, id AS origin FROM numbered
  UNION
  SELECT other, origin FROM reached JOIN links USING (id)
)
SELECT arg_min(n.mmsi_a, id) AS mmsi_a, arg_min(n.mmsi_b, id) AS mmsi_b, min(start_ts) AS start_ts,
  max(end_ts) AS end_ts, count(*) AS episodes,
  len(list_distinct(list(n.mmsi_a) || list(n.mmsi_b))) AS vessels, min(sep_m) AS min_sep_m
FROM numbered n JOIN (SELECT id, min(origin) AS incident FROM reached GROUP BY id) USING (id)
GROUP BY incident
