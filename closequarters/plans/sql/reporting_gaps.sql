-- uses: track_steps, typed_reports
SELECT g.mmsi, g.prev.ts AS from_ts, g.ts AS to_ts, elapsed_s AS gap_s, step_m AS distance_m,
  g.prev.sog AS sog_before, count(r.ts) AS dropped_reports
FROM (FROM track_steps WHERE elapsed_s > 600) g
LEFT JOIN typed_reports r ON r.mmsi = g.mmsi AND r.ts > g.prev.ts AND r.ts < g.ts
GROUP BY ALL
