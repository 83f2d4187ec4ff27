-- uses: track_points
SELECT mmsi, date_trunc('minute', ts) AS minute_ts, ts, lat, lon, sog, cog,
  (sum(p.fixes) OVER one_minute)::BIGINT AS fixes
FROM track_points p
WINDOW one_minute AS (PARTITION BY mmsi, date_trunc('minute', ts))
QUALIFY ts = max(ts) OVER one_minute
