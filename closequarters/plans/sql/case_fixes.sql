-- uses: cases, ordered_fixes
SELECT mmsi_a, mmsi_b, ts_a, side, (row_number() OVER track)::INT AS seq, f.*,
  sog - lag(sog) OVER track AS sog_delta, lag(ts) OVER track AS prev_ts
FROM (
  SELECT mmsi_a, mmsi_b, ts_a, unnest(['a', 'b']) AS side, unnest([mmsi_a, mmsi_b]) AS own
  FROM cases
)
JOIN ordered_fixes f ON mmsi = own AND ts BETWEEN ts_a - INTERVAL 600 SECOND AND ts_a + INTERVAL 600 SECOND
WINDOW track AS (PARTITION BY mmsi_a, mmsi_b, ts_a, side ORDER BY place)
