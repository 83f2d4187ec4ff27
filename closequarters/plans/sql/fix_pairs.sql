-- Every pair of two vessels' fixes in the same or adjacent minutes, with the outcome of each test.
-- uses: ordered_fixes
SELECT *,
  lat_apart <= 300 / 111132 AND lon_apart <= 300 / (111132 * cos(radians(55.225))) AS in_band,
  abs(hdg_a - hdg_b) > 36 AND abs(hdg_a - hdg_b) < 324 AS crossing,
  sog_a + sog_b >= 14 AS at_speed,
  contains(lower(type_a), 'cargo')
    AND regexp_matches(lower(type_b), 'tug|towing|craft|work|service|other|unknown')
    OR contains(lower(type_a), 'tug') AND contains(lower(type_b), 'cargo') AS roles,
  sep_m <= (len_a + len_b) / 2 + 50 AS hull,
  max_observed_cog_delta >= 15 AS cog_anomaly_detected
FROM (
  SELECT
    a.mmsi AS mmsi_a, a.name AS name_a, a.ts AS ts_a, a.lat AS lat_a, a.lon AS lon_a,
    a.sog AS sog_a, a.heading AS hdg_a, a.length_m AS len_a, a.cog_delta AS cog_delta_a,
    b.mmsi AS mmsi_b, b.name AS name_b, b.ts AS ts_b, b.lat AS lat_b, b.lon AS lon_b,
    b.sog AS sog_b, b.heading AS hdg_b, b.length_m AS len_b, b.cog_delta AS cog_delta_b,
    a.vessel_type AS type_a, b.vessel_type AS type_b,
    a.reported_type AS reported_a, b.reported_type AS reported_b,
    a.minute_ts, a.minute_ts = b.minute_ts AS same_minute,
    greatest(a.file_date, b.file_date) AS known,
    abs(a.lat - b.lat) AS lat_apart, abs(a.lon - b.lon) AS lon_apart,
    great_circle_m(a.lat, a.lon, b.lat, b.lon) AS sep_m,
    greatest(coalesce(a.cog_delta, 0), coalesce(b.cog_delta, 0)) AS max_observed_cog_delta
  FROM (SELECT *, minute_ts + to_minutes(unnest([-1, 0, 1])) AS other_minute FROM ordered_fixes) a
  JOIN ordered_fixes b ON b.minute_ts = a.other_minute AND a.mmsi < b.mmsi
)
