-- uses: ordered_fixes
SELECT mmsi, vessel_type,
  contains(lower(vessel_type), 'cargo') AS is_cargo,
  contains(lower(vessel_type), 'tug') AS is_tug,
  regexp_matches(lower(vessel_type), 'tug|towing|craft|work|service|other|unknown') AS is_tug_like,
  mmsi IN (SELECT mmsi FROM type_overrides) AS overridden,
  count(*) AS fixes, min(ts) AS first_ts, max(ts) AS last_ts
FROM ordered_fixes
GROUP BY mmsi, vessel_type
