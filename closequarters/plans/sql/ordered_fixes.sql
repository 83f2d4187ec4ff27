-- uses: located_reports
SELECT *,
  CASE WHEN prev_cog IS NULL THEN 0
       WHEN abs(cog - prev_cog) > 180 THEN 360 - abs(cog - prev_cog)
       ELSE abs(cog - prev_cog) END AS cog_delta
FROM (
  SELECT *, date_trunc('minute', ts) AS minute_ts,
    row_number() OVER track AS place, lag(cog) OVER track AS prev_cog
  FROM located_reports
  WHERE abs(lat - 55.225) <= 92600 / 111132
    AND abs(lon - 14.245) <= 92600 / (111132 * cos(radians(55.225)))
  WINDOW track AS (
    PARTITION BY mmsi
    ORDER BY ts, lat, lon, sog, cog NULLS FIRST, heading_raw NULLS FIRST, heading, length_m,
      name NULLS FIRST, nav_status NULLS FIRST, vessel_type
  )
)
