-- uses: downsampled_tracks
WITH placed AS (
  SELECT mmsi, ts, floor(lat * 10) AS y, floor(lon * 5) AS x, floor(cog / 30) AS sector
  FROM downsampled_tracks
  WHERE sog >= 1 AND cog >= 0 AND cog < 360
)
SELECT mmsi, ts::DATE AS report_date, count(*) AS points,
  avg(-ln((s + 1) / (c + 12))) AS mean_surprise, max(-ln((s + 1) / (c + 12))) AS max_surprise
FROM (
  SELECT *,
    count(*) OVER (PARTITION BY y, x) - count(*) OVER (PARTITION BY y, x, mmsi) AS c,
    count(*) OVER (PARTITION BY y, x, sector) - count(*) OVER (PARTITION BY y, x, sector, mmsi) AS s
  FROM placed
)
GROUP BY ALL
