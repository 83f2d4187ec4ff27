-- uses: ranked_encounters
FROM ranked_encounters QUALIFY place = min(place) OVER (PARTITION BY mmsi_a, mmsi_b, ts_a)
