-- uses: case_fixes
SELECT mmsi_a, mmsi_b, ts_a, side, seq, mmsi, name, ts, lat, lon, sog, cog, heading, sog_delta
FROM case_fixes
