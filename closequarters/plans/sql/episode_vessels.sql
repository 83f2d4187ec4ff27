-- uses: encounter_episodes
SELECT *, unnest([mmsi_a, mmsi_b]) AS mmsi FROM encounter_episodes
