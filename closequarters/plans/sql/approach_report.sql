-- uses: reconstruct_encounters
SELECT * EXCLUDE (refinable) REPLACE (
  round(sep_m, 1) AS sep_m, round(cpa_sep_m, 2) AS cpa_sep_m,
  round(min_sog_delta_a, 2) AS min_sog_delta_a, round(min_sog_delta_b, 2) AS min_sog_delta_b,
  round(max_observed_cog_delta, 2) AS max_observed_cog_delta
)
FROM reconstruct_encounters
