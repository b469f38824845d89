-- Observation count and number of profiled measures.
SELECT count(*) AS n_observations, 30 AS n_features FROM specimens
