-- uses: cleaned_vectors, population_weights
SELECT cleaned_vectors.*, list_dot_product(features, weights_0) AS score_0,
       list_dot_product(features, weights_1) AS score_1,
       1 / (1 + exp(score_0 - score_1)) AS p_nonfatal, (score_1 > score_0)::INT AS prediction
FROM cleaned_vectors, population_weights
