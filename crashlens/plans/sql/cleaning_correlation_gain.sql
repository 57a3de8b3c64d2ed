-- uses: raw_feature_cells, feature_slots
WITH modes AS (
    SELECT feature, code AS mode FROM raw_feature_cells GROUP BY feature, code
    QUALIFY row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, code NULLS FIRST) = 1
), stages AS (
    SELECT feature, label, code, IF(code = -1, mode, code) AS imputed,
           IF(imputed IN presence_codes, 1, imputed) AS collapsed
    FROM raw_feature_cells JOIN modes USING (feature)
)
SELECT feature, nullif(corr(coalesce(code, 0), label), 'NaN') AS correlation_raw,
       nullif(corr(coalesce(imputed, 0), label), 'NaN') AS correlation_imputed,
       nullif(corr(coalesce(collapsed, 0), label), 'NaN') AS correlation_collapsed
FROM feature_slots LEFT JOIN stages USING (feature)
GROUP BY feature
