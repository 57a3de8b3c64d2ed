-- uses: split_vectors, feature_slots
-- One row: the fill values learned from the labelled train rows, and the presence codes.
WITH modes AS (
    SELECT slot, code
    FROM (SELECT unnest(raw) AS code, generate_subscripts(raw, 1) AS slot
          FROM split_vectors WHERE split = 'train' AND label IS NOT NULL)
    WHERE code >= 0
    GROUP BY slot, code
    QUALIFY row_number() OVER (PARTITION BY slot ORDER BY count(*) DESC, code) = 1
)
SELECT list(coalesce(code, 0) ORDER BY slot) AS fills, list(presence_codes ORDER BY slot) AS presence_codes
FROM feature_slots LEFT JOIN modes USING (slot)
