-- uses: raw_vectors, feature_slots
WITH kept AS (
    SELECT * FROM raw_vectors
    WHERE label = 0
       OR label = 1 AND ('0x' || md5('sample:0|' || row_key)[:8])::BIGINT / 4294967296 < 0.02
), modes AS (
    SELECT slot, code
    FROM (SELECT unnest(raw) AS code, generate_subscripts(raw, 1) AS slot FROM kept)
    GROUP BY slot, code
    QUALIFY row_number() OVER (PARTITION BY slot ORDER BY count(*) DESC, code NULLS FIRST) = 1
), rules AS (
    SELECT list(code ORDER BY slot) AS modes, list(presence_codes ORDER BY slot) AS presence_codes
    FROM modes JOIN feature_slots USING (slot)
), cleaned AS (
    SELECT kept.*, raw.list_transform(lambda x, i: IF(x = -1, modes[i], x))
                      .list_transform(lambda x, i: IF(x IN presence_codes[i], 1, x)) AS codes
    FROM kept, rules
)
SELECT accident_index, vehicle_reference, casualty_reference, label, codes::DOUBLE[] AS features,
       IF(('0x' || md5('split:123|' || row_key)[:8])::BIGINT / 4294967296 < 0.7, 'train', 'test') AS split
FROM cleaned
WHERE len(list_filter(codes, lambda x: x >= 0)) = 11
