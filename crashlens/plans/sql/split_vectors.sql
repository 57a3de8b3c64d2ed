-- uses: raw_vectors
SELECT *, IF(('0x' || md5('split:123|' || accident_index)[:8])::BIGINT / 4294967296 < 0.7,
             'train', 'test') AS split
FROM raw_vectors
