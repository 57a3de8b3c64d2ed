-- uses: raw_feature_cells
SELECT feature, cells.code, meaning, count(*) FILTER (label = 0) AS fatal_rows,
       count(*) FILTER (label = 1) AS nonfatal_rows, avg(1 - label) AS fatal_share
FROM raw_feature_cells cells
LEFT JOIN codebook ON field_name = feature AND codebook.code = cells.code
GROUP BY feature, cells.code, meaning
