-- uses: split_vectors, cleaning_rules
SELECT split_vectors.*,
       raw.list_transform(lambda x, i: IF(x >= 0, x, fills[i]))
          .list_transform(lambda x, i: IF(x IN presence_codes[i], 1, x))::DOUBLE[] AS features
FROM split_vectors, cleaning_rules
