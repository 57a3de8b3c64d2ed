-- uses: raw_feature_cells, calendar_days
SELECT year(happened_on)::INT AS accident_year, feature, count(*) AS n_rows,
       count(*) FILTER (label = 0) AS fatal_rows,
       nullif(corr(coalesce(code, 0), label), 'NaN') AS correlation
FROM raw_feature_cells JOIN calendar_days USING (accident_date)
GROUP BY accident_year, feature
