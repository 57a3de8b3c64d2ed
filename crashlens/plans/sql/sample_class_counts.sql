-- uses: balanced_sample
SELECT label, count(*) AS n_rows FROM balanced_sample GROUP BY label
