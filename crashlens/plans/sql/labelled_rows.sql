-- uses: joined_rows
SELECT * EXCLUDE (accident_severity), IF(accident_severity IN (0, 1), 0, 1) AS label
FROM joined_rows
WHERE accident_severity IN (0, 1, 2, 3)
