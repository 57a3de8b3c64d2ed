-- The accident dates that are exactly a real day written dd/MM/yyyy.
SELECT DISTINCT accident_date, try_strptime(accident_date, '%d/%m/%Y')::DATE AS happened_on
FROM accidents
WHERE regexp_full_match(accident_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
  AND year(try_strptime(accident_date, '%d/%m/%Y')) > 0
