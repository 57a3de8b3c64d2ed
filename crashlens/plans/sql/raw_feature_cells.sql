-- uses: raw_vectors, feature_slots
SELECT label, accident_date, slot, feature, presence_codes, code
FROM (SELECT label, accident_date, unnest(raw) AS code, generate_subscripts(raw, 1) AS slot
      FROM raw_vectors WHERE label IS NOT NULL)
JOIN feature_slots USING (slot)
