SELECT reading_id, raw_value, coalesce(value, 0) AS value, numbers.value IS NULL AS is_missing
FROM gene_readings LEFT JOIN numbers USING (raw_value)
