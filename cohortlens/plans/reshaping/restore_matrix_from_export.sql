SELECT matrix AS cohort, slot AS position, arg_min(item, pos) AS patient_id,
       string_agg(coalesce(item, ''), ',' ORDER BY pos) AS line
FROM export_items
WHERE matrix <> 'tagged' AND slot > 0
GROUP BY matrix, slot
