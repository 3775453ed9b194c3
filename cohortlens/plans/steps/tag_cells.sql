SELECT row_id, patient_id, coalesce(tagged, []) AS cells
FROM expression_rows
LEFT JOIN (
    SELECT row_id, list({item: raw_value, tag: diagnosis} ORDER BY pos) AS tagged
    FROM stored_cells
    GROUP BY row_id
) USING (row_id)
