SELECT line_id,
       CASE WHEN len(fields) < 2 THEN 'rejected' ELSE coalesce(cohort, 'other') END AS folder,
       CASE WHEN len(fields) >= 2 THEN fields[1] END AS patient_id,
       len(fields)::INT AS n_fields
FROM file_lines LEFT JOIN cohorts ON diagnosis = trimmed_fields[2]
WHERE trimmed_fields[2] IS DISTINCT FROM 'DIAGNOSIS'
