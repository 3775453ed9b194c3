SELECT cluster_id, coalesce(cohort, 'other') AS cohort, count(*) AS n_readings,
       avg(value) AS mean_value, stddev_pop(value) AS std_value
FROM (SELECT DISTINCT * FROM gene_readings)
JOIN numbers USING (raw_value)
JOIN distinct_members USING (gene_id)
LEFT JOIN cohorts USING (diagnosis)
GROUP BY ALL
