SELECT make_timestamp(epoch_us(measured_at))::DATE AS day, gene_id,
       count(*) FILTER (NOT late) AS n_readings,
       count(*) FILTER (NOT late AND value IS NULL) AS n_missing,
       count(*) FILTER (late) AS n_late,
       avg(value) FILTER (NOT late) AS mean_value
FROM (
    SELECT DISTINCT *, epoch_us(received_at) - epoch_us(measured_at) > 24 * 3600e6 AS late
    FROM gene_readings
    WHERE gene_id IS NOT NULL AND measured_at IS NOT NULL
)
LEFT JOIN numbers USING (raw_value)
GROUP BY ALL
