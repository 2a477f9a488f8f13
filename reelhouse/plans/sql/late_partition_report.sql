-- Partitions at or before a loader's watermark whose first write came after the loader ran.
WITH writes AS (
    SELECT ingestion_date, min(written_at) AS first_written_at, count(*) AS rows FROM movies GROUP BY ingestion_date
)
SELECT w.loader_name, p.ingestion_date, p.first_written_at, p.rows
FROM etl_watermarks w CROSS JOIN writes p
WHERE p.ingestion_date <= w.last_ingestion_date AND p.first_written_at > w.updated_at
