-- Silver dates each loader still has to load: every movies date strictly after its watermark.
WITH loaders AS (
    SELECT loader_name FROM (VALUES ('load_dimensions'), ('load_facts')) t(loader_name)
    UNION SELECT loader_name FROM etl_watermarks
), dates AS (SELECT DISTINCT ingestion_date FROM movies)
SELECT l.loader_name, d.ingestion_date,
       CAST(row_number() OVER (PARTITION BY l.loader_name ORDER BY d.ingestion_date) AS INTEGER) AS pending_rank
FROM loaders l LEFT JOIN etl_watermarks w ON w.loader_name = l.loader_name CROSS JOIN dates d
WHERE w.last_ingestion_date IS NULL OR d.ingestion_date > w.last_ingestion_date
