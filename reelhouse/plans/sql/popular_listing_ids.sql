-- Ordered film ids of popular pages 1..5 per date; copies of a stored page count once; repeats kept.
WITH pages AS (
    SELECT DISTINCT ON (landed_path) * FROM listing_pages WHERE source = 'popular' AND page BETWEEN 1 AND 5
), entries AS (
    SELECT ingestion_date, page, landed_path, generate_subscripts(results, 1) AS pos, unnest(results) AS r FROM pages
)
SELECT ingestion_date,
       CAST(row_number() OVER (PARTITION BY ingestion_date ORDER BY page, landed_path, pos) AS INTEGER) AS position,
       r.id AS movie_id, r.title AS title
FROM entries WHERE r.id IS NOT NULL
