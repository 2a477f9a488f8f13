-- Distinct film ids per date at their first sighting by (year, page, position), reading each year's pages
-- in order and stopping after the first empty or last page.
WITH pages AS (
    SELECT DISTINCT ON (landed_path) * FROM listing_pages
    WHERE source = 'discover' AND discover_year BETWEEN 1970 AND 2026
), stops AS (
    SELECT *, min(CASE WHEN coalesce(len(results), 0) = 0 OR page = total_pages THEN page END)
                  OVER (PARTITION BY ingestion_date, discover_year) AS stop_page
    FROM pages
), entries AS (
    SELECT ingestion_date, discover_year, page, generate_subscripts(results, 1) AS pos, unnest(results) AS r
    FROM stops WHERE stop_page IS NULL OR page <= stop_page
)
SELECT ingestion_date, movie_id, first_year, first_page, first_position FROM (
    SELECT ingestion_date, r.id AS movie_id, CAST(discover_year AS INTEGER) AS first_year, CAST(page AS INTEGER) AS first_page,
           CAST(pos AS INTEGER) AS first_position,
           row_number() OVER (PARTITION BY ingestion_date, r.id ORDER BY discover_year, page, pos) AS rn
    FROM entries WHERE r.id IS NOT NULL)
WHERE rn = 1
