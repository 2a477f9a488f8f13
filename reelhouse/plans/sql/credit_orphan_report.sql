-- Per date and side, silver credit rows whose film or person is unknown that date, with the 20 smallest ids.
WITH films AS (SELECT * FROM credit_docs WHERE id IS NOT NULL),
entries AS (
    SELECT landed_path, ingestion_date, 0 AS section, pos, id AS movie_id, e.id AS person_id, 'cast' AS credit_type,
           e."character" AS role
    FROM (SELECT landed_path, ingestion_date, id, generate_subscripts("cast", 1) AS pos, unnest("cast") AS e FROM films)
    UNION ALL
    SELECT landed_path, ingestion_date, 1, pos, id, e.id, 'crew', e.job
    FROM (SELECT landed_path, ingestion_date, id, generate_subscripts(crew, 1) AS pos, unnest(crew) AS e FROM films)
), credits AS (
    SELECT DISTINCT ingestion_date, movie_id, person_id, credit_type, role FROM entries WHERE person_id IS NOT NULL
), known_movies AS (SELECT DISTINCT ingestion_date, id FROM detail_docs WHERE id IS NOT NULL),
people_entries AS (
    SELECT ingestion_date, e.id AS id FROM (SELECT ingestion_date, unnest("cast") AS e FROM credit_docs)
    UNION SELECT ingestion_date, e.id FROM (SELECT ingestion_date, unnest(crew) AS e FROM credit_docs)
), known_people AS (SELECT DISTINCT ingestion_date, id FROM people_entries WHERE id IS NOT NULL),
dates AS (SELECT DISTINCT ingestion_date FROM credits),
movie_orphans AS (
    SELECT c.ingestion_date, c.movie_id AS id FROM credits c
    WHERE NOT EXISTS (SELECT 1 FROM known_movies k WHERE k.ingestion_date = c.ingestion_date AND k.id = c.movie_id)
), person_orphans AS (
    SELECT c.ingestion_date, c.person_id AS id FROM credits c
    WHERE NOT EXISTS (SELECT 1 FROM known_people k WHERE k.ingestion_date = c.ingestion_date AND k.id = c.person_id)
), sides AS (
    SELECT d.ingestion_date, 'movie' AS side, (SELECT count(*) FROM movie_orphans o WHERE o.ingestion_date = d.ingestion_date) AS orphan_rows,
           coalesce((SELECT list(id ORDER BY id) FROM (SELECT DISTINCT id FROM movie_orphans o WHERE o.ingestion_date = d.ingestion_date ORDER BY id LIMIT 20)), []::BIGINT[]) AS sample_ids
    FROM dates d
    UNION ALL
    SELECT d.ingestion_date, 'person', (SELECT count(*) FROM person_orphans o WHERE o.ingestion_date = d.ingestion_date),
           coalesce((SELECT list(id ORDER BY id) FROM (SELECT DISTINCT id FROM person_orphans o WHERE o.ingestion_date = d.ingestion_date ORDER BY id LIMIT 20)), []::BIGINT[])
    FROM dates d
)
SELECT ingestion_date, side, orphan_rows, sample_ids FROM sides
