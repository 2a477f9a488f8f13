-- Silver credits per ingestion date: one row per film, person, credit type and role; the last element wins.
WITH films AS (SELECT * FROM credit_docs WHERE id IS NOT NULL),
entries AS (
    SELECT landed_path, ingestion_date, 0 AS section, pos, id AS movie_id, e.id AS person_id, 'cast' AS credit_type,
           'Acting' AS department, e."character" AS role, e."order" AS ordering
    FROM (SELECT landed_path, ingestion_date, id, generate_subscripts("cast", 1) AS pos, unnest("cast") AS e FROM films)
    UNION ALL
    SELECT landed_path, ingestion_date, 1 AS section, pos, id AS movie_id, e.id AS person_id, 'crew' AS credit_type,
           e.department AS department, e.job AS role, NULL::BIGINT AS ordering
    FROM (SELECT landed_path, ingestion_date, id, generate_subscripts(crew, 1) AS pos, unnest(crew) AS e FROM films)
)
SELECT movie_id, person_id, credit_type, department, role, ordering, ingestion_date
FROM (SELECT *, row_number() OVER (PARTITION BY ingestion_date, movie_id, person_id, credit_type, role
                                   ORDER BY landed_path DESC, section DESC, pos DESC) AS rn
      FROM entries WHERE person_id IS NOT NULL)
WHERE rn = 1
