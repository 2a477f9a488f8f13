-- Billed cast of every film: ordering, then job, then person.
{warehouse}
SELECT c.movie_id,
       CAST(row_number() OVER (PARTITION BY c.movie_id ORDER BY c.ordering ASC NULLS LAST, c.job, c.person_id) AS INTEGER)
           AS position,
       c.person_id, p.name, c.character_name, c.ordering
FROM fact_credit c LEFT JOIN dim_person p ON p.person_id = c.person_id
WHERE c.department = 'Acting'
