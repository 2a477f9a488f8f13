-- Twenty people with the most distinct films in the Acting department.
{warehouse}
, counts AS (SELECT person_id, count(DISTINCT movie_id) AS movie_count FROM fact_credit
             WHERE department = 'Acting' GROUP BY person_id)
SELECT p.person_id AS actor_id, p.name AS actor_name, p.popularity, c.movie_count
FROM counts c JOIN dim_person p ON p.person_id = c.person_id
ORDER BY c.movie_count DESC, p.popularity DESC NULLS FIRST, p.person_id LIMIT 20
