-- Fifty most frequent repeat pairings of people who both have acting credits.
{warehouse}
{gold_edges}
, actors AS (SELECT DISTINCT person_id FROM fact_credit WHERE department = 'Acting')
SELECT e.person_a_id AS actor_1_id, a.name AS actor_1_name, e.person_b_id AS actor_2_id, b.name AS actor_2_name,
       e.films_together AS movies_together
FROM fact_collaboration e
JOIN dim_person a ON a.person_id = e.person_a_id JOIN dim_person b ON b.person_id = e.person_b_id
WHERE e.films_together >= 2 AND e.person_a_id IN (SELECT person_id FROM actors)
  AND e.person_b_id IN (SELECT person_id FROM actors)
ORDER BY movies_together DESC, actor_1_name, actor_2_name, actor_1_id, actor_2_id LIMIT 50
