-- Credits, people, films and credits per film for each department.
{warehouse}
SELECT department, count(*) AS credits, count(DISTINCT person_id) AS people, count(DISTINCT movie_id) AS films,
       round(count(*)::DECIMAL(20, 0) / count(DISTINCT movie_id)::DECIMAL(20, 0), 1)::DECIMAL(10, 1) AS credits_per_film
FROM fact_credit GROUP BY department
