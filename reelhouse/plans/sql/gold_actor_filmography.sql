-- Cast credits among current films per person, with the exact mean rating of those films.
{gold}
, sums AS (
    SELECT c.person_id, count(*) AS film_count, sum(CAST(CAST(CAST(f.vote_average AS VARCHAR) AS DECIMAL(38, 9)) * 1000000000 AS HUGEINT)) AS s, count(f.vote_average) AS n
    FROM current_credits c JOIN current_films f ON f.movie_id = c.movie_id
    WHERE c.credit_type = 'cast' AND c.person_id IS NOT NULL
    GROUP BY c.person_id
)
SELECT sums.person_id, names.name, film_count, CAST(CASE WHEN n = 0 THEN NULL ELSE sign(s) * (abs(s) // (n * 1000000) + CASE WHEN 2 * (abs(s) % (n * 1000000)) > n * 1000000 OR (2 * (abs(s) % (n * 1000000)) = n * 1000000 AND (abs(s) // (n * 1000000)) % 2 = 1) THEN 1 ELSE 0 END) * 0.001 END AS DOUBLE) AS avg_rating
FROM sums LEFT JOIN names ON names.person_id = sums.person_id
