-- Every person: distinct films, credits, mean of distinct film ratings and career period (current year).
{warehouse}
, per_film AS (SELECT person_id, movie_id, count(*) AS credits FROM fact_credit GROUP BY 1, 2),
stats AS (SELECT person_id, count(*) AS film_count, sum(credits) AS credit_count FROM per_film GROUP BY 1),
rated AS (SELECT f.person_id, avg(r.rating::DOUBLE) AS avg_rating
          FROM per_film f JOIN ratings r ON r.movie_id = f.movie_id GROUP BY 1),
years AS (SELECT f.person_id, min(year(m.release_date)) AS first_year, max(year(m.release_date)) AS last_year
          FROM per_film f JOIN dim_movie m ON m.movie_id = f.movie_id GROUP BY 1)
SELECT p.person_id, p.name, coalesce(s.film_count, 0) AS film_count, coalesce(s.credit_count, 0)::BIGINT AS credit_count,
       r.avg_rating,
       CASE WHEN y.first_year IS NULL THEN '—'
            WHEN y.last_year >= year(current_date) AND y.first_year = y.last_year THEN 'Active'
            WHEN y.last_year >= year(current_date) THEN CAST(y.first_year AS VARCHAR) || '–Active'
            WHEN y.first_year = y.last_year THEN CAST(y.first_year AS VARCHAR)
            ELSE CAST(y.first_year AS VARCHAR) || '–' || CAST(y.last_year AS VARCHAR) END AS career_period
FROM dim_person p LEFT JOIN stats s ON s.person_id = p.person_id LEFT JOIN rated r ON r.person_id = p.person_id
LEFT JOIN years y ON y.person_id = p.person_id
