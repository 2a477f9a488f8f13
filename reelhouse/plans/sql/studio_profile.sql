-- Every studio with films: distinct films, revenue over distinct films, mean of distinct ratings, period.
{warehouse}
, films AS (SELECT DISTINCT company_id, movie_id FROM bridge_movie_company),
stats AS (SELECT f.company_id, count(*) AS film_count, sum(m.revenue)::BIGINT AS total_revenue,
                 min(year(m.release_date)) AS first_year, max(year(m.release_date)) AS last_year
          FROM films f LEFT JOIN dim_movie m ON m.movie_id = f.movie_id GROUP BY 1),
rated AS (SELECT f.company_id, avg(r.rating::DOUBLE) AS avg_rating FROM films f JOIN ratings r ON r.movie_id = f.movie_id
          GROUP BY 1)
SELECT c.company_id, c.name, s.film_count, s.total_revenue, r.avg_rating,
       CASE WHEN s.first_year IS NULL THEN '—'
            WHEN s.last_year >= year(current_date) AND s.first_year = s.last_year THEN 'Active'
            WHEN s.last_year >= year(current_date) THEN CAST(s.first_year AS VARCHAR) || '–Active'
            WHEN s.first_year = s.last_year THEN CAST(s.first_year AS VARCHAR)
            ELSE CAST(s.first_year AS VARCHAR) || '–' || CAST(s.last_year AS VARCHAR) END AS period
FROM dim_company c JOIN stats s ON s.company_id = c.company_id LEFT JOIN rated r ON r.company_id = c.company_id
