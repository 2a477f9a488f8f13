-- Career or activity period of every person and studio with a film, as of the current year.
{warehouse}
, person_films AS (SELECT DISTINCT person_id AS id, movie_id FROM fact_credit),
studio_films AS (SELECT DISTINCT company_id AS id, movie_id FROM bridge_movie_company),
spans AS (
    SELECT 'person' AS entity, f.id, CAST(min(year(m.release_date)) AS INTEGER) AS first_year,
           CAST(max(year(m.release_date)) AS INTEGER) AS last_year
    FROM person_films f JOIN dim_movie m ON m.movie_id = f.movie_id GROUP BY f.id
    UNION ALL
    SELECT 'company', f.id, CAST(min(year(m.release_date)) AS INTEGER), CAST(max(year(m.release_date)) AS INTEGER)
    FROM studio_films f JOIN dim_movie m ON m.movie_id = f.movie_id GROUP BY f.id
)
SELECT entity, id, first_year, last_year,
       CASE WHEN first_year IS NULL THEN '—'
            WHEN last_year >= year(current_date) AND first_year = last_year THEN 'Active'
            WHEN last_year >= year(current_date) THEN CAST(first_year AS VARCHAR) || '–Active'
            WHEN first_year = last_year THEN CAST(first_year AS VARCHAR)
            ELSE CAST(first_year AS VARCHAR) || '–' || CAST(last_year AS VARCHAR) END AS label
FROM spans
