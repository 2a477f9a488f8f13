, current_films AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY ingestion_date DESC) AS rn
                   FROM movies WHERE movie_id IS NOT NULL)
    WHERE rn = 1
), current_credits AS (
    SELECT DISTINCT c.movie_id, c.person_id, c.credit_type, c.role, c.ordering
    FROM credits_bridge c JOIN current_films f ON f.movie_id = c.movie_id AND f.ingestion_date = c.ingestion_date
), key_credits AS (
    SELECT DISTINCT movie_id, person_id FROM current_credits
    WHERE person_id IS NOT NULL AND ((credit_type = 'cast' AND ordering IS NOT NULL AND ordering < 10)
          OR (credit_type = 'crew' AND role IN ('Director', 'Screenplay', 'Writer', 'Story', 'Original Music Composer',
              'Director of Photography', 'Editor', 'Production Design', 'Producer')))
), fact_collaboration AS (
    SELECT a.person_id AS person_a_id, b.person_id AS person_b_id, count(*) AS films_together,
           CAST(min(year(f.release_date)) AS INTEGER) AS first_year, CAST(max(year(f.release_date)) AS INTEGER) AS last_year
    FROM key_credits a JOIN key_credits b ON a.movie_id = b.movie_id AND a.person_id < b.person_id
    JOIN current_films f ON f.movie_id = a.movie_id
    WHERE a.person_id IN (SELECT person_id FROM dim_person) AND b.person_id IN (SELECT person_id FROM dim_person)
    GROUP BY 1, 2
)
