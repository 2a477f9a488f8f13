-- The 20 most-voted current films of each release year 1970-2026 with at least 300 votes.
WITH current_films AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY ingestion_date DESC) AS rn
                   FROM movies WHERE movie_id IS NOT NULL)
    WHERE rn = 1
), ranked AS (
    SELECT CAST(year(release_date) AS INTEGER) AS release_year, movie_id, title, vote_count,
           row_number() OVER (PARTITION BY year(release_date) ORDER BY vote_count DESC, movie_id) AS rnk
    FROM current_films
    WHERE release_date IS NOT NULL AND year(release_date) BETWEEN 1970 AND 2026 AND vote_count >= 300
)
SELECT release_year, CAST(rnk AS INTEGER) AS rank, movie_id, title, vote_count FROM ranked WHERE rnk <= 20
