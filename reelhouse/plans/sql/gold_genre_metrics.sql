-- Current films per genre element, with the genre's name from the latest list naming it.
{gold}
, listed AS (
    SELECT ingestion_date, landed_path, generate_subscripts(genres, 1) AS pos, unnest(genres) AS g FROM genre_docs
), genre_names AS (
    SELECT genre_id, genre_name FROM (
        SELECT g.id AS genre_id, g.name AS genre_name,
               row_number() OVER (PARTITION BY g.id ORDER BY ingestion_date DESC, landed_path DESC, pos DESC) AS rn
        FROM listed WHERE g.id IS NOT NULL)
    WHERE rn = 1
), per_genre AS (
    SELECT movie_id, vote_average, revenue, unnest(genre_ids) AS genre_id FROM current_films
), sums AS (
    SELECT genre_id, count(*) AS movie_count, sum(CAST(CAST(CAST(vote_average AS VARCHAR) AS DECIMAL(38, 9)) * 1000000000 AS HUGEINT)) AS s, count(vote_average) AS n,
           coalesce(sum(revenue), 0)::BIGINT AS total_revenue
    FROM per_genre WHERE genre_id IS NOT NULL GROUP BY genre_id
)
SELECT s.genre_id, g.genre_name, s.movie_count, CAST(CASE WHEN s.n = 0 THEN NULL ELSE sign(s) * (abs(s) // (s.n * 1000000) + CASE WHEN 2 * (abs(s) % (s.n * 1000000)) > s.n * 1000000 OR (2 * (abs(s) % (s.n * 1000000)) = s.n * 1000000 AND (abs(s) // (s.n * 1000000)) % 2 = 1) THEN 1 ELSE 0 END) * 0.001 END AS DOUBLE) AS avg_rating, s.total_revenue
FROM sums s LEFT JOIN genre_names g ON g.genre_id = s.genre_id
