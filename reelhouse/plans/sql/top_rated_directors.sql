-- Twenty best-rated directors with at least three rated films.
{warehouse}
, rated AS (SELECT DISTINCT movie_id, rating, vote_count FROM fact_movie_metrics),
agg AS (
    SELECT c.person_id AS director_id, p.name AS director_name, count(DISTINCT c.movie_id) AS movie_count,
           CAST(CAST(sign(sum(CAST(r.rating * 100 AS HUGEINT))) * ((2 * abs(sum(CAST(r.rating * 100 AS HUGEINT))) * 1 + count(r.rating)) // nullif(2 * count(r.rating), 0)) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(10, 2)) AS avg_rating, sum(r.vote_count)::BIGINT AS total_votes
    FROM fact_credit c JOIN dim_person p ON p.person_id = c.person_id JOIN rated r ON r.movie_id = c.movie_id
    WHERE c.job = 'Director'
    GROUP BY 1, 2
)
SELECT * FROM agg WHERE movie_count >= 3
ORDER BY avg_rating DESC NULLS FIRST, total_votes DESC NULLS FIRST, director_id LIMIT 20
