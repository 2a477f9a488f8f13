-- Films and revenue per genre over distinct film-genre pairs of the metrics fact.
{warehouse}
, pairs AS (SELECT DISTINCT movie_id, genre_id FROM fact_movie_metrics)
SELECT g.genre_id, g.genre_name, count(DISTINCT p.movie_id) AS movie_count, sum(m.revenue)::BIGINT AS total_revenue,
       CAST(CAST(sign(sum(CAST(m.revenue AS HUGEINT))) * ((2 * abs(sum(CAST(m.revenue AS HUGEINT))) * 100 + count(m.revenue)) // nullif(2 * count(m.revenue), 0)) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(12, 2)) AS avg_revenue_per_movie
FROM pairs p JOIN dim_genre g ON g.genre_id = p.genre_id JOIN dim_movie m ON m.movie_id = p.movie_id
GROUP BY g.genre_id, g.genre_name
