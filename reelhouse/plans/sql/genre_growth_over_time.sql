-- Distinct films per genre and release year, latest years first.
{warehouse}
, pairs AS (SELECT DISTINCT movie_id, genre_id FROM fact_movie_metrics)
SELECT g.genre_id, g.genre_name, CAST(year(m.release_date) AS INTEGER) AS year, count(DISTINCT p.movie_id) AS movie_count
FROM pairs p JOIN dim_genre g ON g.genre_id = p.genre_id JOIN dim_movie m ON m.movie_id = p.movie_id
WHERE m.release_date BETWEEN DATE '1900-01-01' AND DATE '2035-12-31'
GROUP BY 1, 2, 3
ORDER BY year DESC, genre_name, genre_id LIMIT 300
