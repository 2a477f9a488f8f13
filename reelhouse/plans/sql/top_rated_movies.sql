-- Twelve films with the highest rating in the warehouse.
{warehouse}
, best AS (SELECT m.movie_id, m.title, max(f.rating) AS top_rating
           FROM dim_movie m LEFT JOIN fact_movie_metrics f ON f.movie_id = m.movie_id GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY top_rating DESC NULLS LAST, movie_id) AS INTEGER) AS position,
       movie_id, title, top_rating
FROM best ORDER BY top_rating DESC NULLS LAST, movie_id LIMIT 12
