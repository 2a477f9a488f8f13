-- One row of catalog totals; avg_rating weighs each film by its number of genres.
{warehouse}
SELECT (SELECT count(*) FROM dim_movie) AS movie_count,
       (SELECT count(*) FROM dim_person) AS person_count,
       (SELECT count(*) FROM fact_credit) AS credit_count,
       (SELECT avg(rating::DOUBLE) FROM fact_movie_metrics) AS avg_rating,
       (SELECT avg(a) FROM (SELECT avg(rating::DOUBLE) AS a FROM fact_movie_metrics GROUP BY movie_id)) AS avg_rating_per_film
