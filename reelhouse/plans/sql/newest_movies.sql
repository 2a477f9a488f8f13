-- The twelve newest films by release date.
{warehouse}
SELECT CAST(row_number() OVER (ORDER BY release_date DESC NULLS LAST, movie_id) AS INTEGER) AS position,
       movie_id, title, release_date, poster_path
FROM dim_movie ORDER BY release_date DESC NULLS LAST, movie_id LIMIT 12
