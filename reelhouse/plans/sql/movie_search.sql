-- The first page (24 films) of the default search: every film, newest release first.
{warehouse}
, films AS (
    SELECT m.movie_id, m.title, m.release_date, m.revenue, max(f.rating) AS top_rating
    FROM dim_movie m LEFT JOIN fact_movie_metrics f ON f.movie_id = m.movie_id GROUP BY 1, 2, 3, 4
), ranked AS (
    SELECT *, CAST(row_number() OVER (ORDER BY release_date DESC NULLS LAST, movie_id) AS INTEGER) AS position,
           count(*) OVER () AS total_matches
    FROM films
)
SELECT position, movie_id, title, release_date, revenue, top_rating, total_matches FROM ranked WHERE position <= 24
