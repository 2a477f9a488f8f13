-- Display projection of every film with the default image base, size and title base.
{warehouse}
SELECT movie_id, title,
       CASE WHEN coalesce(poster_path, '') = '' THEN '' ELSE 'https://images.example.org/t/p/w342' || poster_path END AS poster_url,
       CASE WHEN coalesce(backdrop_path, '') = '' THEN '' ELSE 'https://images.example.org/t/p/w342' || backdrop_path END AS backdrop_url,
       CASE WHEN coalesce(imdb_id, '') = '' THEN NULL ELSE 'https://www.imdb.com/title/' || imdb_id END AS external_url,
       CASE WHEN original_title <> title THEN original_title END AS original_title,
       nullif(runtime, 0) AS runtime, nullif(budget, 0) AS budget, nullif(revenue, 0) AS revenue
FROM dim_movie
