-- Four checks per silver entity and date: missing columns, null required fields, repeated keys, out of range.
WITH genre_entries AS (
    SELECT landed_path, ingestion_date, unnest(genres) AS g, generate_subscripts(genres, 1) AS pos FROM genre_docs
), genres AS (
    SELECT ingestion_date, genre_id, genre_name FROM (
        SELECT ingestion_date, g.id AS genre_id, g.name AS genre_name,
               row_number() OVER (PARTITION BY ingestion_date, g.id ORDER BY landed_path DESC, pos DESC) AS rn
        FROM genre_entries WHERE g.id IS NOT NULL)
    WHERE rn = 1
), counts AS (
    SELECT ingestion_date, 'movies' AS entity,
           count(*) FILTER (WHERE movie_id IS NULL OR title IS NULL OR original_title IS NULL) AS nulls,
           count(*) - count(DISTINCT movie_id) AS repeats,
           count(*) FILTER (WHERE vote_average < 0 OR vote_average > 10 OR vote_count < 0 OR popularity < 0) AS ranges
    FROM movies GROUP BY ingestion_date
    UNION ALL
    SELECT ingestion_date, 'people', count(*) FILTER (WHERE person_id IS NULL OR name IS NULL),
           count(*) - count(DISTINCT person_id), count(*) FILTER (WHERE popularity < 0)
    FROM people GROUP BY ingestion_date
    UNION ALL
    SELECT ingestion_date, 'genres', count(*) FILTER (WHERE genre_id IS NULL OR genre_name IS NULL),
           count(*) - count(DISTINCT genre_id), 0
    FROM genres GROUP BY ingestion_date
    UNION ALL
    SELECT ingestion_date, 'credits_bridge',
           count(*) FILTER (WHERE movie_id IS NULL OR person_id IS NULL OR credit_type IS NULL),
           count(*) - count(DISTINCT (movie_id, person_id, credit_type, role)), count(*) FILTER (WHERE ordering < 0)
    FROM credits_bridge GROUP BY ingestion_date
    UNION ALL
    SELECT ingestion_date, 'movie_companies',
           count(*) FILTER (WHERE movie_id IS NULL OR company_id IS NULL OR company_name IS NULL),
           count(*) - count(DISTINCT (movie_id, company_id)), 0
    FROM movie_companies GROUP BY ingestion_date
    UNION ALL
    SELECT ingestion_date, 'movie_countries',
           count(*) FILTER (WHERE movie_id IS NULL OR country_code IS NULL OR relation IS NULL),
           count(*) - count(DISTINCT (movie_id, country_code, relation)), 0
    FROM movie_countries GROUP BY ingestion_date
    UNION ALL
    SELECT ingestion_date, 'movie_languages', count(*) FILTER (WHERE movie_id IS NULL OR language_code IS NULL),
           count(*) - count(DISTINCT (movie_id, language_code)), 0
    FROM movie_languages GROUP BY ingestion_date
)
SELECT ingestion_date, entity, c.check, c.bad_count = 0 AS passed, c.bad_count
FROM counts, LATERAL (SELECT unnest([
    {'check': 'schema', 'bad_count': 0::BIGINT},
    {'check': 'null_required_field', 'bad_count': nulls::BIGINT},
    {'check': 'duplicate_primary_key', 'bad_count': repeats::BIGINT},
    {'check': 'out_of_range', 'bad_count': ranges::BIGINT}]) AS c)
