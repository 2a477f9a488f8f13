-- Film-language links of each date's last film document; a repeated code keeps its later element.
WITH last_docs AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ingestion_date, id ORDER BY landed_path DESC) AS rn
                   FROM detail_docs WHERE id IS NOT NULL)
    WHERE rn = 1
), entries AS (
    SELECT ingestion_date, id AS movie_id, generate_subscripts(spoken_languages, 1) AS pos,
           unnest(spoken_languages) AS l
    FROM last_docs
)
SELECT movie_id, l.iso_639_1 AS language_code, l.name AS language_name, l.english_name, ingestion_date
FROM (SELECT *, row_number() OVER (PARTITION BY ingestion_date, movie_id, l.iso_639_1 ORDER BY pos DESC) AS rn
      FROM entries WHERE l.iso_639_1 IS NOT NULL)
WHERE rn = 1
