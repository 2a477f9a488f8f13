-- Production rows, then origin rows named by the document's last production entry with that code.
WITH last_docs AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ingestion_date, id ORDER BY landed_path DESC) AS rn
                   FROM detail_docs WHERE id IS NOT NULL)
    WHERE rn = 1
), production AS (
    SELECT ingestion_date, id AS movie_id, generate_subscripts(production_countries, 1) AS pos,
           unnest(production_countries) AS p
    FROM last_docs
), origin AS (
    SELECT ingestion_date, id AS movie_id, len(coalesce(production_countries, [])) + generate_subscripts(origin_country, 1) AS pos,
           unnest(origin_country) AS code, production_countries
    FROM last_docs
), entries AS (
    SELECT ingestion_date, movie_id, pos, p.iso_3166_1 AS country_code, p.name AS country_name, 'production' AS relation
    FROM production
    UNION ALL
    SELECT ingestion_date, movie_id, pos, code AS country_code,
           list_filter(coalesce(production_countries, []), lambda x: x.iso_3166_1 = code)[-1].name AS country_name,
           'origin' AS relation
    FROM origin
)
SELECT movie_id, country_code, country_name, relation, ingestion_date
FROM (SELECT *, row_number() OVER (PARTITION BY ingestion_date, movie_id, country_code, relation ORDER BY pos DESC) AS rn
      FROM entries WHERE country_code IS NOT NULL)
WHERE rn = 1
