-- Film-company links of each date's last film document; a repeated company keeps its later element.
WITH last_docs AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ingestion_date, id ORDER BY landed_path DESC) AS rn
                   FROM detail_docs WHERE id IS NOT NULL)
    WHERE rn = 1
), entries AS (
    SELECT ingestion_date, id AS movie_id, generate_subscripts(production_companies, 1) AS pos,
           unnest(production_companies) AS c
    FROM last_docs
)
SELECT movie_id, c.id AS company_id, c.name AS company_name, nullif(c.logo_path, '') AS logo_path,
       nullif(c.origin_country, '') AS origin_country, ingestion_date
FROM (SELECT *, row_number() OVER (PARTITION BY ingestion_date, movie_id, c.id ORDER BY pos DESC) AS rn
      FROM entries WHERE c.id IS NOT NULL)
WHERE rn = 1
