-- Each person's repeat collaborators (two or more films) from either end of an edge, strongest first.
{warehouse}
{gold_edges}
, both_ends AS (
    SELECT person_a_id AS person_id, person_b_id AS collaborator_id, films_together, first_year, last_year
    FROM fact_collaboration WHERE films_together >= 2
    UNION ALL
    SELECT person_b_id, person_a_id, films_together, first_year, last_year
    FROM fact_collaboration WHERE films_together >= 2
)
SELECT b.person_id, b.collaborator_id, p.name AS collaborator_name, b.films_together, b.first_year, b.last_year,
       CAST(row_number() OVER (PARTITION BY b.person_id ORDER BY b.films_together DESC, b.collaborator_id) AS INTEGER)
           AS rank
FROM both_ends b LEFT JOIN dim_person p ON p.person_id = b.collaborator_id
