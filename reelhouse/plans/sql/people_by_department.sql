-- The first page (30 people) of people holding an Acting credit, most popular first.
{warehouse}
, ranked AS (
    SELECT person_id, name, popularity,
           CAST(row_number() OVER (ORDER BY popularity DESC NULLS LAST, person_id) AS INTEGER) AS position,
           count(*) OVER () AS total_matches
    FROM dim_person WHERE person_id IN (SELECT person_id FROM fact_credit WHERE department = 'Acting')
)
SELECT position, person_id, name, popularity, total_matches FROM ranked WHERE position <= 30
