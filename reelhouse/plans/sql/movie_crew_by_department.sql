-- Crew of every film by department in rank order; people by name (nulls first), then id.
{warehouse}
, ranked AS (
    SELECT movie_id, person_id, department, job,
           coalesce(list_position(['Acting', 'Directing', 'Writing', 'Production', 'Camera', 'Editing', 'Sound', 'Art',
                                   'Costume & Make-Up', 'Visual Effects', 'Lighting', 'Crew'], department), 13) AS rnk,
           CASE WHEN list_position(['Acting', 'Directing', 'Writing', 'Production', 'Camera', 'Editing', 'Sound', 'Art',
                                    'Costume & Make-Up', 'Visual Effects', 'Lighting', 'Crew'], department) IS NULL
                THEN department ELSE '' END AS other
    FROM fact_credit WHERE department <> 'Acting'
), merged AS (
    SELECT movie_id, person_id, first(department ORDER BY rnk, other, job) AS department,
           first(rnk ORDER BY rnk, other, job) AS rnk, first(other ORDER BY rnk, other, job) AS other
    FROM ranked GROUP BY movie_id, person_id
), grouped AS (
    SELECT m.movie_id, m.department, min(m.rnk) AS rnk, min(m.other) AS other,
           list(p.name ORDER BY p.name ASC NULLS FIRST, m.person_id) AS people, count(*) AS person_count
    FROM merged m LEFT JOIN dim_person p ON p.person_id = m.person_id
    GROUP BY m.movie_id, m.department
)
SELECT movie_id, department,
       CAST(row_number() OVER (PARTITION BY movie_id ORDER BY rnk, other) AS INTEGER) AS dept_position,
       people, person_count
FROM grouped
