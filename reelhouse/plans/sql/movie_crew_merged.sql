-- One row per film and crew person: best-ranked department, jobs in (department rank, job) order.
{warehouse}
, ranked AS (
    SELECT movie_id, person_id, department, job,
           coalesce(list_position(['Acting', 'Directing', 'Writing', 'Production', 'Camera', 'Editing', 'Sound', 'Art',
                                   'Costume & Make-Up', 'Visual Effects', 'Lighting', 'Crew'], department), 13) AS rnk,
           CASE WHEN list_position(['Acting', 'Directing', 'Writing', 'Production', 'Camera', 'Editing', 'Sound', 'Art',
                                    'Costume & Make-Up', 'Visual Effects', 'Lighting', 'Crew'], department) IS NULL
                THEN department ELSE '' END AS other
    FROM fact_credit WHERE department <> 'Acting'
)
SELECT movie_id, person_id,
       first(department ORDER BY rnk, other, job) AS department,
       string_agg(job, ' / ' ORDER BY rnk, other, job) AS jobs
FROM ranked GROUP BY movie_id, person_id
