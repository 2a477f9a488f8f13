-- One row per person and film: labels in (department rank, job) order, newest films first.
{warehouse}
, labelled AS (
    SELECT c.person_id, c.movie_id, c.job,
           coalesce(list_position(['Acting', 'Directing', 'Writing', 'Production', 'Camera', 'Editing', 'Sound', 'Art',
                                   'Costume & Make-Up', 'Visual Effects', 'Lighting', 'Crew'], c.department), 13) AS rnk,
           CASE WHEN list_position(['Acting', 'Directing', 'Writing', 'Production', 'Camera', 'Editing', 'Sound', 'Art',
                                    'Costume & Make-Up', 'Visual Effects', 'Lighting', 'Crew'], c.department) IS NULL
                THEN c.department ELSE '' END AS other,
           CASE WHEN c.department = 'Acting' AND coalesce(c.character_name, '') <> '' THEN c.character_name
                ELSE c.job END AS label
    FROM fact_credit c
), merged AS (
    SELECT person_id, movie_id, string_agg(label, ' / ' ORDER BY rnk, other, job) AS labels
    FROM labelled GROUP BY person_id, movie_id
)
SELECT g.person_id, g.movie_id,
       CAST(row_number() OVER (PARTITION BY g.person_id ORDER BY m.release_date DESC NULLS LAST, g.movie_id) AS INTEGER)
           AS position,
       m.title, m.release_date, g.labels
FROM merged g JOIN dim_movie m ON m.movie_id = g.movie_id
