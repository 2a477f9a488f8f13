-- Director and key-craft collaborator name pairs on dated films, at least three films together.
{warehouse}
, dated AS (SELECT movie_id, CAST(year(release_date) AS INTEGER) AS year FROM dim_movie
            WHERE release_date BETWEEN DATE '1900-01-01' AND DATE '2035-12-31'),
directors AS (SELECT c.movie_id, c.person_id, p.name FROM fact_credit c JOIN dim_person p USING (person_id)
              WHERE c.job = 'Director'),
crafts AS (SELECT c.movie_id, c.person_id, p.name, c.job FROM fact_credit c JOIN dim_person p USING (person_id)
           WHERE c.job IN ('Original Music Composer', 'Director of Photography', 'Editor', 'Production Design',
                           'Screenplay')),
agg AS (
    SELECT d.name AS director_name, k.name AS collaborator_name, k.job AS craft,
           count(DISTINCT d.movie_id) AS films_together, min(t.year) AS first_year, max(t.year) AS last_year
    FROM directors d JOIN crafts k ON k.movie_id = d.movie_id AND k.person_id <> d.person_id
    JOIN dated t ON t.movie_id = d.movie_id
    GROUP BY 1, 2, 3
)
SELECT * FROM agg WHERE films_together >= 3
ORDER BY films_together DESC, director_name, collaborator_name, craft LIMIT 40
