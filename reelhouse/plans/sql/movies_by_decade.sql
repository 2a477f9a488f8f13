-- Films, average rating and revenue per release decade of the calendar.
{warehouse}
SELECT CAST(floor(year(m.release_date) / 10) * 10 AS INTEGER) AS decade,
       count(DISTINCT m.movie_id) AS movie_count,
       CAST(CAST(sign(sum(CAST(r.rating * 100 AS HUGEINT))) * ((2 * abs(sum(CAST(r.rating * 100 AS HUGEINT))) * 1 + count(r.rating)) // nullif(2 * count(r.rating), 0)) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(10, 2)) AS avg_rating,
       sum(m.revenue)::BIGINT AS total_revenue
FROM dim_movie m LEFT JOIN ratings r ON r.movie_id = m.movie_id
WHERE m.release_date BETWEEN DATE '1900-01-01' AND DATE '2035-12-31'
GROUP BY 1
