-- Current films, mean rating (exact, 3 places, half to even) and revenue per release decade.
{gold}
, sums AS (
    SELECT CAST(floor(year(release_date) / 10) * 10 AS INTEGER) AS decade, count(*) AS movie_count,
           sum(CAST(CAST(CAST(vote_average AS VARCHAR) AS DECIMAL(38, 9)) * 1000000000 AS HUGEINT)) AS s, count(vote_average) AS n,
           coalesce(sum(revenue), 0)::BIGINT AS total_revenue
    FROM current_films WHERE release_date IS NOT NULL GROUP BY 1
)
SELECT decade, movie_count, CAST(CASE WHEN n = 0 THEN NULL ELSE sign(s) * (abs(s) // (n * 1000000) + CASE WHEN 2 * (abs(s) % (n * 1000000)) > n * 1000000 OR (2 * (abs(s) % (n * 1000000)) = n * 1000000 AND (abs(s) // (n * 1000000)) % 2 = 1) THEN 1 ELSE 0 END) * 0.001 END AS DOUBLE) AS avg_rating, total_revenue FROM sums
