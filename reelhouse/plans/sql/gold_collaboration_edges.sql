-- Pairs of people sharing key credits on current films, with film count and year span.
{gold}
SELECT * FROM edges
