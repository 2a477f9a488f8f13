-- Film-person pairs with top-ten billing or a key crew job among current films.
{gold}
SELECT movie_id, person_id FROM key_credits
