-- The bridge_movie_company table of the warehouse after loading every silver date.
{warehouse}
SELECT * FROM bridge_movie_company
