"""Explicit schemas of the landed documents and of the silver tables.

Documents are always read with these schemas, never inferred, so a missing field is a
null column rather than a plan change, and numeric and date scalars arrive as text to
be cast leniently.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
STR = T.StringType()
DBL = T.DoubleType()
DATE = T.DateType()
TS = T.TimestampType()
INT = T.IntegerType()


def _fields(*pairs) -> list[T.StructField]:
    return [T.StructField(name, dtype, True) for name, dtype in pairs]


GENRE_ENTRY = T.StructType(_fields(("id", LONG), ("name", STR)))
COLLECTION = T.StructType(_fields(("id", LONG), ("name", STR), ("poster_path", STR)))
COMPANY_ENTRY = T.StructType(_fields(("id", LONG), ("name", STR), ("logo_path", STR), ("origin_country", STR)))
COUNTRY_ENTRY = T.StructType(_fields(("iso_3166_1", STR), ("name", STR)))
LANGUAGE_ENTRY = T.StructType(_fields(("iso_639_1", STR), ("name", STR), ("english_name", STR)))
CAST_ENTRY = T.StructType(_fields(
    ("id", LONG), ("name", STR), ("gender", LONG), ("popularity", DBL), ("profile_path", STR),
    ("known_for_department", STR), ("character", STR), ("order", LONG)))
CREW_ENTRY = T.StructType(_fields(
    ("id", LONG), ("name", STR), ("gender", LONG), ("popularity", DBL), ("profile_path", STR),
    ("known_for_department", STR), ("department", STR), ("job", STR)))
LISTING_ENTRY = T.StructType(_fields(("id", LONG), ("title", STR)))

# Body of one film-details document, as the catalog service sends it.
DETAIL_BODY = _fields(
    ("id", LONG), ("title", STR), ("original_title", STR), ("release_date", STR), ("runtime", STR),
    ("budget", STR), ("revenue", STR), ("vote_average", STR), ("vote_count", STR), ("popularity", STR),
    ("original_language", STR), ("status", STR), ("overview", STR), ("tagline", STR),
    ("poster_path", STR), ("backdrop_path", STR), ("imdb_id", STR), ("homepage", STR),
    ("belongs_to_collection", COLLECTION),
    ("genres", T.ArrayType(GENRE_ENTRY)),
    ("production_companies", T.ArrayType(COMPANY_ENTRY)),
    ("production_countries", T.ArrayType(COUNTRY_ENTRY)),
    ("origin_country", T.ArrayType(STR)),
    ("spoken_languages", T.ArrayType(LANGUAGE_ENTRY)),
)
CREDIT_BODY = _fields(("id", LONG), ("cast", T.ArrayType(CAST_ENTRY)), ("crew", T.ArrayType(CREW_ENTRY)))
GENRE_BODY = _fields(("genres", T.ArrayType(GENRE_ENTRY)))
LISTING_BODY = _fields(("page", INT), ("total_pages", INT), ("results", T.ArrayType(LISTING_ENTRY)))

# Landing metadata carried next to every document.
LANDING = _fields(("landed_path", STR), ("ingestion_date", DATE), ("landed_at", TS))

DETAIL_DOC = T.StructType(LANDING + DETAIL_BODY)
CREDIT_DOC = T.StructType(LANDING + CREDIT_BODY)
GENRE_DOC = T.StructType(_fields(("landed_path", STR), ("ingestion_date", DATE)) + GENRE_BODY)
LISTING_PAGE = T.StructType(_fields(
    ("landed_path", STR), ("ingestion_date", DATE), ("source", STR), ("discover_year", INT),
    ("page", INT), ("total_pages", INT), ("results", T.ArrayType(LISTING_ENTRY))))

DETAIL_JSON = T.StructType(DETAIL_BODY)
CREDIT_JSON = T.StructType(CREDIT_BODY)

SILVER_MOVIES = T.StructType(_fields(
    ("movie_id", LONG), ("title", STR), ("release_date", DATE), ("runtime", LONG), ("budget", LONG),
    ("revenue", LONG), ("original_language", STR), ("status", STR), ("vote_average", DBL),
    ("vote_count", LONG), ("popularity", DBL), ("overview", STR), ("tagline", STR),
    ("poster_path", STR), ("backdrop_path", STR), ("imdb_id", STR), ("original_title", STR),
    ("homepage", STR), ("collection_id", LONG), ("collection_name", STR),
    ("collection_poster_path", STR), ("genre_ids", T.ArrayType(LONG)), ("ingestion_date", DATE)))
SILVER_PEOPLE = T.StructType(_fields(
    ("person_id", LONG), ("name", STR), ("gender", LONG), ("popularity", DBL), ("profile_path", STR),
    ("known_for_department", STR), ("ingestion_date", DATE)))
SILVER_GENRES = T.StructType(_fields(("ingestion_date", DATE), ("genre_id", LONG), ("genre_name", STR)))
SILVER_CREDITS = T.StructType(_fields(
    ("movie_id", LONG), ("person_id", LONG), ("credit_type", STR), ("department", STR), ("role", STR),
    ("ordering", LONG), ("ingestion_date", DATE)))
SILVER_COMPANIES = T.StructType(_fields(
    ("movie_id", LONG), ("company_id", LONG), ("company_name", STR), ("logo_path", STR),
    ("origin_country", STR), ("ingestion_date", DATE)))
SILVER_COUNTRIES = T.StructType(_fields(
    ("movie_id", LONG), ("country_code", STR), ("country_name", STR), ("relation", STR),
    ("ingestion_date", DATE)))
SILVER_LANGUAGES = T.StructType(_fields(
    ("movie_id", LONG), ("language_code", STR), ("language_name", STR), ("english_name", STR),
    ("ingestion_date", DATE)))

# Columns each silver entity must carry, used by the schema check.
SILVER_COLUMNS = {
    "movies": [f.name for f in SILVER_MOVIES.fields if f.name != "ingestion_date"],
    "people": [f.name for f in SILVER_PEOPLE.fields if f.name != "ingestion_date"],
    "genres": ["genre_id", "genre_name"],
    "credits_bridge": [f.name for f in SILVER_CREDITS.fields if f.name != "ingestion_date"],
    "movie_companies": [f.name for f in SILVER_COMPANIES.fields if f.name != "ingestion_date"],
    "movie_countries": [f.name for f in SILVER_COUNTRIES.fields if f.name != "ingestion_date"],
    "movie_languages": [f.name for f in SILVER_LANGUAGES.fields if f.name != "ingestion_date"],
}
