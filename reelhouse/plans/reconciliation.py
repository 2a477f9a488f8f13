"""Follows every job from the landed credit documents into the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.plans import silver as S
from reelhouse.plans import warehouse as W
from reelhouse.session import written
from reelhouse.sources.snapshots import SnapshotStore


def landed_jobs(credit_docs: DataFrame) -> DataFrame:
    """(movie_id, job) of every credit in the documents themselves; a cast entry's job is Actor."""
    films = credit_docs.where("id is not null")
    cast = films.select(F.col("id").alias("movie_id"), F.explode("cast").alias("e")).where("e.id is not null")
    crew = films.select(F.col("id").alias("movie_id"), F.explode("crew").alias("e")).where("e.id is not null and e.job != ''")
    return cast.select("movie_id", F.lit("Actor").alias("job")).unionByName(crew.select("movie_id", F.col("e.job").alias("job")))


def job_outcomes(landed: DataFrame, stored: DataFrame, rejected: DataFrame) -> DataFrame:
    """Per job of ``landed``, what became of its films; all three tables have movie_id and job.

    A film with a stored credit in the job counts as stored even if others were rejected, and as lost
    if it has neither.  ``passed`` is false for a job that lost a film.
    """
    seen = None
    for place, rows in {"landed": landed, "stored": stored, "rejected": rejected}.items():
        flags = [F.lit(place == p).alias(p) for p in ("landed", "stored", "rejected")]
        part = rows.select("movie_id", "job", *flags)
        seen = part if seen is None else seen.unionByName(part)
    films = seen.groupBy("job", "movie_id").agg(*[F.max(p).alias(p) for p in ("landed", "stored", "rejected")]).where("landed")
    return films.groupBy("job").agg(
        F.count("movie_id").alias("films_landed"), F.count_if("stored").alias("films_stored"),
        F.count_if(F.expr("rejected and not stored")).alias("films_rejected"),
        F.count_if(F.expr("not rejected and not stored")).alias("films_lost")).withColumn("passed", F.col("films_lost") == 0)


def credit_reconciliation(detail_docs: DataFrame, credit_docs: DataFrame, store: SnapshotStore) -> DataFrame:
    """Load all documents into an empty warehouse in ``store`` and count each job's films on both sides.

    The silver tables, the film and person dimensions, the credits and their quarantine are written first and
    counted as stored.  Raises ValueError if a job lost a film; the report is then in ``credit_reconciliation``.
    """
    silver = {"movies": S.silver_movies(detail_docs).rows, "people": S.silver_people(credit_docs).rows,
              "credits_bridge": S.silver_credits(credit_docs).rows}
    for name, rows in silver.items():
        store.write(f"silver/{name}", rows, partition_by="ingestion_date")
    movies, people, credits = [store.read(f"silver/{name}", rows.schema) for name, rows in silver.items()]
    store.write("dim_movie", W.dim_movie(movies))
    store.write("dim_person", W.dim_person(people))
    films = W.key_registry(W.eligible_movies(movies), "movie_id")
    persons = W.key_registry(W.eligible_people(people), "person_id")
    load = W.merge_credits(written(W.check_credits(credits, films, persons), "checked-credits"))
    store.write("fact_credit", load.rows)
    store.write("quarantine/fact_credit", load.rejects, partition_by="ingestion_date")
    store.write("credit_reconciliation", job_outcomes(landed_jobs(credit_docs), store.read("fact_credit"),
                                                      store.read("quarantine/fact_credit", load.rejects.schema)))
    report = store.read("credit_reconciliation")
    lost = report.where("not passed").agg(F.count("films_lost"), F.sum("films_lost")).first()
    if lost[0]:
        raise ValueError(f"{lost[0]} jobs lost {lost[1]} films between the documents and the warehouse")
    return report
