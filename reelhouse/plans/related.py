"""Films related through the people who made them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.session import written


def related_films(key_credits: DataFrame, films: DataFrame, per_film: int = 10) -> DataFrame:
    """Each film's ``per_film`` most similar films, by the key people they share.

    ``key_credits`` has distinct (movie_id, person_id), ``films`` has movie_id and title.  Two films are
    related if they share two people or more; similarity is the shared part of all their key people.
    Equal similarities rank by the smaller film id.

    Pairs meet at a person.  A film never waits at its busiest person: two films that share two people
    also share one who is not the busiest of either.  So someone with a large part of all films
    brings no pairs of films that have only that person in common.  A pair that meets at several
    people is kept at the least busy one.
    """
    credits = key_credits.join(films.select("movie_id"), "movie_id", "left_semi")
    uses = credits.groupBy("person_id").agg(F.count("movie_id").alias("uses"))
    people = F.transform(F.sort_array(F.collect_list(F.struct("uses", "person_id"))), lambda p: p["person_id"])
    casts = written(credits.join(uses, "person_id").groupBy("movie_id").agg(people.alias("people"))
                    .where(F.size("people") > 1), "key-people")
    meeting = casts.select(F.explode(F.slice("people", 1, F.size("people") - 1)).alias("person_id"),
                           F.struct("movie_id", "people").alias("film"))
    shared = F.array_intersect("a.people", "b.people")
    pairs = (meeting.withColumnRenamed("film", "a").join(meeting.withColumnRenamed("film", "b"), "person_id")
             .where("a.movie_id < b.movie_id").withColumn("shared", shared)
             .where((F.size("shared") > 1) & (F.col("shared")[0] == F.col("person_id")))
             .select(F.col("a.movie_id").alias("a"), F.col("b.movie_id").alias("b"),
                     F.size("shared").cast("long").alias("shared_people"),
                     (F.size("a.people") + F.size("b.people") - F.size("shared")).alias("all_people")))
    both = pairs.select(F.explode(F.array(F.struct(F.col("a").alias("movie_id"), F.col("b").alias("related_movie_id")),
                                          F.struct(F.col("b").alias("movie_id"), F.col("a").alias("related_movie_id"))))
                        .alias("pair"), "shared_people", (F.col("shared_people") / F.col("all_people")).alias("similarity"))
    order = Window.partitionBy("movie_id").orderBy(F.desc("similarity"), "related_movie_id")
    best = (both.select("pair.*", "shared_people", "similarity").withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= per_film))
    titles = films.select(F.col("movie_id").alias("related_movie_id"), F.col("title").alias("related_title"))
    return best.join(titles, "related_movie_id").select("movie_id", "rank", "related_movie_id", "related_title",
                                                        "shared_people", "similarity")
