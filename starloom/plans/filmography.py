"""The film catalogue seen from its people: what each director or writer made, when, and how well it was rated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import functions as SF
from starloom.plans.films import ROLES, clean
from starloom.session import use_utc
from starloom.sources import read_tables


def _people(column: str) -> Column:
    """The distinct ids of a comma list; none for a missing list."""
    ids = F.filter(F.array_distinct(SF.split_list(column)), lambda x: x != "")
    return F.coalesce(ids, F.array().cast("array<string>"))


def person_filmography(titles: DataFrame, crew: DataFrame, names: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per listed person with titles by role, first and last year, votes and the rating weighted by votes.

    Years and ratings are attached to each title before its lists are spread out,
    and a person's titles are added up in each task before they are shuffled, so
    neither long lists nor people with very many titles gather in one place.
    Ratings that are not finite numbers, and titles without either number, don't count.
    """
    years = clean(titles).select("tconst", SF.try_cast("startYear", "int").alias("_year"))
    score, votes = SF.try_cast("averageRating", "double"), SF.try_cast("numVotes", "long")
    rated = clean(ratings).select("tconst", score.alias("_score"), votes.alias("_votes")).where((F.abs("_score") < float("inf")) & F.col("_votes").isNotNull())
    lists = clean(crew).select("tconst", *[_people(column).alias(f"_{role}s") for role, column in ROLES.items()])
    made = lists.join(years, "tconst", "left").join(rated, "tconst", "left").withColumn("person_id", F.explode(F.array_union("_directors", "_writers")))
    people = made.groupBy("person_id").agg(
        F.count_if(F.array_contains("_directors", F.col("person_id"))).alias("directed"),
        F.count_if(F.array_contains("_writers", F.col("person_id"))).alias("written"),
        F.count("*").alias("titles"),
        F.min("_year").alias("first_year"),
        F.max("_year").alias("last_year"),
        F.coalesce(F.sum("_votes"), F.lit(0)).alias("votes"),
        F.sum(F.col("_score") * F.col("_votes")).alias("_points"),
    )
    known = clean(names).select(F.col("nconst").alias("person_id"), F.col("primaryName").alias("name"))
    return people.join(known, "person_id", "left").select(
        "person_id", "name", "directed", "written", "titles", "first_year", "last_year", "votes", F.try_divide("_points", "votes").alias("rating")
    )


def person_filmography_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    use_utc(spark)
    return person_filmography(*read_tables(spark, sf_dir, ["title_basics", "title_crew", "crew_names", "title_ratings"]).values())


# ------------------------------------------------------------ SQL stating the expected answer (DuckDB)

WORK_PER_PERSON_SQL = r"""
WITH listed AS (
  SELECT tconst, unnest(string_split(directors, ',')) AS person_id, true AS as_director FROM title_crew WHERE directors <> '\N'
  UNION SELECT tconst, unnest(string_split(writers, ',')), false FROM title_crew WHERE writers <> '\N'
), made AS (
  SELECT person_id, tconst, bool_or(as_director) AS directed, bool_or(NOT as_director) AS written FROM listed WHERE person_id <> '' GROUP BY 1, 2
), rated AS (
  SELECT tconst, TRY_CAST(averageRating AS DOUBLE) AS score, TRY_CAST(numVotes AS BIGINT) AS votes FROM title_ratings
  WHERE TRY_CAST(averageRating AS DOUBLE) IS NOT NULL AND TRY_CAST(numVotes AS BIGINT) IS NOT NULL
), n AS (
  SELECT person_id, COUNT(*) FILTER (WHERE directed) AS directed, COUNT(*) FILTER (WHERE written) AS written, COUNT(*) AS titles,
         min(TRY_CAST(startYear AS INTEGER)) AS first_year, max(TRY_CAST(startYear AS INTEGER)) AS last_year,
         CAST(coalesce(sum(votes), 0) AS BIGINT) AS votes, sum(score * votes) AS points
  FROM made LEFT JOIN title_basics USING (tconst) LEFT JOIN rated USING (tconst) GROUP BY person_id
)
SELECT person_id, nullif(primaryName, '\N') AS name, directed, written, titles, first_year, last_year, votes,
       CASE WHEN votes > 0 THEN points / votes END AS rating
FROM n LEFT JOIN crew_names ON nconst = person_id
"""
