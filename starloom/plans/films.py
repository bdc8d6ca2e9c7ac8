"""Film catalogue: title, crew, name and rating files into one wide table per title.

The four inputs are tab-separated text in which every field is a string and
``\\N`` marks a missing value. Numbers that do not parse become NULL rather
than failing the job. Crew lists are comma lists of person ids; resolving
them to names never builds an unbounded list: ids are exploded with their
position, joined to the names, and only the first five resolved names per
list are kept (chosen slice by slice) and gathered.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import functions as SF
from starloom.operators import quality
from starloom.operators.quality import text_column_types
from starloom.session import new_work_dir, use_utc
from starloom.sources import TSV_NULL, null_markers_to_null, read_table, read_tsv_as_text, read_tsv_nulls

TITLE_COLUMNS = [
    "tconst", "titleType", "primaryTitle", "originalTitle", "isAdult", "startYear", "endYear", "runtimeMinutes", "genres",
]
CREW_COLUMNS = ["tconst", "directors", "writers"]
NAME_COLUMNS = ["nconst", "primaryName", "birthYear", "deathYear", "primaryProfession", "knownForTitles"]
RATING_COLUMNS = ["tconst", "averageRating", "numVotes"]

NAMES_PER_LIST = 5
TITLE_CHARS = 200
ROLES = {"director": "directors", "writer": "writers"}

WIDE_COLUMNS = [
    "title_key", "primary_title", "original_title", "title_type", "directors", "writers", "genres",
    "has_directors", "has_writers", "has_ended", "num_of_genres", "release_year", "end_year", "average_rating",
    "num_votes", "runtime_minutes", "num_directors", "num_writers",
]

# Declared warehouse table for the wide rows, in column order.
WIDE_TABLE_DDL = (
    "title_key string, primary_title string, original_title string, title_type string, directors string, "
    "writers string, genres string, has_directors boolean, has_writers boolean, has_ended boolean, "
    "num_of_genres int, release_year int, end_year int, average_rating float, num_votes int, "
    "runtime_minutes int, num_directors int, num_writers int"
)


def clean(df: DataFrame) -> DataFrame:
    """``\\N`` to NULL in every string column."""
    return null_markers_to_null(df)


# ------------------------------------------------------------ crew

def crew_enrich(crew: DataFrame) -> DataFrame:
    """Presence flags, id arrays in list order, and item counts (0 for NULL)."""
    c = clean(crew)
    return c.select(
        "tconst",
        F.col("directors").isNotNull().alias("has_directors"),
        F.col("writers").isNotNull().alias("has_writers"),
        SF.split_list("directors").alias("directors_arr"),
        SF.split_list("writers").alias("writers_arr"),
        SF.list_length("directors").alias("num_directors"),
        SF.list_length("writers").alias("num_writers"),
    )


def crew_refs(crew: DataFrame) -> DataFrame:
    """One row per listed person id: (tconst, role, pos, nconst); repeats kept."""
    c = clean(crew)
    parts = []
    for role, column in ROLES.items():
        parts.append(
            c.select("tconst", F.lit(role).alias("role"), F.posexplode(SF.split_list(column)).alias("pos", "nconst"))
        )
    return parts[0].unionByName(parts[1])


def _name_lists(crew: DataFrame, names: DataFrame, limit: int = NAMES_PER_LIST) -> DataFrame:
    """Per title with at least one known id: ``_directors`` and ``_writers`` as the
    first ``limit`` resolved names joined by ', ' (NULL when none resolved)."""
    people = clean(names).select("nconst", "primaryName").filter(F.col("nconst").isNotNull())
    resolved = crew_refs(crew).join(people, "nconst")
    # A list comes from the text of one row, so gathering it again needs no more room than that text.
    in_order = F.array_sort(F.collect_list(F.struct("pos", "primaryName")))
    lists = resolved.groupBy("tconst", "role").agg(
        F.array_join(F.transform(F.slice(in_order, 1, limit), lambda s: s["primaryName"]), ", ").alias("names")
    )
    return lists.groupBy("tconst").agg(
        *[F.max(F.when(F.col("role") == role, F.col("names"))).alias(f"_{column}") for role, column in ROLES.items()]
    )


def _list_text(column: str) -> F.Column:
    """NULL for a missing list, '' for a list with no known id, else the names."""
    return (
        F.when(F.col(column).isNull(), F.lit(None).cast("string"))
        .otherwise(F.coalesce(F.col(f"_{column}"), F.lit("")))
        .alias(column)
    )


def resolve_names(crew: DataFrame, names: DataFrame, limit: int = NAMES_PER_LIST) -> DataFrame:
    """Each title's director and writer lists as the first ``limit`` resolved names,
    in list order, joined by ', '. Unknown ids are skipped; a present list with
    no known id gives ''; a missing list gives NULL."""
    c = clean(crew).select(*CREW_COLUMNS)
    out = c.join(_name_lists(crew, names, limit), "tconst", "left")
    return out.select("tconst", *[_list_text(column) for column in ROLES.values()])


def crew_unknown_ids(crew: DataFrame, names: DataFrame) -> DataFrame:
    """Per role: listed ids, ids with no name row, and titles with any unknown id."""
    people = clean(names).select("nconst").filter(F.col("nconst").isNotNull()).distinct().withColumn("_known", F.lit(True))
    refs = crew_refs(crew).join(people, "nconst", "left")
    unknown = F.col("_known").isNull()
    return refs.groupBy("role").agg(
        F.count(F.lit(1)).alias("refs"),
        F.count_if(unknown).alias("unknown"),
        F.count_distinct(F.when(unknown, F.col("tconst"))).alias("titles_affected"),
    )


# ------------------------------------------------------------ titles

def titles_enrich(titles: DataFrame) -> DataFrame:
    t = clean(titles)
    return t.select(
        "tconst",
        F.col("titleType").alias("title_type"),
        F.coalesce(F.col("titleType") == "tvEpisode", F.lit(False)).alias("is_tv_episode"),
        F.coalesce(F.col("isAdult") == "1", F.lit(False)).alias("is_adult"),
        SF.list_length("genres").alias("num_of_genres"),
        SF.try_cast("startYear", "int").alias("release_year"),
        F.col("endYear").isNotNull().alias("has_ended"),
    )


def title_genres(titles: DataFrame) -> DataFrame:
    """One row per (title, genre item); titles without genres give none."""
    t = clean(titles)
    return t.select("tconst", F.explode(SF.split_list("genres")).alias("genre"))


def title_genre_counts(titles: DataFrame) -> DataFrame:
    return title_genres(titles).groupBy("genre").agg(F.count_distinct("tconst").alias("titles"))


def _ratings(ratings: DataFrame) -> DataFrame:
    r = clean(ratings)
    return r.select(
        "tconst",
        SF.try_cast("averageRating", "double").alias("average_rating"),
        SF.try_cast("numVotes", "int").alias("num_votes"),
    )


def titles_search_by_name(titles: DataFrame, ratings: DataFrame, q: str = "Kalo", limit: int = 20) -> DataFrame:
    """Titles whose primary or original title contains ``q`` ignoring case, best rated first."""
    t = clean(titles)
    needle = q.lower()
    hit = F.lower(F.col("primaryTitle")).contains(needle) | F.lower(F.col("originalTitle")).contains(needle)
    found = t.filter(hit).select(
        "tconst", F.col("primaryTitle").alias("primary_title"), SF.try_cast("startYear", "int").alias("release_year")
    )
    out = found.join(_ratings(ratings), "tconst", "left")
    return out.orderBy(F.col("average_rating").desc_nulls_last(), F.col("tconst").asc()).limit(limit).select(
        "tconst", "primary_title", "release_year", "average_rating", "num_votes"
    )


def titles_by_genre_min_rating(
    titles: DataFrame, ratings: DataFrame, genre: str = "Drama", min_rating: float = 8.0, min_votes: int = 100, limit: int = 50
) -> DataFrame:
    t = clean(titles).filter(F.array_contains(SF.split_list("genres"), genre))
    r = _ratings(ratings).filter((F.col("average_rating") >= min_rating) & (F.col("num_votes") >= min_votes))
    out = t.select("tconst", F.col("primaryTitle").alias("primary_title")).join(r, "tconst")
    return out.orderBy(F.col("average_rating").desc(), F.col("num_votes").desc(), F.col("tconst").asc()).limit(limit).select(
        "tconst", "primary_title", "average_rating", "num_votes"
    )


def approx_rating_median_by_genre(titles: DataFrame, ratings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per genre: exact count of rated titles and an approximate median rating
    (rank error at most 1/accuracy of the count)."""
    rated = title_genres(titles).join(_ratings(ratings).filter(F.col("average_rating").isNotNull()), "tconst")
    return rated.groupBy("genre").agg(
        F.count(F.lit(1)).alias("titles"),
        F.percentile_approx("average_rating", 0.5, accuracy).alias("median_rating"),
    )


# ------------------------------------------------------------ the wide table

def wide_titles(titles: DataFrame, crew: DataFrame, names: DataFrame, ratings: DataFrame) -> DataFrame:
    """One 18-column row per title: crew names, counts and flags, ratings and typed numbers.

    Title text is cut to 200 characters. Flags and counts from the crew are
    NULL when a title has no crew row; ratings are NULL when it is unrated.
    """
    t = clean(titles)
    # One crew row per title with its flags, counts and name lists; the crew
    # table is joined to the titles once.
    c = clean(crew).select(*CREW_COLUMNS).join(_name_lists(crew, names), "tconst", "left")
    crew_all = c.select(
        "tconst",
        *[_list_text(column) for column in ROLES.values()],
        F.col("directors").isNotNull().alias("has_directors"),
        F.col("writers").isNotNull().alias("has_writers"),
        SF.list_length("directors").alias("num_directors"),
        SF.list_length("writers").alias("num_writers"),
    )
    r = clean(ratings).select("tconst", "averageRating", "numVotes")
    j = t.join(crew_all, "tconst", "left").join(r, "tconst", "left")
    return j.select(
        F.col("tconst").alias("title_key"),
        F.substring("primaryTitle", 1, TITLE_CHARS).alias("primary_title"),
        F.substring("originalTitle", 1, TITLE_CHARS).alias("original_title"),
        F.col("titleType").alias("title_type"),
        "directors",
        "writers",
        "genres",
        "has_directors",
        "has_writers",
        F.col("endYear").isNotNull().alias("has_ended"),
        SF.list_length("genres").alias("num_of_genres"),
        SF.try_cast("startYear", "int").alias("release_year"),
        SF.try_cast("endYear", "int").alias("end_year"),
        SF.try_cast("averageRating", "float").alias("average_rating"),
        SF.try_cast("numVotes", "int").alias("num_votes"),
        SF.try_cast("runtimeMinutes", "int").alias("runtime_minutes"),
        "num_directors",
        "num_writers",
    )


def read_film_files(spark: SparkSession, titles: str, crew: str, names: str, ratings: str) -> dict[str, DataFrame]:
    """The four tab-separated film files, quoting off, ``\\N`` as NULL."""
    return {
        "title_basics": read_tsv_nulls(spark, titles, TITLE_COLUMNS),
        "title_crew": read_tsv_nulls(spark, crew, CREW_COLUMNS),
        "crew_names": read_tsv_nulls(spark, names, NAME_COLUMNS),
        "title_ratings": read_tsv_nulls(spark, ratings, RATING_COLUMNS),
    }


def film_job(spark: SparkSession, titles: str, crew: str, names: str, ratings: str, out_path: str) -> DataFrame:
    """Whole film job: read the TSV files, build the wide table, write it as
    Parquet (overwriting) and return what was written."""
    f = read_film_files(spark, titles, crew, names, ratings)
    wide = wide_titles(f["title_basics"], f["title_crew"], f["crew_names"], f["title_ratings"])
    wide.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def warehouse_load(spark: SparkSession, wide_path: str, table: str, location: str) -> DataFrame:
    """Append the wide Parquet rows, by position, to the declared warehouse
    table (created if absent), then validate it; raises after building the
    report when a check fails. Returns the report."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({WIDE_TABLE_DDL}) USING parquet LOCATION '{location}'")
    spark.read.parquet(wide_path).write.insertInto(table, overwrite=False)
    loaded = spark.table(table)
    checks = quality.table_checks(
        loaded,
        table,
        has_rows=True,
        not_null=["title_key", "primary_title", "title_type"],
        non_negative=["num_votes", "runtime_minutes", "num_directors", "num_writers", "num_of_genres"],
    )
    report_path = f"{location}_quality_report"
    checks.write.mode("overwrite").parquet(report_path)
    report = spark.read.parquet(report_path)
    quality.raise_on_failure(report)
    return report.select("check", "column_name", "observed", "passed")


def delivered_column_types(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """What every column of newly delivered film files holds, by table name and path, before a schema is declared."""
    found = [text_column_types(read_tsv_as_text(spark, path), TSV_NULL).select(F.lit(name).alias("table_name"), "*") for name, path in paths.items()]
    return reduce(DataFrame.unionByName, found)


# ------------------------------------------------------------ queries over a table folder

def _t(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, sf_dir, name)


def crew_enrich_query(spark, sf_dir):
    return crew_enrich(_t(spark, sf_dir, "title_crew"))


def resolve_crew_names_query(spark, sf_dir):
    return resolve_names(_t(spark, sf_dir, "title_crew"), _t(spark, sf_dir, "crew_names"))


def titles_enrich_query(spark, sf_dir):
    return titles_enrich(_t(spark, sf_dir, "title_basics"))


def title_genre_counts_query(spark, sf_dir):
    return title_genre_counts(_t(spark, sf_dir, "title_basics"))


def titles_search_by_name_query(spark, sf_dir):
    return titles_search_by_name(_t(spark, sf_dir, "title_basics"), _t(spark, sf_dir, "title_ratings"))


def titles_by_genre_min_rating_query(spark, sf_dir):
    return titles_by_genre_min_rating(_t(spark, sf_dir, "title_basics"), _t(spark, sf_dir, "title_ratings"))


def crew_unknown_ids_query(spark, sf_dir):
    return crew_unknown_ids(_t(spark, sf_dir, "title_crew"), _t(spark, sf_dir, "crew_names"))


def approx_rating_median_by_genre_query(spark, sf_dir):
    return approx_rating_median_by_genre(_t(spark, sf_dir, "title_basics"), _t(spark, sf_dir, "title_ratings"))


def film_warehouse_load_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the wide table from the film tables, write it as Parquet, then load
    and validate it in a warehouse table."""
    base = new_work_dir(spark, "film_warehouse")
    wide = wide_titles(*[_t(spark, sf_dir, n) for n in ("title_basics", "title_crew", "crew_names", "title_ratings")])
    wide.write.mode("overwrite").parquet(f"{base}/wide")
    db = f"films_{base.rsplit('-', 1)[-1]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{base}/warehouse'")
    return warehouse_load(spark, f"{base}/wide", f"{db}.titles", f"{base}/warehouse/titles")


# ------------------------------------------------------------ SQL stating the expected answers (DuckDB)

def _clean_sql(table: str, columns: list[str]) -> str:
    cols = ", ".join(f"NULLIF({c}, '\\N') AS {c}" for c in columns)
    return f"(SELECT {cols} FROM {table})"


_CREW = _clean_sql("title_crew", CREW_COLUMNS)
_TITLES = _clean_sql("title_basics", TITLE_COLUMNS)
_NAMES = _clean_sql("crew_names", NAME_COLUMNS)
_RATINGS = _clean_sql("title_ratings", RATING_COLUMNS)

CREW_FLAGS_AND_COUNTS_SQL = f"""
SELECT tconst, directors IS NOT NULL AS has_directors, writers IS NOT NULL AS has_writers,
       string_split(directors, ',') AS directors_arr, string_split(writers, ',') AS writers_arr,
       CAST(coalesce(len(string_split(directors, ',')), 0) AS INTEGER) AS num_directors,
       CAST(coalesce(len(string_split(writers, ',')), 0) AS INTEGER) AS num_writers
FROM {_CREW}
"""

_REFS = f"""
(SELECT tconst, 'director' AS role, unnest(range(len(string_split(directors, ',')))) AS pos,
        unnest(string_split(directors, ',')) AS nconst FROM {_CREW} WHERE directors IS NOT NULL
 UNION ALL
 SELECT tconst, 'writer', unnest(range(len(string_split(writers, ',')))),
        unnest(string_split(writers, ',')) FROM {_CREW} WHERE writers IS NOT NULL)
"""

CREW_NAME_LISTS_SQL = f"""
WITH named AS (
  SELECT r.tconst, r.role, r.pos, n.primaryName,
         row_number() OVER (PARTITION BY r.tconst, r.role ORDER BY r.pos) AS rk
  FROM {_REFS} r JOIN {_NAMES} n ON r.nconst = n.nconst),
lists AS (SELECT tconst, role, string_agg(primaryName, ', ' ORDER BY pos) AS names FROM named WHERE rk <= 5
          GROUP BY tconst, role)
SELECT c.tconst,
       CASE WHEN c.directors IS NULL THEN NULL ELSE coalesce(d.names, '') END AS directors,
       CASE WHEN c.writers IS NULL THEN NULL ELSE coalesce(w.names, '') END AS writers
FROM {_CREW} c
LEFT JOIN lists d ON d.tconst = c.tconst AND d.role = 'director'
LEFT JOIN lists w ON w.tconst = c.tconst AND w.role = 'writer'
"""

TITLE_FLAGS_SQL = f"""
SELECT tconst, titleType AS title_type, coalesce(titleType = 'tvEpisode', false) AS is_tv_episode,
       coalesce(isAdult = '1', false) AS is_adult,
       CAST(coalesce(len(string_split(genres, ',')), 0) AS INTEGER) AS num_of_genres,
       TRY_CAST(startYear AS INTEGER) AS release_year, endYear IS NOT NULL AS has_ended
FROM {_TITLES}
"""

TITLES_PER_GENRE_SQL = f"""
SELECT genre, COUNT(DISTINCT tconst) AS titles FROM (
  SELECT tconst, unnest(string_split(genres, ',')) AS genre FROM {_TITLES} WHERE genres IS NOT NULL)
GROUP BY genre
"""

TITLES_NAMED_KALO_SQL = f"""
SELECT t.tconst, t.primaryTitle AS primary_title, TRY_CAST(t.startYear AS INTEGER) AS release_year,
       TRY_CAST(r.averageRating AS DOUBLE) AS average_rating, TRY_CAST(r.numVotes AS INTEGER) AS num_votes
FROM {_TITLES} t LEFT JOIN {_RATINGS} r ON r.tconst = t.tconst
WHERE contains(lower(t.primaryTitle), 'kalo') OR contains(lower(t.originalTitle), 'kalo')
ORDER BY average_rating DESC NULLS LAST, t.tconst LIMIT 20
"""

GOOD_DRAMAS_SQL = f"""
SELECT t.tconst, t.primaryTitle AS primary_title, TRY_CAST(r.averageRating AS DOUBLE) AS average_rating,
       TRY_CAST(r.numVotes AS INTEGER) AS num_votes
FROM {_TITLES} t JOIN {_RATINGS} r ON r.tconst = t.tconst
WHERE list_contains(string_split(t.genres, ','), 'Drama')
  AND TRY_CAST(r.averageRating AS DOUBLE) >= 8.0 AND TRY_CAST(r.numVotes AS INTEGER) >= 100
ORDER BY average_rating DESC, num_votes DESC, t.tconst LIMIT 50
"""

UNKNOWN_CREW_REFS_SQL = f"""
SELECT role, COUNT(*) AS refs, COUNT(*) FILTER (WHERE n.nconst IS NULL) AS unknown,
       COUNT(DISTINCT CASE WHEN n.nconst IS NULL THEN r.tconst END) AS titles_affected
FROM {_REFS} r LEFT JOIN (SELECT DISTINCT nconst FROM {_NAMES} WHERE nconst IS NOT NULL) n ON r.nconst = n.nconst
GROUP BY role
"""

WIDE_TITLES_SQL = f"""
WITH names AS ({CREW_NAME_LISTS_SQL}),
crew AS (SELECT c.tconst, c.has_directors, c.has_writers, c.num_directors, c.num_writers, n.directors, n.writers
         FROM ({CREW_FLAGS_AND_COUNTS_SQL}) c JOIN names n ON n.tconst = c.tconst)
SELECT t.tconst AS title_key, substring(t.primaryTitle, 1, 200) AS primary_title,
       substring(t.originalTitle, 1, 200) AS original_title, t.titleType AS title_type,
       crew.directors, crew.writers, t.genres, crew.has_directors, crew.has_writers,
       t.endYear IS NOT NULL AS has_ended,
       CAST(coalesce(len(string_split(t.genres, ',')), 0) AS INTEGER) AS num_of_genres,
       TRY_CAST(t.startYear AS INTEGER) AS release_year, TRY_CAST(t.endYear AS INTEGER) AS end_year,
       TRY_CAST(r.averageRating AS FLOAT) AS average_rating, TRY_CAST(r.numVotes AS INTEGER) AS num_votes,
       TRY_CAST(t.runtimeMinutes AS INTEGER) AS runtime_minutes, crew.num_directors, crew.num_writers
FROM {_TITLES} t LEFT JOIN crew ON crew.tconst = t.tconst LEFT JOIN {_RATINGS} r ON r.tconst = t.tconst
"""
