import pytest

from starloom.plans import films
from starloom.sources import read_table
from tests.compare import assert_same, duck

ORACLE_CASES = [
    (films.crew_enrich_query, films.CREW_FLAGS_AND_COUNTS_SQL),
    (films.resolve_crew_names_query, films.CREW_NAME_LISTS_SQL),
    (films.titles_enrich_query, films.TITLE_FLAGS_SQL),
    (films.title_genre_counts_query, films.TITLES_PER_GENRE_SQL),
    (films.titles_search_by_name_query, films.TITLES_NAMED_KALO_SQL),
    (films.titles_by_genre_min_rating_query, films.GOOD_DRAMAS_SQL),
    (films.crew_unknown_ids_query, films.UNKNOWN_CREW_REFS_SQL),
]


@pytest.mark.parametrize("query,sql", ORACLE_CASES, ids=[q.__name__ for q, _ in ORACLE_CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, query, sql, scale):
    import os

    d = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(query(spark, d), sql, d)


def test_wide_table_from_tables(spark, sf_dir):
    t = {n: read_table(spark, sf_dir, n) for n in ("title_basics", "title_crew", "crew_names", "title_ratings")}
    wide = films.wide_titles(t["title_basics"], t["title_crew"], t["crew_names"], t["title_ratings"])
    assert wide.columns == films.WIDE_COLUMNS
    assert_same(wide, films.WIDE_TITLES_SQL, sf_dir)


def test_warehouse_load_reports_and_passes(spark, tiny_dir):
    report = {(r.check, r.column_name): r for r in films.film_warehouse_load_query(spark, tiny_dir).collect()}
    assert report[("has_rows", None)].observed > 0
    assert all(r.passed for r in report.values())
    assert ("non_negative", "num_votes") in report and ("not_null", "title_key") in report


def test_resolve_names_keeps_order_and_caps_at_five(spark):
    # Made-up crew lists for the test: unknown ids, repeats and a long list.
    crew = spark.createDataFrame(
        [("t1", "n1,n9,n2,n3,n1,n4,n5,n6", "\\N"), ("t2", "n9", "n2"), ("t3", "\\N", "\\N")],
        "tconst string, directors string, writers string",
    )
    names = spark.createDataFrame(
        [(f"n{i}", f"Name {i}", "\\N", "\\N", "\\N", "\\N") for i in range(1, 7)],
        "nconst string, primaryName string, birthYear string, deathYear string, primaryProfession string, knownForTitles string",
    )
    got = {r.tconst: (r.directors, r.writers) for r in films.resolve_names(crew, names).collect()}
    assert got["t1"] == ("Name 1, Name 2, Name 3, Name 1, Name 4", None)
    assert got["t2"] == ("", "Name 2")
    assert got["t3"] == (None, None)


def test_median_rating_rank_within_one_percent(spark, sf_dir):
    got = films.approx_rating_median_by_genre_query(spark, sf_dir).toPandas()
    ratings = duck(
        f"""SELECT g.genre, TRY_CAST(r.averageRating AS DOUBLE) AS rating FROM
            (SELECT tconst, unnest(string_split(genres, ',')) AS genre FROM {films._TITLES} WHERE genres IS NOT NULL) g
            JOIN {films._RATINGS} r ON r.tconst = g.tconst WHERE TRY_CAST(r.averageRating AS DOUBLE) IS NOT NULL""",
        sf_dir,
    )
    for row in got.itertuples():
        vals = sorted(ratings[ratings.genre == row.genre].rating.tolist())
        n = len(vals)
        assert row.titles == n
        lo = sum(1 for v in vals if v < row.median_rating)
        hi = sum(1 for v in vals if v <= row.median_rating)
        assert lo - 0.01 * n - 1 <= 0.5 * n <= hi + 0.01 * n + 1
