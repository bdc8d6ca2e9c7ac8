import os

import pytest
from pyspark.sql import functions as F

from starloom.plans import bikes, cities, posts, reviews, weblog
from starloom.sources import read_table
from tests.compare import assert_same, duck

ORACLE_CASES = [
    (weblog.access_log_parse_query, weblog.PARSED_ACCESS_LOG_SQL),
    (weblog.top_hosts_query, weblog.TOP_HOSTS_SQL),
    (weblog.top_endpoints_query, weblog.TOP_ENDPOINTS_SQL),
    (weblog.largest_responses_query, weblog.LARGEST_RESPONSES_SQL),
    (weblog.status_code_counts_query, weblog.REQUESTS_AND_BYTES_PER_STATUS_SQL),
    (bikes.station_traffic_query, bikes.STATION_TRAFFIC_SQL),
    (bikes.rider_cohorts_query, bikes.RIDER_COHORTS_SQL),
    (bikes.station_daily_balance_query, bikes.STATION_DAILY_BALANCE_SQL),
    (bikes.oldest_youngest_riders_query, bikes.OLDEST_YOUNGEST_SQL),
    (bikes.rides_per_bike_query, bikes.RIDES_PER_BIKE_SQL),
    (bikes.stations_per_city_query, bikes.STATIONS_PER_CITY_SQL),
    (bikes.trip_duration_facts_query, bikes.TRIP_DURATION_FACTS_SQL),
    (bikes.longest_trips_query, bikes.LONGEST_TRIPS_SQL),
    (bikes.trip_station_names_query, bikes.TRIP_STATION_NAMES_SQL),
    (bikes.trips_csv_by_usertype_query, bikes.TRIPS_BY_USERTYPE_SQL),
    (reviews.review_avg_rating_query, reviews.AVG_RATING_FIRST_TITLES_SQL),
    (reviews.reviews_1nf_query, reviews.SIMILAR_PRODUCTS_1NF_SQL),
    (reviews.reviews_3nf_products_query, reviews.PRODUCTS_3NF_SQL),
    (reviews.product_review_summary_query, reviews.PRODUCT_SUMMARY_SQL),
    (reviews.review_vote_validation_query, reviews.VOTE_PROBLEMS_SQL),
    (posts.post_title_word_count_query, posts.TITLE_WORDS_SQL),
    (posts.post_token_tags_query, posts.TITLE_TOKEN_TAGS_SQL),
    (posts.proper_noun_counts_query, posts.PROPER_NOUN_COUNTS_SQL),
    (cities.city_coordinates_query, cities.CITY_COORDINATES_SQL),
]


@pytest.mark.parametrize("query,sql", ORACLE_CASES, ids=[q.__name__ for q, _ in ORACLE_CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, query, sql, scale):
    d = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(query(spark, d), sql, d)


def test_strict_station_lookup_raises(spark, sf_dir):
    trips = read_table(spark, sf_dir, "bike_trips")
    stations = read_table(spark, sf_dir, "bike_stations")
    with pytest.raises(Exception, match="unknown station id"):
        bikes.trip_station_names(trips, stations, strict=True).collect()
    known = trips.join(stations.select(F.col("id").alias("from_station_id")), "from_station_id", "left_semi").join(
        stations.select(F.col("id").alias("to_station_id")), "to_station_id", "left_semi"
    )
    assert bikes.trip_station_names(known, stations, strict=True).count() == known.count()


def test_fixed_file_export(spark, sf_dir):
    base = spark.conf.get("spark.checkpoint.dir") + "/export_test"
    bikes.export_trips_csv(read_table(spark, sf_dir, "bike_trips"), base + "/a", base + "/b", files=4)
    files = [f for f in os.listdir(base.replace("file:", "") + "/b") if f.endswith(".csv")]
    assert len(files) == 4


def test_components_match_union_find(spark, sf_dir):
    got = {r.product_id: r.component for r in reviews.similar_product_components_query(spark, sf_dir).collect()}
    rows = duck("SELECT product_id, similar_product_ids FROM product_reviews", sf_dir)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for pid, sims in zip(rows.product_id, rows.similar_product_ids):
        find(pid)
        for s in (sims if isinstance(sims, (list, tuple)) or hasattr(sims, "tolist") else []):
            if s is None:
                continue
            a, b = find(pid), find(s)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = {}
    for node in list(parent):
        members.setdefault(find(node), []).append(node)
    want = {n: min(ms) for ms in members.values() for n in ms}
    assert got == want


def test_approx_reviewers_within_five_percent(spark, sf_dir):
    got = reviews.approx_reviewers_by_group_query(spark, sf_dir).toPandas()
    want = duck("SELECT product_group, COUNT(DISTINCT customer_id) AS exact FROM product_reviews GROUP BY 1", sf_dir)
    m = got.merge(want, on="product_group")
    assert len(m) == len(want) and ((m.reviewers - m.exact).abs() <= 0.05 * m.exact).all()


def test_trained_tagger_counts_proper_nouns(spark, sf_dir):
    counts = posts.pos_tagging_model_query(spark, sf_dir)
    rule = posts.proper_noun_counts_query(spark, sf_dir)
    n_model = counts.agg(F.sum("count")).first()[0]
    n_rule = rule.agg(F.sum("count")).first()[0]
    assert 0 < n_model <= n_rule
    # Every model proper noun is capitalised.
    assert counts.filter(~F.col("word").rlike(r"^\p{Lu}")).count() == 0


def test_title_case_makes_no_proper_nouns_of_common_words(spark):
    titles = ["my trip to Paris", "a trip in Paris", "one more trip", "Best Trip To Paris", "Trip home", "ask Zoe"]
    title = F.struct(F.col("t").alias("title")).alias("data")
    rows = spark.createDataFrame([(str(i), t) for i, t in enumerate(titles)], "post_id string, t string").select("post_id", title)
    tok = posts.tokens(rows)
    tagged = posts.model_tag(tok, posts.train_capitalisation_model(tok)).filter("tag = 'NNP'").groupBy("token").count()
    assert {r.token: r["count"] for r in tagged.collect()} == {"Paris": 3, "Zoe": 1}


def test_supplied_tagger_runs_in_batches(spark, tiny_dir):
    tagged = posts.tag_tokens(read_table(spark, tiny_dir, "forum_posts"), tagger=lambda ws: ["X" if w[:1].isupper() else "Y" for w in ws])
    rule = posts.tag_tokens(read_table(spark, tiny_dir, "forum_posts"))
    assert tagged.count() == rule.count()
    joined = tagged.join(rule.withColumnRenamed("tag", "rule_tag"), ["post_id", "position", "token"])
    assert joined.filter((F.col("tag") == "X") != (F.col("rule_tag") == "NNP")).count() == 0
