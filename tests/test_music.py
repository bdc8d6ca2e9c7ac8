import pytest
from pyspark.sql import functions as F

from starloom.plans import music
from tests.compare import assert_same, duck

ORACLE_CASES = [
    (music.dim_songs_query, music.SONG_DIMENSION_SQL),
    (music.dim_artists_query, music.ARTIST_ATTRIBUTE_ROWS_SQL),
    (music.dim_users_query, music.USERS_LATEST_PLAY_SQL),
    (music.dim_time_query, music.PLAY_TIME_PARTS_SQL),
    (music.songplays_title_match_query, music.PLAYS_MATCHING_TITLE_SQL),
    (music.songplays_title_artist_query, music.PLAYS_MATCHING_TITLE_ARTIST_SQL),
    (music.songplays_first_match_query, music.PLAYS_FIRST_SONG_MATCH_SQL),
    (music.plays_by_hour_query, music.PLAYS_PER_HOUR_SQL),
    (music.distinct_users_by_gender_query, music.USERS_PER_GENDER_SQL),
    (music.pages_not_visited_by_guests_query, music.PAGES_NEVER_SEEN_BY_GUESTS_SQL),
    (music.top_artists_by_plays_query, music.TOP_ARTISTS_SQL),
    (music.song_title_frequency_query, music.PLAYS_PER_SONG_TEXT_SQL),
    (music.event_log_summary_query, music.EVENT_LOG_TOTALS_SQL),
    (music.song_length_describe_query, music.LENGTH_AND_ITEM_STATS_SQL),
    (music.event_null_profile_query, music.EVENT_NULL_COUNTS_SQL),
    (music.event_key_profile_query, music.EVENT_KEY_UNIQUENESS_SQL),
    (music.churn_phase_query, music.DOWNGRADES_AT_OR_AFTER_SQL),
    (music.home_periods_range_query, music.HOME_PERIODS_BY_TS_SQL),
    (music.home_periods_rows_query, music.HOME_PERIODS_BY_ROW_SQL),
    (music.avg_plays_between_home_query, music.MEAN_PLAYS_PER_HOME_PERIOD_SQL),
    (music.churn_user_features_query, music.USER_CHURN_FEATURES_SQL),
    (music.session_summary_query, music.SESSION_SUMMARY_SQL),
    (music.late_event_report_query, music.LATE_EVENTS_PER_FILE_SQL),
    (music.top_songs_per_user_query, music.TOP_SONGS_PER_USER_SQL),
    (music.weekly_retention_query, music.WEEKLY_RETENTION_SQL),
    (music.songs_last_wins_query, music.SONG_LAST_WRITE_SQL),
    (music.artists_insert_ignore_query, music.ARTIST_FIRST_ROW_SQL),
    (music.plays_by_session_item_query, music.PLAY_BY_SESSION_ITEM_SQL),
    (music.plays_by_user_session_query, music.PLAYLIST_BY_USER_SESSION_SQL),
    (music.listeners_by_song_query, music.LISTENERS_OF_SONG_SQL),
    (music.music_keyed_load_query, music.USERS_FIRST_NAMES_LATEST_LEVEL_SQL),
    (music.music_warehouse_load_query, music.PLAYS_FACT_WITH_HASH_KEY_SQL),
]


@pytest.mark.parametrize("query,sql", ORACLE_CASES, ids=[q.__name__ for q, _ in ORACLE_CASES])
def test_matches_expected_sql(spark, sf_dir, query, sql):
    assert_same(query(spark, sf_dir), sql, sf_dir)


@pytest.mark.parametrize("query,sql", ORACLE_CASES[:27], ids=[q.__name__ for q, _ in ORACLE_CASES[:27]])
def test_odd_rows(spark, odd_dir, query, sql):
    assert_same(query(spark, odd_dir), sql, odd_dir)


def test_user_upsert_by_daily_batch_equals_all_at_once(spark, tiny_dir):
    assert_same(music.user_level_upsert_query(spark, tiny_dir), music.USERS_FIRST_BATCH_NAMES_LATEST_LEVEL_SQL, tiny_dir)


def test_lake_star_fact(spark, sf_dir):
    fact = music.music_lake_star_query(spark, sf_dir)
    want = duck(
        f"""SELECT count(*) AS n FROM {music._PLAYS} p
            WHERE EXISTS (SELECT 1 FROM song_catalog s WHERE s.title = p.song AND s.artist_name = p.artist)""",
        sf_dir,
    ).n[0]
    n = fact.count()
    assert n == want
    assert fact.select("songplay_id").distinct().count() == n
    assert fact.filter(F.col("songplay_id").isNull()).count() == 0
    lowest = duck(
        f"""SELECT p.sessionId AS session_id, p.itemInSession AS item_in_session, min(s.song_id) AS song_id
            FROM {music._PLAYS} p JOIN song_catalog s ON s.title = p.song AND s.artist_name = p.artist
            GROUP BY 1, 2""",
        sf_dir,
    )
    got = fact.select("session_id", "item_in_session", "song_id").toPandas()
    merged = got.merge(lowest, on=["session_id", "item_in_session"], suffixes=("", "_want"))
    assert len(merged) == n and (merged.song_id == merged.song_id_want).all()


def test_star_quality_report_passes(spark, tiny_dir):
    report = music.star_quality_report_query(spark, tiny_dir)
    rows = report.collect()
    assert rows and all(r.passed for r in rows)
    checks = {(r.table_name, r.check) for r in rows}
    assert ("songplays", "foreign_key") in checks and ("songs", "non_negative") in checks


def test_approximate_answers_within_bounds(spark, sf_dir):
    got = music.approx_listeners_per_song_query(spark, sf_dir).toPandas()
    want = duck(
        f"SELECT song, COUNT(DISTINCT userId) AS exact FROM {music._PLAYS} WHERE song IS NOT NULL AND userId <> '' GROUP BY song",
        sf_dir,
    )
    m = got.merge(want, on="song")
    assert len(m) == len(want) == len(got)
    assert ((m.listeners - m.exact).abs() <= 0.05 * m.exact).all()
    q = music.approx_session_length_quantiles_query(spark, sf_dir).collect()[0]
    counts = duck(f"SELECT COUNT(*) AS n FROM {music._PLAYS} GROUP BY sessionId ORDER BY n", sf_dir).n.tolist()
    total = len(counts)
    for name, frac in [("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p99", 0.99)]:
        v = q[name]
        lo = sum(1 for c in counts if c < v)
        hi = sum(1 for c in counts if c <= v)
        target = frac * total
        assert lo - 0.01 * total <= target <= hi + 0.01 * total, (name, v)


def test_churn_model_separates_held_out_users(spark, sf_dir):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    features = music.churn_user_features_query(spark, sf_dir)
    # Deterministic split by user id hash, so the held-out users never train the model.
    held = F.pmod(F.xxhash64("user_id"), F.lit(3)) == 0
    model = music.train_churn_model(features.filter(~held))
    scored = music.score_churn(model, features)
    assert scored.count() == features.count()
    assert scored.filter((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count() == 0
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="churn_probability", labelCol="label")
    train_auc = evaluator.evaluate(scored.filter(~held).withColumn("label", F.col("churned").cast("double")))
    assert train_auc > 0.7
    held_rows = scored.filter(held).withColumn("label", F.col("churned").cast("double"))
    if held_rows.select("label").distinct().count() == 2:
        assert evaluator.evaluate(held_rows) >= 0.5
