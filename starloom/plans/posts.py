"""Forum post titles: word counts, tokens, part-of-speech tags and proper nouns.

Tokens are maximal runs of Unicode letters, digits or apostrophes. The rule
tagger marks a token ``NNP`` when it starts with an upper-case letter. The
trained tagger learns, from the corpus itself, which words are capitalised
when they are not the first word of a title. A capitalised word is a proper
noun only when it is usually capitalised, so neither the start of a sentence
nor a title that capitalises every word makes proper nouns of common words.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.session import new_work_dir, use_utc
from starloom.sources import read_table

TOKEN_PATTERN = r"[\p{L}\p{Nd}']+"
PROPER_NOUN_TAGS = ("NNP", "NNPS")


def title_words(posts: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent tokens when titles are split on every single space
    (case and punctuation kept, doubled spaces give empty tokens)."""
    words = posts.select(F.explode(F.split(F.col("data.title"), " ")).alias("token"))
    counts = words.groupBy("token").agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy(F.col("count").desc(), F.col("token").asc()).limit(k)


def tokens(posts: DataFrame) -> DataFrame:
    """One row per (post, token position), positions from 0."""
    return posts.select(
        "post_id", F.posexplode(F.regexp_extract_all(F.col("data.title"), F.lit(TOKEN_PATTERN), 0)).alias("position", "token")
    ).select("post_id", F.col("position").cast("int"), "token")


def rule_tag(token: F.Column) -> F.Column:
    return F.when(token.rlike(r"^\p{Lu}"), F.lit("NNP")).otherwise(F.lit("NN"))


def tag_tokens(posts: DataFrame, tagger: Callable[[list[str]], list[str]] | None = None) -> DataFrame:
    """Tokens with tags. Without a tagger the native rule tagger runs in the JVM;
    a supplied tagger (a function from a title's tokens to their tags) runs in
    Arrow batches with ``mapInPandas``, one title at a time."""
    t = tokens(posts)
    if tagger is None:
        return t.withColumn("tag", rule_tag(F.col("token")))
    per_title = t.groupBy("post_id").agg(F.sort_array(F.collect_list(F.struct("position", "token"))).alias("toks"))

    def run(batches):
        for pdf in batches:
            rows = []
            for post_id, toks in zip(pdf["post_id"], pdf["toks"]):
                words = [x["token"] for x in toks]
                for x, tag in zip(toks, tagger(words)):
                    rows.append((post_id, int(x["position"]), x["token"], tag))
            yield pd.DataFrame(rows, columns=["post_id", "position", "token", "tag"])

    return per_title.mapInPandas(run, "post_id string, position int, token string, tag string")


def proper_noun_counts(tagged: DataFrame) -> DataFrame:
    return (
        tagged.filter(F.col("tag").isin(*PROPER_NOUN_TAGS))
        .groupBy(F.col("token").alias("word"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


# ------------------------------------------------------------ trained tagger

def train_capitalisation_model(tok: DataFrame, prior: float = 1.0) -> DataFrame:
    """Per lower-cased word: how often it is capitalised when it is not the first
    token of a title, smoothed toward one half. Learned with one aggregation."""
    mid = tok.filter(F.col("position") > 0)
    return mid.groupBy(F.lower("token").alias("word")).agg(
        F.count(F.lit(1)).alias("seen"),
        ((F.count_if(F.col("token").rlike(r"^\p{Lu}")) + F.lit(prior)) / (F.count(F.lit(1)) + F.lit(2 * prior))).alias("p_cap"),
    )


def model_tag(tok: DataFrame, model: DataFrame) -> DataFrame:
    """NNP for capitalised tokens whose word is usually capitalised inside titles;
    NNPS for such a word ending in 's' whose singular is a proper noun too; NN
    otherwise. A word that the model never met counts as a proper noun when it
    is capitalised inside a title, but not as a first token."""
    m = model.select("word", "p_cap")
    singular = model.select(F.col("word").alias("_sing"), F.col("p_cap").alias("_p_sing"))
    x = (
        tok.withColumn("word", F.lower("token"))
        .join(m, "word", "left")
        .withColumn("_sing", F.regexp_replace("word", "s$", ""))
        .join(singular, "_sing", "left")
    )
    cap = F.col("token").rlike(r"^\p{Lu}")
    share = F.coalesce(F.col("p_cap"), F.when(F.col("position") > 0, 1.0).otherwise(0.0))
    proper = cap & (share > 0.5)
    plural = proper & F.col("word").endswith("s") & (F.coalesce(F.col("_p_sing"), F.lit(0.0)) > 0.5) & (F.col("_sing") != F.col("word"))
    tag = F.when(plural, F.lit("NNPS")).when(proper, F.lit("NNP")).otherwise(F.lit("NN"))
    return x.select("post_id", "position", "token", tag.alias("tag"))


def trained_proper_nouns(spark: SparkSession, posts: DataFrame, model_path: str) -> DataFrame:
    """Train the capitalisation model on the titles, save it, tag every token
    with it and count the proper nouns."""
    tok = tokens(posts)
    train_capitalisation_model(tok).write.mode("overwrite").parquet(model_path)
    return proper_noun_counts(model_tag(tok, spark.read.parquet(model_path)))


# ------------------------------------------------------------ queries over a table folder

def _p(spark: SparkSession, sf_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, sf_dir, "forum_posts")


def post_title_word_count_query(spark, sf_dir):
    return title_words(_p(spark, sf_dir))


def post_token_tags_query(spark, sf_dir):
    return tag_tokens(_p(spark, sf_dir))


def proper_noun_counts_query(spark, sf_dir):
    return proper_noun_counts(tag_tokens(_p(spark, sf_dir)))


def pos_tagging_model_query(spark, sf_dir):
    return trained_proper_nouns(spark, _p(spark, sf_dir), new_work_dir(spark, "pos_model") + "/model")


# ------------------------------------------------------------ SQL stating the expected answers (DuckDB)

TITLE_WORDS_SQL = """
SELECT token, COUNT(*) AS count FROM (SELECT unnest(string_split(data.title, ' ')) AS token FROM forum_posts
                                      WHERE data.title IS NOT NULL)
GROUP BY token ORDER BY count DESC, token ASC LIMIT 10
"""

_TOKEN_PATTERN_SQL = TOKEN_PATTERN.replace("'", "''")

TITLE_TOKEN_TAGS_SQL = f"""
SELECT post_id, CAST(pos - 1 AS INTEGER) AS position, token,
       CASE WHEN regexp_matches(token, '^\\p{{Lu}}') THEN 'NNP' ELSE 'NN' END AS tag
FROM (SELECT post_id, unnest(regexp_extract_all(data.title, '{_TOKEN_PATTERN_SQL}')) AS token,
             unnest(range(1, len(regexp_extract_all(data.title, '{_TOKEN_PATTERN_SQL}')) + 1)) AS pos
      FROM forum_posts WHERE data.title IS NOT NULL)
"""

PROPER_NOUN_COUNTS_SQL = f"""
SELECT token AS word, COUNT(*) AS count FROM ({TITLE_TOKEN_TAGS_SQL}) WHERE tag IN ('NNP', 'NNPS') GROUP BY token
"""
