"""Web server access logs in Common Log Format: schema on read.

Each line is matched once against the format; valid lines yield nine typed
fields, anything else yields NULL fields and ``is_valid = false``. All of it
is native regular-expression and timestamp functions, so parsing stays in
whole-stage generated code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import functions as SF
from starloom.operators.windows import previous_row, running_flag_count
from starloom.session import cut_lineage, use_utc
from starloom.sources import read_table, read_text_spread

# host ident user [dd/Mon/yyyy:HH:mm:ss +zzzz] "METHOD endpoint[ PROTOCOL]" status size
ACCESS_LOG_PATTERN = (
    r'^(\S+) (\S+) (\S+) \[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\] '
    r'"([^\s"]+) ([^\s"]+)(?: ([^\s"]+))?" (\d{3}) (\d+|-)$'
)
ACCESS_LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

PARSED_COLUMNS = [
    "host", "client_identd", "user_id", "date_time", "method", "endpoint", "protocol", "response_code",
    "content_size", "is_valid",
]


_SEP = "\u0001"
_GROUPS = 9


def parse_access_log(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """One row per line, repeats and empty lines kept.

    The pattern runs once per line: a replace rewrites a matching line as its
    nine groups joined by a control character, and a split takes them apart.
    A line that does not match comes back unchanged and splits into one piece.
    Only a line that holds the control character itself is matched per group.
    """
    v = F.coalesce(F.col(value_col), F.lit(""))
    joined = F.regexp_replace(v, ACCESS_LOG_PATTERN, _SEP.join(f"${i}" for i in range(1, _GROUPS + 1)))
    each = F.when(v.rlike(ACCESS_LOG_PATTERN), F.array(*[F.regexp_extract(v, ACCESS_LOG_PATTERN, i) for i in range(1, _GROUPS + 1)]))
    x = lines.select(F.when(v.contains(_SEP), each).otherwise(F.split(joined, _SEP)).alias("_g"))

    def g(i: int) -> F.Column:
        return F.get(F.col("_g"), i - 1)

    x = x.select(
        F.coalesce(F.size("_g") == _GROUPS, F.lit(False)).alias("_m"),
        g(1).alias("_host"), g(2).alias("_ident"), g(3).alias("_user"),
        SF.parse_timestamp(g(4), ACCESS_LOG_TIME_FORMAT).alias("_time"),
        g(5).alias("_method"), g(6).alias("_endpoint"), g(7).alias("_protocol"),
        g(8).alias("_status"), g(9).alias("_size"),
    ).withColumn("_ok", F.col("_m") & F.col("_time").isNotNull())
    ok = F.col("_ok")

    def keep(expr: F.Column) -> F.Column:
        return F.when(ok, expr)

    return x.select(
        keep(F.col("_host")).alias("host"),
        keep(F.col("_ident")).alias("client_identd"),
        keep(F.col("_user")).alias("user_id"),
        keep(F.col("_time")).alias("date_time"),
        keep(F.col("_method")).alias("method"),
        keep(F.col("_endpoint")).alias("endpoint"),
        keep(F.when(F.col("_protocol") != "", F.col("_protocol"))).alias("protocol"),
        keep(F.col("_status").try_cast("int")).alias("response_code"),
        keep(F.when(F.col("_size") == "-", F.lit(0).cast("long")).otherwise(F.col("_size").try_cast("long"))).alias("content_size"),
        F.coalesce(ok, F.lit(False)).alias("is_valid"),
    )


def valid_requests(lines: DataFrame) -> DataFrame:
    return parse_access_log(lines).filter(F.col("is_valid"))


def top_by_requests(lines: DataFrame, column: str, k: int = 10) -> DataFrame:
    counts = valid_requests(lines).groupBy(column).agg(F.count(F.lit(1)).alias("requests"))
    return counts.orderBy(F.col("requests").desc(), F.col(column).asc()).limit(k)


def largest_responses(lines: DataFrame, k: int = 10) -> DataFrame:
    """The k largest responses; identical lines may all appear."""
    return (
        valid_requests(lines)
        .orderBy(F.col("content_size").desc(), F.col("host").asc(), F.col("date_time").asc(), F.col("endpoint").asc())
        .limit(k)
        .select("host", "endpoint", "response_code", "content_size")
    )


def status_code_counts(lines: DataFrame) -> DataFrame:
    """Requests and bytes per status; invalid lines counted under a NULL status."""
    p = parse_access_log(lines)
    return p.groupBy("response_code").agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum("content_size"), F.lit(0)).cast("long").alias("bytes"),
    )


VISIT_GAP_SECONDS = 30 * 60


def visits(lines: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Group each host's requests into visits: one that comes more than ``gap_seconds``
    after the host's request before it starts a new visit.

    Requests are first summed per host and second, which shrinks a busy host to
    a row per second, and its seconds are compared in chunks over many tasks.
    The endpoints of a second become rows again to count a visit's distinct ones.
    """
    second = valid_requests(lines).groupBy("host", "date_time").agg(
        F.count("*").alias("requests"),
        F.collect_set("endpoint").alias("endpoints"),
        F.sum("content_size").alias("bytes"),
        F.count_if(F.col("response_code") >= 400).alias("errors"),
    )
    second = cut_lineage(second.withColumn("_ms", F.unix_millis("date_time")))
    after = previous_row(second, ["host"], ["_ms"], ["_ms"])
    starts = F.col("previous").isNull() | (F.col("_ms") - F.col("previous._ms") > gap_seconds * 1000)
    numbered = running_flag_count(after.withColumn("_starts", starts), ["host"], "_ms", F.col("_starts"), "_visit")
    rows = numbered.select("host", "_visit", "date_time", "requests", "bytes", "errors", F.posexplode("endpoints").alias("_nth", "endpoint"))
    once = lambda c: F.sum(F.when(F.col("_nth") == 0, F.col(c)).otherwise(0))
    return rows.groupBy("host", "_visit").agg(
        F.min("date_time").alias("visit_start"),
        F.max("date_time").alias("visit_end"),
        once("requests").alias("requests"),
        F.count_distinct("endpoint").alias("endpoints"),
        F.coalesce(once("bytes"), F.lit(0)).alias("bytes"),
        once("errors").alias("errors"),
    ).drop("_visit")


def load_log_parts(spark: SparkSession, path: str, min_partitions: int | None = None) -> DataFrame:
    """All (gzip) log text under ``path``, one row per line, spread over many tasks."""
    return read_text_spread(spark, path, min_partitions)


# ------------------------------------------------------------ queries over a table folder

def _lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, sf_dir, "access_lines")


def access_log_parse_query(spark, sf_dir):
    return parse_access_log(_lines(spark, sf_dir))


def visits_query(spark, sf_dir):
    return visits(_lines(spark, sf_dir))


def top_hosts_query(spark, sf_dir):
    return top_by_requests(_lines(spark, sf_dir), "host")


def top_endpoints_query(spark, sf_dir):
    return top_by_requests(_lines(spark, sf_dir), "endpoint")


def largest_responses_query(spark, sf_dir):
    return largest_responses(_lines(spark, sf_dir))


def status_code_counts_query(spark, sf_dir):
    return status_code_counts(_lines(spark, sf_dir))


# ------------------------------------------------------------ SQL stating the expected answers (DuckDB)

_PARSED = f"""
(SELECT *, m AND t IS NOT NULL AS ok FROM (
  SELECT regexp_matches(coalesce(value, ''), '{ACCESS_LOG_PATTERN}') AS m,
         regexp_extract(coalesce(value, ''), '{ACCESS_LOG_PATTERN}', 1) AS h,
         regexp_extract(coalesce(value, ''), '{ACCESS_LOG_PATTERN}', 2) AS i,
         regexp_extract(coalesce(value, ''), '{ACCESS_LOG_PATTERN}', 3) AS u,
         try_strptime(regexp_extract(coalesce(value, ''), '{ACCESS_LOG_PATTERN}', 4), '%d/%b/%Y:%H:%M:%S %z') AS t,
         regexp_extract(coalesce(value, ''), '{ACCESS_LOG_PATTERN}', 5) AS me,
         regexp_extract(coalesce(value, ''), '{ACCESS_LOG_PATTERN}', 6) AS e,
         regexp_extract(coalesce(value, ''), '{ACCESS_LOG_PATTERN}', 7) AS pr,
         regexp_extract(coalesce(value, ''), '{ACCESS_LOG_PATTERN}', 8) AS s,
         regexp_extract(coalesce(value, ''), '{ACCESS_LOG_PATTERN}', 9) AS z
  FROM access_lines))
"""

PARSED_ACCESS_LOG_SQL = f"""
SELECT CASE WHEN ok THEN h END AS host, CASE WHEN ok THEN i END AS client_identd, CASE WHEN ok THEN u END AS user_id,
       CASE WHEN ok THEN t END AS date_time, CASE WHEN ok THEN me END AS method, CASE WHEN ok THEN e END AS endpoint,
       CASE WHEN ok AND pr <> '' THEN pr END AS protocol,
       CASE WHEN ok THEN CAST(s AS INTEGER) END AS response_code,
       CASE WHEN ok THEN CASE WHEN z = '-' THEN 0 ELSE CAST(z AS BIGINT) END END AS content_size,
       coalesce(ok, false) AS is_valid
FROM {_PARSED}
"""

TOP_HOSTS_SQL = f"""
SELECT host, COUNT(*) AS requests FROM ({PARSED_ACCESS_LOG_SQL}) WHERE is_valid GROUP BY host
ORDER BY requests DESC, host ASC LIMIT 10
"""

TOP_ENDPOINTS_SQL = f"""
SELECT endpoint, COUNT(*) AS requests FROM ({PARSED_ACCESS_LOG_SQL}) WHERE is_valid GROUP BY endpoint
ORDER BY requests DESC, endpoint ASC LIMIT 10
"""

LARGEST_RESPONSES_SQL = f"""
SELECT host, endpoint, response_code, content_size FROM ({PARSED_ACCESS_LOG_SQL}) WHERE is_valid
ORDER BY content_size DESC, host ASC, date_time ASC, endpoint ASC LIMIT 10
"""

REQUESTS_AND_BYTES_PER_STATUS_SQL = f"""
SELECT response_code, COUNT(*) AS requests, CAST(coalesce(SUM(content_size), 0) AS BIGINT) AS bytes
FROM ({PARSED_ACCESS_LOG_SQL}) GROUP BY response_code
"""

HOST_VISITS_SQL = f"""
WITH requests AS (SELECT * FROM ({PARSED_ACCESS_LOG_SQL}) WHERE is_valid),
gaps AS (SELECT *, date_time - lag(date_time) OVER (PARTITION BY host ORDER BY date_time) AS gap FROM requests),
numbered AS (
  SELECT *, COUNT(*) FILTER (WHERE gap IS NULL OR gap > INTERVAL 30 MINUTE) OVER (PARTITION BY host ORDER BY date_time) AS visit FROM gaps
)
SELECT host, min(date_time) AS visit_start, max(date_time) AS visit_end, COUNT(*) AS requests,
       COUNT(DISTINCT endpoint) AS endpoints, CAST(SUM(content_size) AS BIGINT) AS bytes,
       COUNT(*) FILTER (WHERE response_code >= 400) AS errors
FROM numbered GROUP BY host, visit
"""
