"""Bike share: trips and dock stations.

Trips are the large table; stations are a small dimension whose size grows
with the network, not with activity. Station names are attached with a
broadcast join only after the station table's row count is checked against
a bound; beyond it the join falls back to a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators import quality
from starloom.operators.joins import broadcast_if_bounded, strict_lookup
from starloom.operators.layout import create_database
from starloom.operators.loads import replace_periods
from starloom.operators.tables import switch_table
from starloom.operators.windows import previous_row
from starloom.session import new_work_dir, use_utc
from starloom.sources import read_csv, read_table, write_csv

OLDER_MAX_BIRTHYEAR = 1945
YOUNGER_MIN_BIRTHYEAR = 2000  # exclusive

TRIP_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.LongType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("end_time", T.TimestampType()),
        T.StructField("bikeid", T.LongType()),
        T.StructField("tripduration", T.DecimalType(16, 2)),
        T.StructField("from_station_id", T.LongType()),
        T.StructField("from_station_name", T.StringType()),
        T.StructField("to_station_id", T.LongType()),
        T.StructField("to_station_name", T.StringType()),
        T.StructField("usertype", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("birthyear", T.LongType()),
    ]
)

STATION_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("latitude", T.DecimalType(9, 6)),
        T.StructField("longitude", T.DecimalType(9, 6)),
        T.StructField("dpcapacity", T.LongType()),
        T.StructField("online_date", T.TimestampType()),
    ]
)

# Timestamps in the CSV exports: ISO local time with fraction and offset.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def station_traffic(trips: DataFrame) -> DataFrame:
    """Departures and arrivals per station id, one row per (id, departure name);
    ids lacking departures or arrivals are dropped."""
    dep = trips.groupBy(F.col("from_station_id").alias("station_id")).agg(F.count(F.lit(1)).alias("num_departures"))
    arr = trips.groupBy(F.col("to_station_id").alias("station_id")).agg(F.count(F.lit(1)).alias("num_arrivals"))
    names = trips.select(F.col("from_station_id").alias("station_id"), F.col("from_station_name").alias("station_name")).distinct()
    return names.join(dep, "station_id").join(arr, "station_id").select(
        "station_id", "station_name", "num_departures", "num_arrivals"
    )


def station_daily_balance(trips: DataFrame) -> DataFrame:
    """Per station and UTC day: departures, arrivals on the day the trip ended,
    and the net inflow (arrivals minus departures), the quantity rebalancing
    plans around. Both sides are aggregated before they are joined."""
    dep = trips.groupBy(F.col("from_station_id").alias("station_id"), F.to_date("start_time").alias("day")).agg(F.count(F.lit(1)).alias("departures"))
    arr = trips.groupBy(F.col("to_station_id").alias("station_id"), F.to_date("end_time").alias("day")).agg(F.count(F.lit(1)).alias("arrivals"))
    j = dep.join(arr, ["station_id", "day"], "full")
    return j.select(
        "station_id",
        "day",
        F.coalesce("departures", F.lit(0)).cast("long").alias("departures"),
        F.coalesce("arrivals", F.lit(0)).cast("long").alias("arrivals"),
        (F.coalesce("arrivals", F.lit(0)) - F.coalesce("departures", F.lit(0))).cast("long").alias("net_inflow"),
    )


def older_riders(trips: DataFrame) -> DataFrame:
    return trips.filter((F.col("birthyear") > 0) & (F.col("birthyear") <= OLDER_MAX_BIRTHYEAR))


def younger_riders(trips: DataFrame) -> DataFrame:
    return trips.filter(F.col("birthyear") > YOUNGER_MIN_BIRTHYEAR)


def write_cohorts(trips: DataFrame, base: str) -> dict[str, str]:
    """Replace the older_riders and younger_riders tables."""
    paths = {}
    for name, df in (("older_riders", older_riders(trips)), ("younger_riders", younger_riders(trips))):
        path = f"{base}/{name}"
        df.write.mode("overwrite").parquet(path)
        paths[name] = path
    return paths


def rider_cohorts(spark: SparkSession, trips: DataFrame, base: str) -> DataFrame:
    paths = write_cohorts(trips, base)
    older = spark.read.parquet(paths["older_riders"]).select(F.lit("older").alias("cohort"), "trip_id", "birthyear")
    younger = spark.read.parquet(paths["younger_riders"]).select(F.lit("younger").alias("cohort"), "trip_id", "birthyear")
    return older.unionByName(younger)


def oldest_youngest(trips: DataFrame) -> DataFrame:
    """Earliest birth year of the older cohort and latest of the younger, in one scan."""
    older = (F.col("birthyear") > 0) & (F.col("birthyear") <= OLDER_MAX_BIRTHYEAR)
    younger = F.col("birthyear") > YOUNGER_MIN_BIRTHYEAR
    agg = trips.agg(
        F.min(F.when(older, F.col("birthyear"))).alias("oldest"),
        F.max(F.when(younger, F.col("birthyear"))).alias("youngest"),
    )
    return agg.select(
        F.explode(
            F.array(
                F.struct(F.lit("oldest").alias("which"), F.col("oldest").alias("birthyear")),
                F.struct(F.lit("youngest").alias("which"), F.col("youngest").alias("birthyear")),
            )
        ).alias("r")
    ).select("r.*")


def rides_per_bike(trips: DataFrame) -> DataFrame:
    return trips.groupBy("bikeid").agg(F.count(F.lit(1)).alias("rides"))


def stations_per_city(stations: DataFrame) -> DataFrame:
    return stations.groupBy("city").agg(F.count("city").alias("stations"))


def trip_duration_facts(trips: DataFrame) -> DataFrame:
    return trips.groupBy("bikeid").agg(
        F.max("tripduration").alias("max_tripduration"),
        F.min("tripduration").alias("min_tripduration"),
        # Exact decimal sum over the count; a decimal avg would round to 6 places first.
        (F.sum("tripduration") / F.count("tripduration")).cast("double").alias("average_tripduration"),
    )


def longest_trips(trips: DataFrame, k: int = 20) -> DataFrame:
    return (
        trips.orderBy(F.col("tripduration").desc(), F.col("start_time").asc(), F.col("trip_id").asc())
        .limit(k)
        .select("trip_id", "tripduration", "start_time", "from_station_id")
    )


def trip_station_names(trips: DataFrame, stations: DataFrame, strict: bool = False, max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Attach departure and arrival station names.

    In strict mode an unknown station id fails the job (with the id in the
    message) when the result is computed; otherwise the name is NULL.
    """
    s = broadcast_if_bounded(stations.select(F.col("id"), F.col("name")), max_broadcast_rows)
    j = (
        trips.select("trip_id", "from_station_id", "to_station_id")
        .join(s.select(F.col("id").alias("from_station_id"), F.col("name").alias("from_name")), "from_station_id", "left")
        .join(s.select(F.col("id").alias("to_station_id"), F.col("name").alias("to_name")), "to_station_id", "left")
    )

    def checked(name: str, station_id: str) -> F.Column:
        if not strict:
            return F.col(name)
        return strict_lookup(F.col(name), F.col(station_id), f"station id in {station_id}")

    return j.select("trip_id", checked("from_name", "from_station_id").alias("from_name"), checked("to_name", "to_station_id").alias("to_name"))


def export_trips_csv(trips: DataFrame, by_type_path: str, fixed_path: str, files: int = 4) -> None:
    """Export trips as CSV with a header: one folder per user type, and again
    as exactly ``files`` files."""
    out = trips.select("trip_id", "usertype", "bikeid", "tripduration")
    write_csv(out, by_type_path, mode="overwrite", partition_by=["usertype"])
    write_csv(out, fixed_path, mode="overwrite", num_files=files)


def read_trips_by_type(spark: SparkSession, path: str) -> DataFrame:
    schema = "trip_id bigint, bikeid bigint, tripduration decimal(16,2), usertype string"
    return read_csv(spark, path, schema=schema).select("trip_id", "usertype", "bikeid", "tripduration")


# ------------------------------------------------------------ monthly CSV load

def load_stations(spark: SparkSession, csv_path: str, table_path: str) -> None:
    """Reload the station table from its CSV (overwrite)."""
    df = spark.read.option("header", "true").option("timestampFormat", CSV_TIMESTAMP_FORMAT).schema(STATION_SCHEMA).csv(csv_path)
    df.write.mode("overwrite").parquet(table_path)


def load_trip_month(spark: SparkSession, csv_path: str, month: str, table_path: str) -> None:
    """Load one month's trip CSV (header skipped, columns by position) into the
    month-partitioned trips table, replacing that month only."""
    df = spark.read.option("header", "true").option("timestampFormat", CSV_TIMESTAMP_FORMAT).schema(TRIP_SCHEMA).csv(csv_path)
    replace_periods(df.withColumn("load_month", F.to_date(F.lit(month))), table_path, "load_month", [month])


def bike_monthly_job(
    spark: SparkSession, month_files: list[tuple[str, str]], stations_csv: str, base: str, reload: list[str] = ()
) -> DataFrame:
    """Whole bike job: stations by overwrite, each month's trips into its own
    partition (then any reloads), station traffic rebuilt; fails if the trips
    table is empty. ``month_files`` pairs a month's first day with its CSV."""
    load_stations(spark, stations_csv, f"{base}/stations")
    trips_path = f"{base}/trips"
    by_month = dict(month_files)
    for month, path in list(month_files) + [(m, by_month[m]) for m in reload]:
        load_trip_month(spark, path, month, trips_path)
    trips = spark.read.parquet(trips_path)
    quality.raise_on_failure(quality.table_checks(trips, "trips"))
    station_traffic(trips).write.mode("overwrite").parquet(f"{base}/station_traffic")
    return trips.select(
        "load_month", "trip_id", "start_time", "end_time", "bikeid", "tripduration", "from_station_id", "to_station_id", "birthyear"
    )


def relocations(trips: DataFrame) -> DataFrame:
    """Moves of bikes between two rides: a row for each trip that starts at another
    station than the one where the bike's trip just before, by start time and id, ended.
    """
    ridden = trips.select("trip_id", "bikeid", "start_time", "end_time", "from_station_id", "to_station_id")
    after = previous_row(ridden, ["bikeid"], ["start_time", "trip_id"], ["to_station_id", "end_time"])
    return after.where(F.col("previous.to_station_id") != F.col("from_station_id")).select(
        F.col("trip_id").alias("next_trip_id"),
        "bikeid",
        F.col("previous.to_station_id").alias("moved_from"),
        F.col("from_station_id").alias("moved_to"),
        F.col("previous.end_time").alias("left_at"),
        F.col("start_time").alias("found_at"),
    )


def refresh_relocations(trips: DataFrame, table: str) -> DataFrame:
    """Replace the rows of ``table`` with the moves in ``trips``; readers see the old ones until then."""
    spark = trips.sparkSession
    switch_table(relocations(trips), table, new_work_dir(spark, "relocations"))
    return spark.table(table)


# ------------------------------------------------------------ queries over a table folder

def _t(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, sf_dir, name)


def station_traffic_query(spark, sf_dir):
    return station_traffic(_t(spark, sf_dir, "bike_trips"))


def relocations_query(spark, sf_dir):
    use_utc(spark)
    database = create_database(spark, new_work_dir(spark, "bike_moves"), "bikes")
    return refresh_relocations(read_table(spark, sf_dir, "bike_trips"), f"{database}.relocations")


def station_daily_balance_query(spark, sf_dir):
    return station_daily_balance(_t(spark, sf_dir, "bike_trips"))


def rider_cohorts_query(spark, sf_dir):
    return rider_cohorts(spark, _t(spark, sf_dir, "bike_trips"), new_work_dir(spark, "rider_cohorts"))


def oldest_youngest_riders_query(spark, sf_dir):
    return oldest_youngest(_t(spark, sf_dir, "bike_trips"))


def rides_per_bike_query(spark, sf_dir):
    return rides_per_bike(_t(spark, sf_dir, "bike_trips"))


def stations_per_city_query(spark, sf_dir):
    return stations_per_city(_t(spark, sf_dir, "bike_stations"))


def trip_duration_facts_query(spark, sf_dir):
    return trip_duration_facts(_t(spark, sf_dir, "bike_trips"))


def longest_trips_query(spark, sf_dir):
    return longest_trips(_t(spark, sf_dir, "bike_trips"))


def trip_station_names_query(spark, sf_dir):
    return trip_station_names(_t(spark, sf_dir, "bike_trips"), _t(spark, sf_dir, "bike_stations"), strict=False)


def trips_csv_by_usertype_query(spark, sf_dir):
    base = new_work_dir(spark, "trips_csv")
    export_trips_csv(_t(spark, sf_dir, "bike_trips"), f"{base}/by_usertype", f"{base}/fixed")
    return read_trips_by_type(spark, f"{base}/by_usertype")


# ------------------------------------------------------------ SQL stating the expected answers (DuckDB)

STATION_TRAFFIC_SQL = """
WITH dep AS (SELECT from_station_id AS station_id, COUNT(*) AS num_departures FROM bike_trips GROUP BY 1),
     arr AS (SELECT to_station_id AS station_id, COUNT(*) AS num_arrivals FROM bike_trips GROUP BY 1),
     names AS (SELECT DISTINCT from_station_id AS station_id, from_station_name AS station_name FROM bike_trips)
SELECT n.station_id, n.station_name, d.num_departures, a.num_arrivals
FROM names n JOIN dep d ON d.station_id = n.station_id JOIN arr a ON a.station_id = n.station_id
"""

STATION_DAILY_BALANCE_SQL = """
WITH dep AS (SELECT from_station_id AS station_id, CAST(timezone('UTC', start_time) AS DATE) AS day, COUNT(*) AS departures
             FROM bike_trips GROUP BY 1, 2),
     arr AS (SELECT to_station_id AS station_id, CAST(timezone('UTC', end_time) AS DATE) AS day, COUNT(*) AS arrivals
             FROM bike_trips GROUP BY 1, 2)
SELECT coalesce(d.station_id, a.station_id) AS station_id, coalesce(d.day, a.day) AS day,
       coalesce(departures, 0) AS departures, coalesce(arrivals, 0) AS arrivals,
       coalesce(arrivals, 0) - coalesce(departures, 0) AS net_inflow
FROM dep d FULL JOIN arr a ON d.station_id = a.station_id AND d.day = a.day
"""

RIDER_COHORTS_SQL = """
SELECT 'older' AS cohort, trip_id, birthyear FROM bike_trips WHERE birthyear > 0 AND birthyear <= 1945
UNION ALL
SELECT 'younger', trip_id, birthyear FROM bike_trips WHERE birthyear > 2000
"""

OLDEST_YOUNGEST_SQL = """
SELECT 'oldest' AS which, (SELECT min(birthyear) FROM bike_trips WHERE birthyear > 0 AND birthyear <= 1945) AS birthyear
UNION ALL
SELECT 'youngest', (SELECT max(birthyear) FROM bike_trips WHERE birthyear > 2000)
"""

RIDES_PER_BIKE_SQL = "SELECT bikeid, COUNT(*) AS rides FROM bike_trips GROUP BY bikeid"

STATIONS_PER_CITY_SQL = "SELECT city, COUNT(city) AS stations FROM bike_stations GROUP BY city"

TRIP_DURATION_FACTS_SQL = """
SELECT bikeid, max(tripduration) AS max_tripduration, min(tripduration) AS min_tripduration,
       CAST(avg(tripduration) AS DOUBLE) AS average_tripduration
FROM bike_trips GROUP BY bikeid
"""

LONGEST_TRIPS_SQL = """
SELECT trip_id, tripduration, start_time, from_station_id FROM bike_trips
ORDER BY tripduration DESC, start_time ASC, trip_id ASC LIMIT 20
"""

TRIP_STATION_NAMES_SQL = """
SELECT t.trip_id, f.name AS from_name, s.name AS to_name FROM bike_trips t
LEFT JOIN bike_stations f ON f.id = t.from_station_id LEFT JOIN bike_stations s ON s.id = t.to_station_id
"""

TRIPS_BY_USERTYPE_SQL = "SELECT trip_id, usertype, bikeid, tripduration FROM bike_trips"

BIKE_MOVES_SQL = """
SELECT trip_id AS next_trip_id, bikeid, moved_from, from_station_id AS moved_to, left_at, start_time AS found_at
FROM (SELECT *, lag(to_station_id) OVER w AS moved_from, lag(end_time) OVER w AS left_at
      FROM bike_trips WINDOW w AS (PARTITION BY bikeid ORDER BY start_time, trip_id))
WHERE moved_from <> from_station_id
"""
