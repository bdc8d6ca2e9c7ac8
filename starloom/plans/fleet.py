"""What a bike fleet must be able to serve: rides under way at once, and the demand of the coming week."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators.calendar import every_day
from starloom.plans.bikes import station_daily_balance
from starloom.session import cut_lineage, new_work_dir, use_utc
from starloom.sources import read_table

DAY_US = 86_400_000_000
TEN_MINUTES_US = 600_000_000
COUNTS = ("departures", "arrivals")
# How fast the past loses weight: within weeks, within months, hardly ever.
HALF_LIVES = (14.0, 56.0, 3650.0)


def peak_rides(trips: DataFrame) -> DataFrame:
    """The largest number of rides under way at the same instant of each UTC day, and the first such instant.

    A ride adds one at its start and takes one away at its end; the running sum
    is the number under way. Changes of the same instant are added up first, so
    a ride that ends as another starts doesn't overlap it. The sum runs within
    ten-minute chunks; what a chunk begins with comes from the totals of earlier
    chunks, whose number depends on the calendar, not on the rides. Each day
    begins with a change of zero, so rides carried over midnight count there.
    """
    rides = trips.where("end_time > start_time").select(F.unix_micros("start_time").alias("_start"), F.unix_micros("end_time").alias("_end"))
    ends = F.array(F.struct(F.col("_start").alias("at"), F.lit(1).alias("change")), F.struct(F.col("_end").alias("at"), F.lit(-1).alias("change")))
    changes = rides.select(F.inline(ends)).groupBy("at").agg(F.sum("change").alias("change"))
    to_day = lambda us: F.date_from_unix_date(F.floor(us / F.lit(DAY_US)).cast("int"))
    span = rides.select(F.explode(F.array(to_day(F.col("_start")), to_day(F.col("_end")))).alias("day"))
    midnights = every_day(span).select((F.unix_date("day").cast("long") * DAY_US).alias("at"), F.lit(0).cast("long").alias("change"))
    steps = changes.unionByName(midnights).groupBy("at").agg(F.sum("change").alias("change")).withColumn("_chunk", F.floor(F.col("at") / F.lit(TEN_MINUTES_US)))
    inside = steps.withColumn("_run", F.sum("change").over(Window.partitionBy("_chunk").orderBy("at")))
    chunks = inside.groupBy("_chunk").agg(F.sum("change").alias("_total"), F.max(F.struct("_run", (-F.col("at")).alias("_before"))).alias("_top"))
    carried = F.coalesce(F.sum("_total").over(Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    tops = chunks.select(F.struct((F.col("_top._run") + carried).alias("peak"), F.col("_top._before").alias("_before")).alias("_top"))
    days = tops.groupBy(to_day(-F.col("_top._before")).alias("day")).agg(F.max("_top").alias("_top"))
    return days.select("day", "_top.peak", F.timestamp_micros(-F.col("_top._before")).alias("peak_at")).where("peak > 0")


def daily_demand(trips: DataFrame) -> DataFrame:
    """Departures and arrivals of each station and UTC day that has any."""
    return station_daily_balance(trips).where("station_id IS NOT NULL AND day IS NOT NULL").select("station_id", "day", *COUNTS)


def daily_means(demand: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Each station's mean departures and arrivals a day, as the forecast of the seven days after ``last``."""
    days = (last - first).days + 1
    means = demand.groupBy("station_id").agg(*[(F.sum(c) / days).alias(c) for c in COUNTS])
    return means.select("station_id", _coming_week(last), *COUNTS)


def _coming_week(last: dt.date) -> Column:
    return F.explode(F.array(*[F.lit(last + dt.timedelta(days=k)) for k in range(1, 8)])).alias("day")


def forecast_demand(demand: DataFrame, first: dt.date, last: dt.date, half_life: float | None = None, prior_weeks: float = 26.0) -> DataFrame:
    """Departures and arrivals to expect at each station on each of the seven days after ``last``.

    Days between ``first`` and ``last`` without trips count as 0, and a day
    weighs half as much as one ``half_life`` days later; if that is not given, the
    one of ``HALF_LIVES`` that foretells the last week best is taken. A station's
    level is its weighted daily mean. How a weekday differs from the others is learnt from
    the whole network and from the station's own weekdays, which count as much as
    the network once they weigh ``prior_weeks`` weeks. Trips that end after
    ``last`` count as arrivals of that day. A station without any departures
    so far gets 0, and so do arrivals.
    """
    half_life = half_life or _best_half_life(demand, first, last)
    weigh = lambda day: 0.5 ** ((last - day).days / half_life)
    calendar = [first + dt.timedelta(days=k) for k in range((last - first).days + 1)]
    weights = [sum(weigh(d) for d in calendar if d.weekday() == w) for w in range(7)]
    whole = sum(weights)
    day = F.least("day", F.lit(last))
    weight = F.pow(F.lit(0.5), F.datediff(F.lit(last), day) / F.lit(half_life))
    weekday = F.weekday(day)
    per_weekday = [F.sum(F.when(weekday == w, F.col(c) * weight).otherwise(0.0)).alias(f"{c}_{w}") for c in COUNTS for w in range(7)]
    stations = cut_lineage(demand.groupBy("station_id").agg(*per_weekday))
    network = stations.agg(*[F.sum(f"{c}_{w}").alias(f"{c}_{w}") for c in COUNTS for w in range(7)]).first()
    expected = {}
    for c in COUNTS:
        level = reduce(Column.__add__, [F.col(f"{c}_{w}") for w in range(7)]) / whole
        total = sum(network[f"{c}_{w}"] or 0.0 for w in range(7))
        values = []
        for w in range(7):
            usual = network[f"{c}_{w}"] / weights[w] / (total / whole) if total and weights[w] else 1.0
            values.append((F.col(f"{c}_{w}") + level * (usual * prior_weeks)) / (weights[w] + prior_weeks))
        expected[c] = F.array(*values)
    coming = stations.select("station_id", _coming_week(last), *[v.alias(c) for c, v in expected.items()])
    return coming.select("station_id", "day", *[F.get(c, F.weekday("day")).alias(c) for c in COUNTS])


def _best_half_life(demand: DataFrame, first: dt.date, last: dt.date) -> float:
    if (last - first).days < 14:
        return HALF_LIVES[-1]
    tried = {str(h): (lambda *known, h=h: forecast_demand(*known, half_life=h)) for h in HALF_LIVES}
    errors = {r.method: r.departures_error + r.arrivals_error for r in forecast_errors(demand, first, last, tried).collect()}
    return float(min(errors, key=errors.get))


def forecast_errors(demand: DataFrame, first: dt.date, last: dt.date, methods: dict[str, Callable[..., DataFrame]] | None = None) -> DataFrame:
    """How far forecasts of the seven days up to ``last`` are off if those days are held back.

    Columns: ``method`` (``forecast`` and ``daily mean`` unless others are given),
    and the root of the mean squared error of departures and of arrivals over
    all stations and days.
    """
    methods = methods or {"forecast": forecast_demand, "daily mean": daily_means}
    cut = last - dt.timedelta(days=7)
    seen = demand.where(F.col("day") <= F.lit(cut))
    real = demand.where(F.col("day").between(F.lit(cut + dt.timedelta(days=1)), F.lit(last))).select("station_id", "day", *[F.col(c).alias(f"_{c}") for c in COUNTS])
    off = [F.sqrt(F.avg(F.pow(F.coalesce(c, F.lit(0.0)) - F.coalesce(f"_{c}", F.lit(0)), F.lit(2)))).alias(f"{c}_error") for c in COUNTS]
    found = [f(seen, first, cut).join(real, ["station_id", "day"], "full").agg(*off).select(F.lit(name).alias("method"), "*") for name, f in methods.items()]
    return reduce(DataFrame.unionByName, found)


def plan_week(trips: DataFrame, out_dir: str) -> DataFrame:
    """Forecast the seven days after the last departure for every station of ``trips``.

    Writes the errors on the last seven known days to ``out_dir``/errors, beside
    those of the stations' daily means, and the forecast to ``out_dir``/forecast,
    and returns the latter."""
    spark = trips.sparkSession
    demand = cut_lineage(daily_demand(trips))
    first, last = demand.agg(F.min("day"), F.max(F.when(F.col("departures") > 0, F.col("day")))).first()
    if last is None:
        return spark.createDataFrame([], "station_id long, day date, departures double, arrivals double")
    first = min(first, last)
    if (last - first).days >= 7:
        forecast_errors(demand, first, last).write.parquet(f"{out_dir}/errors")
    forecast_demand(demand, first, last).write.parquet(f"{out_dir}/forecast")
    return spark.read.parquet(f"{out_dir}/forecast")


# ------------------------------------------------------------ queries over a table folder

def peak_rides_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    use_utc(spark)
    return peak_rides(read_table(spark, sf_dir, "bike_trips"))


def plan_week_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    use_utc(spark)
    return plan_week(read_table(spark, sf_dir, "bike_trips"), new_work_dir(spark, "station_demand"))


# ------------------------------------------------------------ SQL stating the expected answer (DuckDB)

RIDES_AT_ONCE_SQL = """
WITH r AS (SELECT timezone('UTC', start_time) AS s, timezone('UTC', end_time) AS e FROM bike_trips WHERE end_time > start_time),
instants AS (
  SELECT s AS t FROM r
  UNION SELECT unnest(generate_series(date_trunc('day', min(s)), max(e), INTERVAL 1 DAY)) FROM r
), n AS (SELECT t, COUNT(*) AS rides FROM instants JOIN r ON s <= t AND t < e GROUP BY t)
SELECT CAST(t AS DATE) AS day, max(rides) AS peak, min(t) AS peak_at
FROM n JOIN (SELECT CAST(t AS DATE) AS on_day, max(rides) AS most FROM n GROUP BY 1) ON CAST(t AS DATE) = on_day AND rides = most GROUP BY 1
"""
