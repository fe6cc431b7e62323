"""How late activities arrive, from small sketches that are stored once for each day."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, LongType, StringType, StructField, StructType

from kigyo.functions.timeutil import date_lit, date_range, day_start_lit, utc_date
from kigyo.sources.tables import read_if_stored

#: Size of the quantile sketches; their rank error is under 0.5 %.
SKETCH_SIZE = 1000
SKETCHES = StructType([
    StructField(name, kind)
    for name, kind in (("activity_type", StringType()), ("arrivals", LongType()), ("lags", BinaryType()), ("companies", BinaryType()), ("day", DateType()))
])


def arrival_sketches(activities: DataFrame) -> DataFrame:
    """One row per UTC day of ingestion and activity type: the number of arrivals, and sketches of their lags in minutes and their companies.

    A corrected activity arrives again; exact repeats of a row do not.  Rows
    without a time of ingestion never arrived.
    """
    rows = activities.filter(F.col("created_at").isNotNull()).select("activity_id", "company_id", "activity_type", "activity_date", "created_at").distinct()
    lag = (F.unix_micros("created_at") - F.unix_micros("activity_date")) / 60_000_000.0
    return rows.groupBy("activity_type", utc_date(F.col("created_at")).alias("day")).agg(
        F.count("*").alias("arrivals"), F.kll_sketch_agg_double(lag, F.lit(SKETCH_SIZE)).alias("lags"),
        F.hll_sketch_agg("company_id").alias("companies"),
    ).select(*SKETCHES.names)


def store_arrivals(activities: DataFrame, path: str, start: str | _dt.date, end: str | _dt.date) -> DataFrame:
    """Add the sketches of the days from ``start`` to ``end`` that ``path`` lacks, and return all that are stored.

    Only rows ingested on those days are read.  Each day must be over, as no
    row can be ingested on it later.  A day without arrivals is looked for again.
    """
    spark = activities.sparkSession
    stored = read_if_stored(spark, path, SKETCHES)
    known = set() if stored is None else {row.day for row in stored.select("day").distinct().collect()}  # folder names
    missing = [day for day in date_range(start, end) if day not in known]
    if missing:
        new = activities.filter((F.col("created_at") >= day_start_lit(missing[0])) & (F.col("created_at") < day_start_lit(missing[-1], days_back=-1)))
        new = new.filter(utc_date(F.col("created_at")).isin(missing))
        arrival_sketches(new).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)
    return read_if_stored(spark, path, SKETCHES)


def arrival_trend(sketches: DataFrame, start: str | _dt.date, end: str | _dt.date, days: int = 7) -> DataFrame:
    """For each day and activity type: arrivals, companies and the 95th percentile of lags over the last ``days`` days.

    The percentile and the number of companies are estimates; a type without
    arrivals in those days has no row.
    """
    reach = F.explode(F.sequence("day", F.date_add("day", days - 1)))
    spread = sketches.select("activity_type", "arrivals", "lags", "companies", reach.alias("on"))
    spread = spread.filter(F.col("on").between(date_lit(start), date_lit(end))).withColumnRenamed("on", "day")
    merged = spread.groupBy("day", "activity_type").agg(
        F.sum("arrivals").alias("arrivals"), F.hll_sketch_estimate(F.hll_union_agg("companies")).alias("companies"),
        F.kll_merge_agg_double("lags").alias("lags"),
    )
    p95 = F.kll_sketch_get_quantile_double("lags", F.lit(0.95))
    return merged.select("day", "activity_type", "arrivals", "companies", p95.alias("p95_lag_minutes"))
