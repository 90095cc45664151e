"""How far feature distributions have moved between months: exact two-sample Kolmogorov-Smirnov distances."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from texspark.operators.metrics import utc_day
from texspark.operators.ranking import running_sums


def monthly_drift(table: DataFrame, features: list[str], timestamp: str, baseline: dt.date) -> DataFrame:
    """Distance of each feature's distribution in every month from that in the baseline month.

    ``baseline`` is the month's first day.  Rows belong to the UTC month of
    ``timestamp``; exact repeated rows count once, rows without a timestamp not
    at all.  Null and NaN values are left out; ``drift`` is null where a month
    has no other values.  Only the list of months reaches the driver.

    Equal values are counted first.  Their running sums are then taken over
    ranges of values, so a feature's values are spread over many tasks and a
    frequent value weighs no more than a rare one.
    """
    spark = table.sparkSession
    month = F.trunc(utc_day(F.col(timestamp)), "month")
    rows = table.dropDuplicates().select(month.alias("month"), *[F.col(c).cast("double") for c in features]).filter("month is not null")
    months = sorted(r[0] for r in rows.select("month").distinct().collect())
    cells = rows.select("month", F.posexplode(F.array(*features)).alias("feature", "value")).filter("value is not null and not isnan(value)")
    names = {m: f"n{k}" for k, m in enumerate(dict.fromkeys([baseline, *months]))}
    counts = cells.groupBy("feature", "value").agg(*[F.count_if(F.col("month") == m).alias(n) for m, n in names.items()])
    sums = running_sums(counts, ["feature"], "value", list(names.values()))
    share = {m: (F.col(f"{n}_before") + F.col(n)) / F.nullif(F.col(f"{n}_total"), F.lit(0)) for m, n in names.items()}
    others = [m for m in months if m != baseline]
    found = sums.groupBy("feature").agg(
        *[F.max(f"{n}_total").alias(n) for n in names.values()],
        *[F.max(F.abs(share[baseline] - share[m])).alias(f"d{names[m]}") for m in others])
    out = "feature string, month date, baseline_values long, month_values long, drift double"
    if not others:
        return spark.createDataFrame([], out)
    every = spark.createDataFrame(list(enumerate(features)), "feature int, name string")
    return every.join(found, "feature", "left").select("name", F.explode(F.array(*[
        F.struct(F.lit(m).alias("month"), F.coalesce(F.col(names[baseline]), F.lit(0)).alias("baseline_values"),
                 F.coalesce(F.col(names[m]), F.lit(0)).alias("month_values"), F.col(f"d{names[m]}").alias("drift"))
        for m in others])).alias("m")).select(F.col("name").alias("feature"), "m.*")
