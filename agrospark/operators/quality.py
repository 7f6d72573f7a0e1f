"""Profiles, shares, audits and the validation gate of daily tables.

All of these are hash aggregates with partial (map-side) aggregation, so the
shuffle carries one partial row per group and task, never the raw rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrospark.functions.expr import ratio_or_zero
from agrospark.operators.ordered import attach_one_row
from agrospark.operators.stats import COLUMN, VALUE, unpivot_values
from agrospark.schema import INPUT_RANGES, VOLUME_RANGE


def column_profile(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (),
                   approx_distinct: bool = False, rsd: float = 0.01,
                   date_col: str | None = "date") -> DataFrame:
    """Per column (and group): rows, nulls, distinct values, min, max, mean, sample std.

    Exact distinct counts are computed in two aggregation steps over
    ``(group, column, value)``, which spreads a large group over many tasks.
    ``approx_distinct`` uses HyperLogLog++ with relative error ``rsd``.
    """
    by = list(by)
    long = unpivot_values(df, by, cols, keep_nulls=True)
    v = F.col(VALUE)
    stats = [F.count(F.lit(1)).alias("row_count"), F.count_if(v.isNull()).alias("null_count"),
             F.min(v).alias("min_value"), F.max(v).alias("max_value"),
             F.avg(v).alias("mean_value"), F.stddev_samp(v).alias("stddev_value")]
    if approx_distinct:
        prof = long.groupBy(*by, COLUMN).agg(*stats, F.approx_count_distinct(v, rsd).alias("approx_distinct"))
    else:
        distinct = (long.filter(v.isNotNull()).select(*by, COLUMN, VALUE).distinct()
                    .groupBy(*by, COLUMN).agg(F.count(F.lit(1)).alias("distinct_count")))
        prof = long.groupBy(*by, COLUMN).agg(*stats).join(distinct, on=[*by, COLUMN], how="left") \
            .withColumn("distinct_count", F.coalesce(F.col("distinct_count"), F.lit(0)).cast("long"))
    prof = prof.withColumn("row_count", F.col("row_count").cast("long")) \
        .withColumn("null_count", F.col("null_count").cast("long"))
    if date_col and not by:
        span = df.agg(F.min(date_col).alias("first_date"), F.max(date_col).alias("last_date"))
        prof = attach_one_row(prof, span)
    return prof


def category_shares(df: DataFrame, col: str = "categorie", classes: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """Rows and percentage of all rows for each listed class, empty classes included."""
    aggs = [F.count(F.lit(1)).alias("__total")] + [
        F.count_if(F.col(col) == F.lit(c)).alias(f"__c{c}") for c in classes]
    counts = df.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).cast("int").alias(col), F.col(f"__c{c}").alias("row_count"))
        for c in classes])).alias("__r")
    out = counts.select("__total", rows).select("__total", "__r.*")
    return out.select(col, F.col("row_count").cast("long").alias("row_count"),
                      (F.lit(100.0) * ratio_or_zero(F.col("row_count"), F.col("__total"))).alias("share_pct"))


def category_by_status(df: DataFrame, classes: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """OFF and ON counts per water-demand class and whether a class lacks either."""
    aggs = []
    for c in classes:
        aggs += [F.count_if((F.col("categorie") == c) & (F.col("pump_status") == 0)).alias(f"__off{c}"),
                 F.count_if((F.col("categorie") == c) & (F.col("pump_status") == 1)).alias(f"__on{c}")]
    counts = df.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).cast("int").alias("categorie"), F.col(f"__off{c}").alias("off_count"),
                 F.col(f"__on{c}").alias("on_count")) for c in classes])).alias("__r")
    out = counts.select(rows).select("__r.*")
    return out.withColumn("lacking", (F.col("off_count") == 0) | (F.col("on_count") == 0))


def volume_by_status(df: DataFrame) -> DataFrame:
    """Row count and mean volume for OFF and for ON rows."""
    counts = df.agg(*[
        F.struct(F.lit(s).cast("int").alias("pump_status"),
                 F.count_if(F.col("pump_status") == s).alias("row_count"),
                 F.avg(F.when(F.col("pump_status") == s, F.col("irrigation_volume"))).alias("mean_volume"))
        .alias(f"__s{s}") for s in (0, 1)])
    return counts.select(F.explode(F.array("__s0", "__s1")).alias("__r")).select("__r.*")


def decision_summary(df: DataFrame, by: Sequence[str] = ("site_id",), status: str = "pump_status",
                     volume: str = "irrigation_volume") -> DataFrame:
    """Totals, ON/OFF counts and shares, mean and max volume of ON decisions per group."""
    by = list(by)
    on = F.col(status) == 1
    g = df.groupBy(*by) if by else df.groupBy()
    out = g.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(on).alias("on_count"),
        F.count_if(F.col(status) == 0).alias("off_count"),
        F.avg(F.when(on, F.col(volume))).alias("__mean_on"),
        F.max(F.when(on, F.col(volume))).alias("__max_on"))
    return out.select(
        *by, "total", "on_count", "off_count",
        ratio_or_zero("on_count", "total").alias("on_share"),
        ratio_or_zero("off_count", "total").alias("off_share"),
        F.coalesce(F.col("__mean_on"), F.lit(0.0)).alias("mean_volume_on"),
        F.coalesce(F.col("__max_on"), F.lit(0.0)).alias("max_volume_on"))


def validate_dataset(df: DataFrame, ranges: Mapping[str, tuple] = INPUT_RANGES) -> DataFrame:
    """One row per check of the training table, plus an ``overall`` row.

    Errors: nulls or out-of-range values in an input, a missing class, volume
    outside [0, 15], OFF rows with volume. Warnings: ON rows with volume 0 and
    tmin above tmax. All counts come from a single aggregation pass.
    """
    status, vol = F.col("pump_status"), F.col("irrigation_volume")
    checks: list[tuple[str, str, str, object]] = []
    for c, (lo, hi) in ranges.items():
        checks.append(("nulls", c, "error", F.count_if(F.col(c).isNull())))
        checks.append(("range", c, "error", F.count_if((F.col(c) < lo) | (F.col(c) > hi))))
    missing_classes = (F.when(F.count_if(status == 0) == 0, 1).otherwise(0)
                       + F.when(F.count_if(status == 1) == 0, 1).otherwise(0))
    checks.append(("class_present", "pump_status", "error", missing_classes))
    checks.append(("volume_range", "irrigation_volume", "error",
                   F.count_if((vol < VOLUME_RANGE[0]) | (vol > VOLUME_RANGE[1]))))
    checks.append(("off_with_volume", "irrigation_volume", "error", F.count_if((status == 0) & (vol > 0))))
    checks.append(("on_without_volume", "irrigation_volume", "warning", F.count_if((status == 1) & (vol == 0))))
    checks.append(("tmin_above_tmax", "tmin", "warning", F.count_if(F.col("tmin") > F.col("tmax"))))
    counted = df.agg(*[agg.cast("long").alias(f"__k{i}") for i, (_, _, _, agg) in enumerate(checks)])
    rows = F.explode(F.array(*[
        F.struct(F.lit(name).alias("check"), F.lit(column).alias("column"),
                 F.lit(sev).alias("severity"), F.col(f"__k{i}").alias("failing"))
        for i, (name, column, sev, _) in enumerate(checks)])).alias("__r")
    per_check = counted.select(rows).select("__r.*").withColumn("passed", F.col("failing") == 0)
    errors = per_check.filter(F.col("severity") == "error").agg(
        F.count_if(~F.col("passed")).alias("failing"))
    overall = errors.select(F.lit("overall").alias("check"), F.lit(None).cast("string").alias("column"),
                            F.lit("error").alias("severity"), F.col("failing").cast("long"),
                            (F.col("failing") == 0).alias("passed"))
    return per_check.unionByName(overall)


def assert_valid(report: DataFrame) -> None:
    """Raise when the overall check of a validation report failed."""
    row = report.filter(F.col("check") == "overall").select("passed", "failing").first()
    if row is None or not row["passed"]:
        failed = report.filter((F.col("severity") == "error") & ~F.col("passed")) \
            .select("check", "column", "failing").collect()
        raise ValueError(f"training table failed validation: {[tuple(r) for r in failed]}")


def rule_counts(df: DataFrame, rules: Mapping[str, object], extra: Mapping[str, object] | None = None) -> DataFrame:
    """Count rows per named boolean rule, with a ``total`` row summing the rules."""
    items = list(rules.items())
    aggs = [F.count_if(cond).alias(f"__r{i}") for i, (_, cond) in enumerate(items)]
    extra_items = list((extra or {}).items())
    aggs += [F.count_if(cond).alias(f"__e{i}") for i, (_, cond) in enumerate(extra_items)]
    counted = df.agg(*aggs)
    total = None
    for i in range(len(items)):
        total = F.col(f"__r{i}") if total is None else total + F.col(f"__r{i}")
    structs = [F.struct(F.lit(name).alias("rule"), F.col(f"__r{i}").alias("corrections"))
               for i, (name, _) in enumerate(items)]
    structs.append(F.struct(F.lit("total").alias("rule"), total.alias("corrections")))
    structs += [F.struct(F.lit(name).alias("rule"), F.col(f"__e{i}").alias("corrections"))
                for i, (name, _) in enumerate(extra_items)]
    return counted.select(F.explode(F.array(*structs)).alias("__r")).select(
        "__r.rule", F.col("__r.corrections").cast("long").alias("corrections"))
