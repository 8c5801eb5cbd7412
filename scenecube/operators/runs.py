"""Load-benchmark run logs: flattening, statistics, running statistics and reports.

A log is rewritten after each repeat, so one run may leave several snapshots;
the latest (then the one with the most durations) is the run's result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_N_DURATIONS = ("aggregate(map_values(results), 0, (acc, m) -> acc + "
                "aggregate(map_values(m), 0, (a2, s) -> a2 + coalesce(size(s.durations), 0)))")
_MAX_REPEATS = ("aggregate(map_values(results), 0, (acc, m) -> greatest(acc, "
                "aggregate(map_values(m), 0, (a2, s) -> greatest(a2, coalesce(size(s.durations), 0)))))")


def latest_snapshots(logs: DataFrame) -> DataFrame:
    """The final snapshot of each run: latest ``written_at``, ties by most durations."""
    w = Window.partitionBy("run_id").orderBy(F.col("written_at").desc(), F.col("_n").desc())
    return (logs.withColumn("_n", F.expr(_N_DURATIONS))
            .withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r", "_n"))


def run_log_scan(logs: DataFrame) -> DataFrame:
    """One row per run, storage, format and logged repeat (1-based) of the final snapshot."""
    s = latest_snapshots(logs)
    a = s.select("run_id", "tile", "year", F.explode("results").alias("storage", "_f"))
    b = a.select("run_id", "tile", "year", "storage", F.explode("_f").alias("format", "_v"))
    c = b.select("run_id", "tile", "year", "storage", "format", F.posexplode("_v.durations").alias("_pos", "duration"))
    return c.select("run_id", "storage", "format", (F.col("_pos") + 1).cast("int").alias("repeat"),
                    "tile", "year", "duration")


def warmup_filter(measurements: DataFrame) -> DataFrame:
    """Drops warm-up measurements (repeat 0)."""
    return measurements.filter(F.col("repeat") > 0)


def run_stats(measurements: DataFrame) -> DataFrame:
    """Total, mean, population std, ``std / n`` and the standard error of the mean.

    ``stderr`` is kept as the logs define it (``std / n``); ``sem`` is
    ``stddev_samp / sqrt(n)`` and null for a single measurement.
    """
    m = warmup_filter(measurements)
    g = m.groupBy("run_id", "storage", "format").agg(
        F.count("*").alias("n"), F.sum("duration").alias("total"),
        F.stddev_pop("duration").alias("std"), F.stddev_samp("duration").alias("_samp"))
    return g.select("run_id", "storage", "format", "n", "total", (F.col("total") / F.col("n")).alias("mean"),
                    "std", (F.col("std") / F.col("n")).alias("stderr"),
                    F.when(F.col("n") > 1, F.col("_samp") / F.sqrt("n")).alias("sem"))


def running_stats(measurements: DataFrame) -> DataFrame:
    """The run statistics over repeats 1 to each repeat."""
    m = warmup_filter(measurements)
    w = (Window.partitionBy("run_id", "storage", "format").orderBy("repeat")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = (m.withColumn("n", F.count("*").over(w)).withColumn("total", F.sum("duration").over(w))
           .withColumn("std", F.stddev_pop("duration").over(w)))
    return out.select("run_id", "storage", "format", "repeat", "n", "total",
                      (F.col("total") / F.col("n")).alias("mean"), "std", (F.col("std") / F.col("n")).alias("stderr"))


def run_log_latest(logs: DataFrame) -> DataFrame:
    """Snapshot count per run and the size of its final snapshot."""
    counts = logs.groupBy("run_id").agg(F.count("*").alias("n_snapshots"))
    s = latest_snapshots(logs).select(
        "run_id", "written_at", F.expr(_N_DURATIONS).cast("bigint").alias("n_measurements"),
        F.expr(_MAX_REPEATS).cast("int").alias("max_repeats"))
    return counts.join(s, "run_id").select("run_id", "n_snapshots", "written_at", "n_measurements", "max_repeats")


def run_report(logs: DataFrame) -> DataFrame:
    """Durations, statistics and shapes nested back into the log form, one row per run."""
    s = latest_snapshots(logs)
    a = s.select("run_id", "tile", "year", F.explode("results").alias("storage", "_f"))
    b = a.select("run_id", "tile", "year", "storage", F.explode("_f").alias("format", "_v"))
    stats = run_stats(run_log_scan(logs))
    j = b.join(stats, ["run_id", "storage", "format"], "left")
    entry = F.struct(F.col("_v.durations").alias("durations"), F.col("_v.band_group_shapes").alias("band_group_shapes"),
                     F.col("total").alias("total_duration"), F.col("mean").alias("mean_durations"),
                     F.col("std").alias("std_durations"), F.col("stderr").alias("stderr_durations"))
    per_storage = (j.groupBy("run_id", "tile", "year", "storage")
                   .agg(F.map_from_entries(F.collect_list(F.struct("format", entry))).alias("_fm")))
    per_run = (per_storage.groupBy("run_id", "tile", "year")
               .agg(F.map_from_entries(F.collect_list(F.struct("storage", "_fm"))).alias("results")))
    return per_run.select("run_id", "tile", "year", "results")


def write_run_documents(report: DataFrame, path: str) -> None:
    """One JSON document per run, in a folder per run id."""
    report.repartition("run_id").write.mode("errorifexists").partitionBy("run_id").json(path)


def throughput_estimate(measurements: DataFrame, period: float = 259200.0, staging: dict | None = None,
                        stagings: int = 15, years: int = 5) -> DataFrame:
    """Patch series per period for each storage and format.

    ``throughput = (period - stagings * staging[storage]) / (years * mean)``
    with the mean pooled over all runs' measurements after the warm-up.
    """
    m = warmup_filter(measurements)
    g = m.groupBy("storage", "format").agg(F.avg("duration").alias("mean"))
    if staging:
        st = F.create_map(*[x for k, v in sorted(staging.items()) for x in (F.lit(k), F.lit(float(v)))])
        stage = F.coalesce(st[F.col("storage")], F.lit(0.0))
    else:
        stage = F.lit(0.0)
    return g.select("storage", "format", "mean",
                    ((F.lit(float(period)) - F.lit(stagings) * stage) / (F.lit(years) * F.col("mean"))).alias("throughput"))
