"""Join and grouping helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenecube import session

# Largest row count of a metadata side that is broadcast to every task. Above it
# the join falls back to a shuffle join, which is slower but has no size limit.
# Band layout tables (one row per band of the sensor, 13 here) and tables with
# one row per requested root are broadcast directly: their size is fixed by the
# sensor or by the call, not by the data.
BROADCAST_MAX_ROWS = 2_000_000


def bounded_broadcast(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(small)`` when it has at most ``max_rows`` rows, else ``small``.

    The check runs the (metadata-only) plan of ``small`` once; its result is
    checkpoint-free because such plans are cheap to recompute.
    """
    n = small.limit(max_rows + 1).count()
    return F.broadcast(small) if n <= max_rows else small


def stored_once(small: DataFrame, name: str) -> DataFrame:
    """The rows of ``small``, written to a new work folder and read from there.

    For metadata that several plans or joins use, which would each compute it again.
    """
    path = f"{session.work_dir(small.sparkSession, name)}/rows"
    small.write.parquet(path)
    return small.sparkSession.read.schema(small.schema).parquet(path)


def band_groups(layout: DataFrame) -> list[dict]:
    """The band groups of a layout table with their chunk sides and sizes.

    A layout has one row per band, so this is a bounded, small list (three groups
    for this sensor); it is collected to drive generators instead of joins.
    """
    rows = (layout.groupBy("band_group")
            .agg(F.first("resolution").alias("resolution"), F.first("time_chunk").alias("time_chunk"),
                 F.first("y_chunk").alias("y_chunk"), F.first("x_chunk").alias("x_chunk"),
                 F.count("*").alias("n_bands"),
                 F.sort_array(F.collect_list(F.struct("band_idx", "band"))).alias("bands"))
            .orderBy("band_group").collect())
    return [dict(band_group=r.band_group, resolution=int(r.resolution), time_chunk=int(r.time_chunk),
                 y_chunk=int(r.y_chunk), x_chunk=int(r.x_chunk), n_bands=int(r.n_bands),
                 bands=[b.band for b in r.bands]) for r in rows]


def groups_literal(groups: list[dict]):
    """An array literal of group structs, for ``explode`` instead of a cross join."""
    return F.array(*[
        F.struct(F.lit(g["band_group"]).alias("band_group"), F.lit(g["resolution"]).alias("resolution"),
                 F.lit(g["time_chunk"]).alias("time_chunk"), F.lit(g["y_chunk"]).alias("y_chunk"),
                 F.lit(g["x_chunk"]).alias("x_chunk"), F.lit(g["n_bands"]).alias("n_bands"))
        for g in groups])
