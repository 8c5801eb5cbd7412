"""Catalog search over saved catalog responses, and the product manifests it leads to."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scenecube.functions import names as N

COLLECTION = "SENTINEL-2"
LEVEL_1C = "S2MSI1C"


def stac_items_scan(items: DataFrame) -> DataFrame:
    """One row per saved item, with parsed time, href, bucket and product prefix."""
    href = F.col("assets.PRODUCT.alternate.s3.href")
    return items.select(
        "item_id", "collection", F.col("properties.tileId").alias("tile"),
        F.col("properties.processingLevel").alias("level"),
        F.expr("try_cast(properties.datetime AS TIMESTAMP)").alias("datetime"),
        href.alias("href"), N.href_bucket(href).alias("bucket"), N.href_prefix(href).alias("prefix"),
        "window_start")


def _ts(value):
    if isinstance(value, (dt.datetime, dt.date)):
        return F.lit(value).cast("timestamp")
    return F.lit(str(value)).cast("timestamp")


def check_range(start, end) -> None:
    """Raises for an empty or reversed time range."""
    s = _parse(start)
    e = _parse(end)
    if s >= e:
        raise ValueError(f"start {start} must be before end {end}")


def _parse(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day, tzinfo=dt.timezone.utc)
    text = str(value).replace("Z", "+00:00")
    d = dt.datetime.fromisoformat(text)
    return d if d.tzinfo else d.replace(tzinfo=dt.timezone.utc)


def level1c(items: DataFrame, tiles=None) -> DataFrame:
    """Scanned Level-1C items of the collection, optionally for some tiles."""
    s = stac_items_scan(items).filter((F.col("collection") == COLLECTION) & (F.col("level") == LEVEL_1C))
    if tiles is not None:
        s = s.filter(F.col("tile").isin(list(tiles)))
    return s


def stac_search(items: DataFrame, tile: str, start, end) -> DataFrame:
    """Level-1C items of one tile with datetime in ``[start, end)``, one row per item."""
    check_range(start, end)
    s = level1c(items, [tile]).filter((F.col("datetime") >= _ts(start)) & (F.col("datetime") < _ts(end)))
    return s.groupBy("item_id").agg(F.min("datetime").alias("datetime"), F.min("href").alias("href"))


def search_tiles(items: DataFrame, tiles, start, end) -> DataFrame:
    """Items of several tiles in ``[start, end)``, one row per item_id, keeping tile and href."""
    check_range(start, end)
    s = level1c(items, tiles).filter((F.col("datetime") >= _ts(start)) & (F.col("datetime") < _ts(end)))
    return s.groupBy("item_id").agg(F.min("tile").alias("tile"), F.min("datetime").alias("datetime"),
                                    F.min("href").alias("href"), F.min("bucket").alias("bucket"),
                                    F.min("prefix").alias("prefix"))


def daily_windows(items: DataFrame, tiles=None, year_start: int | None = None, year_end: int | None = None) -> DataFrame:
    """One window per tile and UTC day of ``[year_start, year_end)``, with its number of Level-1C items.

    By default every catalogued tile and all years from the earliest to the latest item.
    Days without items count 0. Items without a tile or a readable time count nowhere. Days
    are UTC whatever the session's time zone.
    """
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds("datetime") / 86_400).cast("int"))
    found = level1c(items, tiles).filter("tile IS NOT NULL").select("tile", "item_id", day.alias("day"))
    if year_start is None or year_end is None:
        span = found.agg(F.year(F.min("day")).alias("first"), (F.year(F.max("day")) + 1).alias("end")).first()
        year_start = span.first if year_start is None else year_start
        year_end = span.end if year_end is None else year_end
    if year_start is not None and year_end is not None and year_start >= year_end:
        raise ValueError("year_start must be before year_end")
    new_year = lambda year: F.make_date(F.lit(year).cast("int"), F.lit(1), F.lit(1))
    if tiles is None:
        known = found.select("tile").distinct()
    else:
        known = items.sparkSession.createDataFrame([(t,) for t in sorted(set(tiles))], "tile string")
    calendar = known.select("tile", F.explode(F.sequence(new_year(year_start), F.date_sub(new_year(year_end), 1))).alias("day"))
    counts = found.groupBy("tile", "day").agg(F.countDistinct("item_id").alias("n_items"))
    midnight = lambda d: F.timestamp_seconds(F.unix_date(d).cast("bigint") * 86_400)
    return calendar.join(counts, ["tile", "day"], "left").select(
        "tile", midnight("day").alias("window_start"), midnight(F.date_add("day", 1)).alias("window_end"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"))


def _utc_midnight(time: str) -> Column:
    """The start of the UTC day, whatever the session's time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(time) / 86_400) * 86_400)


def windowed_search(items: DataFrame, tiles, year_start: int, year_end: int) -> DataFrame:
    """Which Level-1C items each tile-day window returns.

    Windows are half-open UTC days, so the window of an item is the day of its
    datetime: the interval join becomes an equi-key computed per item, with no
    join against the window table.
    """
    start = dt.datetime(year_start, 1, 1, tzinfo=dt.timezone.utc)
    end = dt.datetime(year_end, 1, 1, tzinfo=dt.timezone.utc)
    s = search_tiles(items, tiles, start, end)
    return s.select("tile", _utc_midnight("datetime").alias("window_start"), "item_id", "datetime", "href",
                    "bucket", "prefix")


def search_limit(items: DataFrame, tiles, year_start: int, year_end: int, k: int = 1000) -> DataFrame:
    """At most ``k`` items per tile-day window, by datetime, then href (nulls last), then id."""
    s = windowed_search(items, tiles, year_start, year_end)
    w = Window.partitionBy("tile", "window_start").orderBy(
        F.col("datetime").asc(), F.col("href").asc_nulls_last(), F.col("item_id").asc())
    r = s.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return r.select("tile", "window_start", "item_id", "rank")


def product_objects(found: DataFrame, objects: DataFrame) -> DataFrame:
    """Prefix join of items (``bucket``, ``prefix``) to their source objects.

    An object belongs to an item when its root is ``s3://<bucket>`` and its key
    starts with ``<prefix>/``. Prefixes have few distinct depths, so each key is
    cut at those depths and matched with an equi-join instead of a theta join.
    A repeated listing counts once, keeping the largest size.
    """
    f = found.filter("bucket IS NOT NULL AND prefix IS NOT NULL AND prefix <> ''") \
        .withColumn("_depth", F.size(F.split("prefix", "/")))
    depths = sorted({r._depth for r in f.select("_depth").distinct().collect()})
    files = objects.groupBy("root", "key").agg(F.max("size").alias("size"))
    extra = [c for c in ("tile", "datetime") if c in f.columns]
    if not depths:
        return f.limit(0).select("item_id", "bucket", F.lit(None).cast("string").alias("root"),
                                 F.lit(None).cast("string").alias("key"),
                                 F.lit(None).cast("bigint").alias("size"), *extra)
    cut = files.withColumn("_depth", F.explode(F.array(*[F.lit(d) for d in depths])))
    cut = cut.withColumn("_cut", F.expr("substring_index(key, '/', _depth)"))
    cut = cut.filter(F.length("key") > F.length("_cut"))
    f = f.withColumn("root", F.concat(F.lit("s3://"), F.col("bucket"))).withColumnRenamed("prefix", "_cut")
    return f.join(cut, ["root", "_cut", "_depth"]).select("item_id", "bucket", "root", "key", "size", *extra)


def product_manifest(items: DataFrame, objects: DataFrame, tile: str, start, end, dest: str) -> DataFrame:
    """Objects of the items of a Level-1C search, with destination paths under ``dest``."""
    found = search_tiles(items, [tile], start, end)
    j = product_objects(found, objects)
    return j.select("item_id", "bucket", "key", "size",
                    F.concat(F.lit(dest.rstrip("/") + "/"), F.col("key")).alias("dest_path"))
