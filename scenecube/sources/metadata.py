"""Product and tile metadata documents parsed with Spark's built-in XML reader.

Element names keep their namespace prefix (``n1:General_Info``), attributes
are ``_<name>`` and element text next to attributes is ``_VALUE``. Text is kept
as written: surrounding spaces are not trimmed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scenecube.functions import names as N

_WAVELENGTH = "struct<_unit: string, _VALUE: string>"

PRODUCT_SCHEMA = (
    "`n1:General_Info` struct<"
    "Product_Info: struct<PRODUCT_START_TIME: string, PROCESSING_BASELINE: string, Datatake: struct<SENSING_ORBIT_DIRECTION: string>>, "
    "Product_Image_Characteristics: struct<Spectral_Information_List: struct<"
    "Spectral_Information: array<struct<_physicalBand: string, "
    f"Wavelength: struct<MIN: {_WAVELENGTH}, MAX: {_WAVELENGTH}>>>>>>, "
    "`n1:Quality_Indicators_Info` struct<Cloud_Coverage_Assessment: string>"
)

TILE_SCHEMA = (
    "`n1:Geometric_Info` struct<Tile_Geocoding: struct<"
    "Geoposition: array<struct<_resolution: string, ULX: long, ULY: long>>>>"
)

XML_OPTIONS = {"ignoreSurroundingSpaces": "false", "mode": "PERMISSIVE"}


def latest_documents(xml: DataFrame, kind: str) -> DataFrame:
    """One document of ``kind`` per product: the latest ``modified``, then the greatest path."""
    w = Window.partitionBy("product").orderBy(F.col("modified").desc(), F.col("path").desc())
    return (xml.filter(F.col("kind") == kind)
            .withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r"))


def product_documents(xml: DataFrame) -> DataFrame:
    """Parsed product documents: start time, orbit direction, baseline, cloud cover and the spectral list.

    Empty elements are null, and times are read as UTC in any session.
    """
    docs = latest_documents(xml, "product").select(
        "product", "path", F.from_xml("xml", PRODUCT_SCHEMA, XML_OPTIONS).alias("_d"))
    gi = F.col("_d").getField("n1:General_Info")
    info = gi.getField("Product_Info")
    written = lambda element: F.nullif(element, F.lit(""))
    start = F.concat(F.regexp_replace(info.getField("PRODUCT_START_TIME"), "Z$", ""), F.lit("Z"))
    cloud = F.col("_d").getField("n1:Quality_Indicators_Info").getField("Cloud_Coverage_Assessment")
    return docs.select(
        "product", "path", F.try_to_timestamp(start).alias("start_time"),
        written(info.getField("Datatake").getField("SENSING_ORBIT_DIRECTION")).alias("orbit_direction"),
        written(info.getField("PROCESSING_BASELINE")).alias("baseline"), cloud.try_cast("double").alias("cloud_percent"),
        gi.getField("Product_Image_Characteristics").getField("Spectral_Information_List")
        .getField("Spectral_Information").alias("spectral"))


def product_metadata_scan(xml: DataFrame) -> DataFrame:
    """Orbit direction, number of spectral bands and baseline of every product."""
    d = product_documents(xml)
    n = F.when(F.col("spectral").isNull(), F.lit(0)).otherwise(F.size("spectral"))
    return d.select("product", "orbit_direction", n.cast("int").alias("n_spectral"), "baseline")


def tile_documents(xml: DataFrame) -> DataFrame:
    """Tile documents with the tile id and the first Geoposition corner."""
    docs = xml.filter(F.col("kind") == "tile").select(
        "product", "path", F.from_xml("xml", TILE_SCHEMA, XML_OPTIONS).alias("_d"))
    first = F.get(F.col("_d").getField("n1:Geometric_Info").getField("Tile_Geocoding").getField("Geoposition"), 0)
    return docs.select("product", "path", N.product_tile("product").alias("tile"),
                       N.product_sensing_time("product").alias("sensing_time"),
                       first.getField("ULX").alias("ulx"), first.getField("ULY").alias("uly"))


def tile_extent(xml: DataFrame, side: int = 109800) -> DataFrame:
    """Upper-left corner and extent per tile: ``x2 = x1 + side``, ``y2 = y1 - side``."""
    t = tile_documents(xml).filter("tile IS NOT NULL AND ulx IS NOT NULL AND uly IS NOT NULL")
    g = t.groupBy("tile").agg(F.min(F.struct("ulx", "uly")).alias("_c"))
    return g.select("tile", F.col("_c.ulx").cast("bigint").alias("x1"), F.col("_c.uly").cast("bigint").alias("y1"),
                    (F.col("_c.ulx") + side).cast("bigint").alias("x2"),
                    (F.col("_c.uly") - side).cast("bigint").alias("y2"))
