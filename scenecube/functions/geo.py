"""Georeference expressions: affine transforms and map-to-pixel conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Numbers of a transform text such as
# "| 60.00, 0.00, 300000.00|\n| 0.00,-60.00, 6800040.00|\n| 0.00, 0.00, 1.00|".
_NUMBER = r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?"


def parse_transform(text) -> Column:
    """Transform text to ``struct(ulx, xres, uly, yres)``.

    The first row ``a, b, c`` and second row ``d, e, f`` give ulx = c, xres = a,
    uly = f, yres = e. Rotation terms are ignored, as by the pixel conversion.
    """
    t = F.col(text) if isinstance(text, str) else text
    nums = F.regexp_extract_all(t, F.lit(f"({_NUMBER})"), 1)
    def num(i):
        return F.get(nums, i).cast("double")
    return F.struct(num(2).alias("ulx"), num(0).alias("xres"), num(5).alias("uly"), num(4).alias("yres"))


def to_pixel(coord, origin, res) -> Column:
    """``int((coord - origin) / res)``: truncation toward zero, not floor."""
    return ((coord - origin) / res).cast("int")
