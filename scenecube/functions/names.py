"""Column expressions over product names, band names and storage paths.

Product names read
``S2<platform>_MSIL1C_<yyyyMMddTHHmmss sensing>_<baseline>_R<orbit>_T<tile>_<generation>``,
optionally followed by ``.SAFE``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pattern of the sensing-time token of a product name.
SENSING_FORMAT = "yyyyMMdd'T'HHmmssX"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def product_stem(product) -> Column:
    """The product name without a trailing ``.SAFE``."""
    return F.regexp_replace(_col(product), r"\.SAFE$", "")


def name_token(product, n: int) -> Column:
    """The n-th (1-based) ``_`` token of the name, or null when absent."""
    return F.nullif(F.split_part(product_stem(product), F.lit("_"), F.lit(n)), F.lit(""))


def product_tile(product) -> Column:
    """Tile id: the sixth ``_`` token without its first letter (``T35VLH`` -> ``35VLH``)."""
    tok = name_token(product, 6)
    return F.nullif(F.substring(tok, 2, 1 << 20), F.lit(""))


def product_platform(product) -> Column:
    """Platform letter: the third character of the name (``S2B_...`` -> ``B``)."""
    return F.nullif(F.substring(_col(product), 3, 1), F.lit(""))


def product_sensing_time(product) -> Column:
    """Sensing time from the third token, read as UTC in any session; null when unreadable."""
    return F.try_to_timestamp(F.concat(name_token(product, 3), F.lit("Z")), F.lit(SENSING_FORMAT))


def in_utc(time) -> Column:
    """``time`` shifted so that the session's date functions give its UTC year, month and day."""
    return F.to_utc_timestamp(_col(time), F.current_timezone())


def pad_band(band) -> Column:
    """Pads two-character band names: ``B1`` -> ``B01``; ``B8A`` and ``B10`` stay."""
    b = _col(band)
    return F.when(F.length(b) == 2, F.concat(F.substring(b, 1, 1), F.lit("0"), F.substring(b, 2, 1))).otherwise(b)


def tile_zone(tile) -> Column:
    return F.substring(_col(tile), 1, 2)


def tile_lat_band(tile) -> Column:
    return F.substring(_col(tile), 3, 1)


def tile_square(tile) -> Column:
    return F.substring(_col(tile), 4, 1 << 20)


def strip_slashes(text) -> Column:
    """Removes leading and trailing ``/``."""
    return F.regexp_replace(_col(text), r"^/+|/+$", "")


def href_bucket(href) -> Column:
    """Bucket of an href ``/<bucket>/<prefix>``: text before the first ``/``."""
    s = strip_slashes(href)
    return F.when(s.isNotNull(), F.split(s, "/", 2).getItem(0))


def href_prefix(href) -> Column:
    """Product prefix of an href: the text after the first ``/``."""
    s = strip_slashes(href)
    return F.when(s.isNotNull(), F.get(F.split(s, "/", 2), 1))


# A product folder inside a storage key.
PRODUCT_FOLDER_RE = r"^(Sentinel-2/MSI/L1C/([0-9]{4})/([0-9]{2})/([0-9]{2})/([^/]+\.SAFE))/"


def product_folder(key) -> Column:
    """The product folder part of a key (without the final ``/``), or null."""
    k = _col(key)
    return F.nullif(F.regexp_extract(k, PRODUCT_FOLDER_RE, 1), F.lit(""))


def folder_part(key, group: int) -> Column:
    return F.nullif(F.regexp_extract(_col(key), PRODUCT_FOLDER_RE, group), F.lit(""))
