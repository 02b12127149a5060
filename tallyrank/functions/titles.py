"""Page keys and ids derived from a title or link target."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Multiplier and modulus of the 32-bit string hash.
_MULTIPLIER = 31
_MODULUS = 2**32


def page_key(title: Column | str) -> Column:
    """Normalize a title by lowercasing and removing spaces: ``Gamma Ray`` becomes ``gammaray``."""
    return F.replace(F.lower(title), F.lit(" "))


def page_id(key: Column | str) -> Column:
    """Hash a page key to a signed 32-bit id, as Java's ``String.hashCode`` over UTF-16 code units.

    Hash collisions are possible, so use this only for compatibility with systems that use such ids.
    """
    code_points = F.transform(F.split(key, ""), F.ascii)
    unsigned = F.aggregate(code_points, F.lit(0).cast("long"), _update_hash)
    return F.pmod(unsigned + _MODULUS // 2, _MODULUS) - _MODULUS // 2


def _update_hash(state: Column, code_point: Column) -> Column:
    """Update the hash with one code point, using its surrogate pair if it is above U+FFFF."""
    offset = code_point - 0x10000
    high = 0xD800 + F.shiftright(offset, 10)
    low = 0xDC00 + offset % 0x400
    bmp_hash = state * _MULTIPLIER + code_point
    surrogate_hash = (state * _MULTIPLIER + high) * _MULTIPLIER + low
    return F.when(offset < 0, bmp_hash).otherwise(surrogate_hash) % _MODULUS
