"""A sort key that keeps neighbours on the map together."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BITS = 31
#: Step widths and masks that put a free bit before each bit of a number of 32 bits.
SPREAD = [(16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)]


def _spread(degrees: str, most: float) -> Column:
    share = (F.least(F.greatest(F.col(degrees), F.lit(-most)), F.lit(most)) + most) / (2 * most)
    bits = F.floor(share * (2**BITS - 1)).cast("long")
    for width, mask in SPREAD:
        bits = bits.bitwiseOR(F.shiftleft(bits, width)).bitwiseAND(F.lit(mask))
    return bits


def map_key(lat: str = "location_lat", long: str = "location_long") -> Column:
    """The bits of latitude and longitude in turn (Z-order). Null counts as the least degree, NaN as the greatest."""
    return F.shiftleft(_spread(lat, 90.0), 1).bitwiseOR(_spread(long, 180.0))
