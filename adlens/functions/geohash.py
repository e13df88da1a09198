"""Geohash cells as a pure Column expression.

The standard geohash halves longitude over [-180, 180] and latitude over
[-90, 90] alternately, longitude first, and writes five bits per character.
Taking ``bits`` halvings per axis at once, the halvings are the binary digits
of ``floor((long + 180) / 360 * 2^bits)`` and of the same expression for
latitude.  Each character is then five of those digits, read with shifts
and masks, looked up in the base-32 alphabet.  The expression is plain
arithmetic, so it compiles into whole-stage generated code; the two axis
numbers are common subexpressions that Spark evaluates once per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The geohash base-32 alphabet (digits and lower-case letters without a, i, l, o).
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def _axis(value: Column, low: float, span: float, bits: int) -> Column:
    """The ``bits`` halvings of one axis as the digits of a non-negative number."""
    top = (1 << bits) - 1
    cell = F.floor((value - F.lit(low)) / F.lit(span) * F.lit(float(1 << bits))).cast("long")
    # A value just below a halving point may be rounded up to it; the cell's lower edge is exact.
    edge = cell * F.lit(span) / F.lit(float(1 << bits)) + F.lit(low)
    cell = cell - (value < edge).cast("long")
    return F.least(F.greatest(cell, F.lit(0).cast("long")), F.lit(top).cast("long"))


def geohash(lat: Column | str, long: Column | str, precision: int = 8) -> Column:
    """Geohash of a point, ``precision`` characters long (at most 12).

    ``lat`` and ``long`` are doubles.  A value on a halving point goes to the
    upper half, as in the textbook bisection encoder.
    """
    if not 1 <= precision <= 12:
        raise ValueError("precision must be between 1 and 12")
    lat = F.col(lat) if isinstance(lat, str) else lat
    long = F.col(long) if isinstance(long, str) else long
    total = precision * 5
    lon_bits = (total + 1) // 2
    lat_bits = total // 2
    x = _axis(long, -180.0, 360.0, lon_bits)
    y = _axis(lat, -90.0, 180.0, lat_bits)
    chars = []
    for k in range(precision):
        value = None
        for j in range(5):
            n = 5 * k + j  # position of the bit from the left, 0-based
            axis, index = (x, lon_bits - 1 - n // 2) if n % 2 == 0 else (y, lat_bits - 1 - n // 2)
            bit = F.shiftleft(F.shiftright(axis, index).bitwiseAND(F.lit(1)), 4 - j)
            value = bit if value is None else value.bitwiseOR(bit)
        chars.append(F.substr(F.lit(GEOHASH_ALPHABET), (value + 1).cast("int"), F.lit(1)))
    return F.concat(*chars)
