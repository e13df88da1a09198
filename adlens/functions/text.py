"""Column expressions for the text conventions of the ad log.

The log stores every value as text, int or double and never writes NULL:
a missing value is ``''``, ``0`` or ``0.0``.  The helpers here keep those
conventions inside Catalyst expressions so that every job stays in
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as white space when deciding whether an id, a name or
# a slot label is blank: the Java definition of white space, i.e. tab, line
# feed, vertical tab, form feed, carriage return, the four information
# separators U+001C..U+001F, and the Unicode space, line and paragraph
# separators except the no-break spaces U+00A0, U+2007 and U+202F.
WHITESPACE_CLASS = (
    r"\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}"
    r"\x{2028}\x{2029}\x{205F}\x{3000}"
)

# The same characters as one string, for trimming.
_WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B) if c != 0x2007)
    + "\u2028\u2029\u205f\u3000"
)

# One character that is not white space in the sense above.
_NON_WHITESPACE = "[^" + WHITESPACE_CLASS + "]"

# Java's integer grammar: optional sign and ASCII digits, nothing else.
_JAVA_INT = r"^[+-]?[0-9]+\z"

# Java's floating-point grammar (decimal form): optional sign, digits with an
# optional point or a leading point, optional exponent and an optional type
# suffix; or the exact words NaN and Infinity.
_JAVA_DOUBLE = (
    r"^[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?))\z"
)

# Characters that Java's String.trim removes from both ends (U+0000 to U+0020).
_JAVA_TRIM = r"^[\x00-\x20]+|[\x00-\x20]+$"
_JAVA_TRIM_CHARS = "".join(chr(c) for c in range(0x21))


def nonblank(c: Column | str) -> Column:
    """True when ``c`` holds at least one non-white-space character.

    NULL, ``''`` and text made only of white space are blank.  The result is
    never NULL.  Trimming the white-space set from both ends leaves text
    exactly when a non-white-space character exists, without a regex.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.btrim(c, F.lit(_WHITESPACE_CHARS)) != F.lit(""), F.lit(False))


def readable_int(c: Column) -> Column:
    """The 32-bit int that Java's ``Integer.parseInt`` reads from ``c``; NULL where it rejects the text."""
    return F.when(c.rlike(_JAVA_INT), c.try_cast("int"))


def lenient_int(c: Column | str) -> Column:
    """Parse text as a 32-bit int the way the log ingest does.

    Text that Java's ``Integer.parseInt`` rejects -- surrounding spaces, a
    decimal point, overflow, words or ``''`` -- becomes 0.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(readable_int(c), F.lit(0)).cast("int")


# Spark's text-to-double cast is Java's parser plus these case-insensitive
# words, which Java rejects unless spelled exactly as in _JAVA_SPECIAL.
_CAST_SPECIAL = ["inf", "+inf", "-inf", "infinity", "+infinity", "-infinity", "nan", "+nan", "-nan"]
_JAVA_SPECIAL = ["NaN", "+NaN", "-NaN", "Infinity", "+Infinity", "-Infinity"]


def readable_double(c: Column) -> Column:
    """The double that Java's parser reads from ``c``; NULL where it rejects the text."""
    t = F.btrim(c, F.lit(_JAVA_TRIM_CHARS))
    loose = F.lower(t).isin(*_CAST_SPECIAL) & ~t.isin(*_JAVA_SPECIAL)
    return F.when(~loose, c.try_cast("double"))


def lenient_double(c: Column | str) -> Column:
    """Parse text as a double the way the log ingest does.

    Java's grammar applies: surrounding control characters and spaces are
    ignored, ``1.5d`` and ``1e3`` are accepted, and only the spellings
    ``NaN`` and ``Infinity`` name special values.  Anything else becomes 0.0.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(readable_double(c), F.lit(0.0)).cast("double")


def utf16_length(c: Column | str) -> Column:
    """Length of ``c`` in UTF-16 code units, so an emoji counts 2."""
    c = F.col(c) if isinstance(c, str) else c
    return (F.octet_length(F.encode(c, "UTF-16BE")) / 2).cast("int")


# The same rules as SQL text for DuckDB, used by the reference queries.
def nonblank_sql(c: str) -> str:
    """DuckDB: true when ``c`` holds a non-white-space character."""
    return f"coalesce(regexp_matches({c}, '{_NON_WHITESPACE}'), false)"


def readable_double_sql(c: str) -> str:
    """DuckDB: ``c`` parsed as a double, NULL where that fails."""
    t = f"regexp_replace({c}, '{_JAVA_TRIM}', '', 'g')"
    return (
        f"CASE WHEN regexp_matches({t}, '{_JAVA_DOUBLE}') "
        f"THEN TRY_CAST(regexp_replace({t}, '[fFdD]$', '') AS DOUBLE) END"
    )


def lenient_double_sql(c: str) -> str:
    """DuckDB: ``c`` parsed as a double by the rules of :func:`lenient_double`."""
    return f"coalesce({readable_double_sql(c)}, 0.0)"


def utf16_length_sql(c: str) -> str:
    """DuckDB: length of ``c`` in UTF-16 code units."""
    return f"(length({c}) + length(regexp_replace({c}, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')))"
