"""Line grammars and text formats of the link, rating and factor files.

The batch jobs exchange plain text files.  These helpers turn a raw ``line``
column into typed columns (or null when the line is malformed) and back,
using only regular expressions and casts that Spark evaluates on the
executors.

Grammar shared by all readers: leading and trailing characters with code
point at most U+0020 are ignored; fields are separated by runs of ASCII
white space; an integer is an optional sign and ASCII digits within the
signed 64-bit range (leading zeros allowed); a number is an optional sign,
digits with an optional decimal point (or a point and digits) and an
optional exponent, and must be finite.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000..U+0020 stripped from both ends of a line.
EDGE_CHARS = r"^[\x00-\x20]+|[\x00-\x20]+$"
# ASCII white space that separates fields: space, tab, LF, VT, FF, CR.
SEP = r"[ \t\n\x0B\f\r]+"
INT = r"[+-]?[0-9]+"
NUM = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

LINK_LINE = rf"^({INT}){SEP}({INT})\z"
RATING_LINE = rf"^({INT}){SEP}({INT}){SEP}({NUM})\z"


def factor_line_pattern(k: int) -> str:
    """``(id,v1,...,vk)`` with exactly ``k`` numbers."""
    return rf"^\(({INT})((?:,{NUM}){{{k}}})\)\z"


def stripped(line: Column | str) -> Column:
    col = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(col, EDGE_CHARS, "")


def to_long(text: Column) -> Column:
    """Exact 64-bit integer from decimal text; null when out of range."""
    return text.try_cast("bigint")


def to_double(text: Column) -> Column:
    """Nearest double; null when not finite."""
    d = text.try_cast("double")
    return F.when(F.abs(d) != F.lit(float("inf")), d)


def trimmed_lower(col: Column | str) -> Column:
    """A label with surrounding ASCII white space removed, lower-cased."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.regexp_replace(c, r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$", ""))


def double_text(col: Column | str) -> Column:
    """Decimal text of a double that parses back to exactly the same value."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


def vector_line(id_col: Column | str, features: Column | str) -> Column:
    """``(id,v1,...,vK)``, the saved-model layout."""
    i = F.col(id_col) if isinstance(id_col, str) else id_col
    f = F.col(features) if isinstance(features, str) else features
    return F.concat(
        F.lit("("), i.cast("string"), F.lit(","),
        F.array_join(F.transform(f, lambda x: x.cast("string")), ","), F.lit(")"),
    )


def pair_line(id_col: Column | str, value: Column | str) -> Column:
    """``(id,value)``, the layout of saved ranks."""
    i = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.concat(F.lit("("), i.cast("string"), F.lit(","), double_text(value), F.lit(")"))
