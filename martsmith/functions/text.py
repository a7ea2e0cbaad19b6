"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values that the source files use for "no value"; matched exactly (case and
# surrounding spaces matter).
NA_TOKENS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null")

# Characters Python's str.strip() removes: ASCII whitespace, the information
# separators, NEL, no-break space and the Unicode space and line separators.
PY_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Marks a word break inserted for initcap; a private-use character, removed again.
_BREAK = "\ue000 "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def na_to_null(c: Column | str) -> Column:
    """NULL when the cell holds one of ``NA_TOKENS``, else the cell unchanged."""
    col = _col(c)
    return F.when(col.isin(list(NA_TOKENS)), F.lit(None).cast("string")).otherwise(col)


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing whitespace of any kind, as Python's ``str.strip``."""
    return F.btrim(_col(c), F.lit(PY_WHITESPACE))


def title_case(c: Column | str) -> Column:
    """Upper-case the first letter of each run of letters and lower-case the rest.

    Unlike plain ``initcap``, a letter that follows any non-letter (digit, apostrophe,
    hyphen, tab) starts a new run: ``50'S T-LIGHT`` becomes ``50'S T-Light``, as
    Python's ``str.title`` does. A marked space is inserted before each such letter so
    ``initcap`` (which starts words after spaces) capitalises it, then removed.
    """
    marked = F.regexp_replace(_col(c), r"([^\p{L} ])(\p{L})", "$1" + _BREAK + "$2")
    return F.regexp_replace(F.initcap(marked), _BREAK, "")


def trim_to_null(c: Column | str, upper: bool = False) -> Column:
    """Trim spaces; an empty result becomes NULL. Optionally upper-case."""
    trimmed = F.trim(_col(c).cast("string"))
    if upper:
        trimmed = F.upper(trimmed)
    return F.nullif(trimmed, F.lit(""))


def prefixed_label(prefix: str, c: Column | str) -> Column:
    """``prefix`` followed by the value as text; a NULL value leaves just the prefix."""
    return F.concat_ws("", F.lit(prefix), _col(c).cast("string"))
