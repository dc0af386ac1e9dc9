"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as trimmed by ECMAScript ``String.prototype.trim``: ASCII
# blanks and line breaks, every Unicode space separator (Zs, Zl, Zp) and U+FEFF.
_WS = r"[\s\p{Z}\x{FEFF}]"
_TRIM_PATTERN = rf"^{_WS}+|{_WS}+$"


def trim_unicode(col: Column) -> Column:
    """Strip all Unicode white space at both ends; inner white space is kept.

    Spark's ``trim`` removes only the space character, so a regular expression
    is used instead.
    """
    return F.regexp_replace(col, _TRIM_PATTERN, "")
