"""String helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed by trimming, as JavaScript's String.prototype.trim does:
# ASCII white space, every Unicode space separator, the line and paragraph
# separators, and the byte-order mark U+FEFF.
_TRIM_CLASS = r"[\s\p{Z}\x{FEFF}]"
_TRIM_PATTERN = rf"^{_TRIM_CLASS}+|{_TRIM_CLASS}+\z"

# The same characters, listed for trimming arguments on the driver:
# tab, line feed, vertical tab, form feed, carriage return, space, no-break
# space, ogham space mark, en quad to hair space, line separator, paragraph
# separator, narrow no-break space, medium mathematical space, ideographic
# space and the byte-order mark.
TRIMMED_CHARS = (
    "\t\n\x0b\x0c\r   "
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "    　﻿"
)


def unicode_trim(col: Column) -> Column:
    """Remove leading and trailing Unicode white space and U+FEFF."""
    return F.regexp_replace(col, _TRIM_PATTERN, "")


def trim_text(value: str) -> str:
    """Driver-side twin of :func:`unicode_trim` for query arguments."""
    return value.strip(TRIMMED_CHARS)
