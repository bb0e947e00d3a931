"""Timestamp text: the accepted ISO 8601 grammar and the service's output form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted instants: YYYY-MM-DD, optionally followed by T or a space, HH:MM,
# optional :SS with an optional fraction, and then by an optional zone (Z, +HH:MM
# or +HHMM, either sign), also right after a date. Hours run to 23 and minutes and seconds to 59; a
# zoneless value is UTC. The whole text must match, with no outer spaces.
ISO_INSTANT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?)?"
    r"(Z|[+-]([01][0-9]|2[0-3]):?[0-5][0-9])?\z"
)

# Rendering of an instant as JavaScript's Date.toISOString writes it.
ISO_MILLIS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"

# Parser pattern for the wall time of text that passed ISO_INSTANT, with the
# fraction already cut to at most three digits. Offsets are applied by
# arithmetic, since date patterns accept none over 18 hours.
_PARSE_PATTERN = "yyyy-MM-dd[['T'][' ']HH:mm[:ss[.SSS][.SS][.S]]]"
_ZONE = r"(?:Z|([+-])([0-9]{2}):?([0-9]{2}))\z"


def parse_iso_instant(text: Column) -> Column:
    """UTC instant of an ISO text at millisecond precision; null if it fails.

    Impossible calendar dates (February 30) give null as well. Digits of the
    fraction past milliseconds are dropped, not rounded.
    """
    millis_only = F.regexp_replace(text, r"(\.[0-9]{3})[0-9]+", "$1")
    wall = F.try_to_timestamp(F.regexp_replace(millis_only, _ZONE, ""), F.lit(_PARSE_PATTERN))
    part = lambda n: F.coalesce(F.regexp_extract(text, _ZONE, n).try_cast("int"), F.lit(0))
    offset = (part(2) * 60 + part(3)) * F.when(F.regexp_extract(text, _ZONE, 1) == "-", -1).otherwise(1)
    return F.when(text.rlike(ISO_INSTANT), F.timestamp_millis(F.unix_millis(wall) - offset.cast("long") * 60_000))


def to_millis(ts: Column) -> Column:
    """Truncate a timestamp to whole milliseconds."""
    return F.timestamp_millis(F.unix_millis(ts))


def iso_millis(ts: Column) -> Column:
    """Render a timestamp as ``yyyy-MM-ddTHH:mm:ss.SSSZ`` in UTC."""
    return F.date_format(ts, ISO_MILLIS_FORMAT)
