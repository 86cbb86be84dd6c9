"""Text expressions: length labels, bounded text, hierarchy labels, value recoding and dates."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def length_label(text: Column, suffix: str = "chars") -> Column:
    """Character count (Unicode code points, nothing trimmed) followed directly by ``suffix``.

    NULL text gives NULL: ``concat`` propagates it.
    """
    return F.concat(F.char_length(text).cast("string"), F.lit(suffix))


def bounded(text: Column, limit: int) -> Column:
    """Text cut to ``limit`` characters, as a cast to a bounded character type does."""
    return F.substring(text, 1, limit)


# Marker placed once per ancestor before a label in an indented hierarchy listing.
INDENT_MARKER = " |__ "


def indented_label(label: Column, parent_depth: Column, limit: int = 500) -> Column:
    """``INDENT_MARKER`` repeated once per ancestor, then the label, cut to ``limit``."""
    return bounded(F.concat(F.repeat(F.lit(INDENT_MARKER), parent_depth), label), limit)


def extended_path(parent_path: Column, label: Column, limit: int = 700) -> Column:
    """A parent's sort path, a space and the label, cut to ``limit``. NULL parts give NULL."""
    return bounded(F.concat(parent_path, F.lit(" "), label), limit)


def recode(value: Column, mapping: Mapping[str, str], collation: str | None = None) -> Column:
    """Replace matches of each key by its value; every other value, NULL included, stays.

    Matching is exact (binary) unless a ``collation`` such as ``UTF8_LCASE`` is given, under which
    'y' matches 'Y'.
    """
    probe = value if collation is None else F.collate(value, collation)
    result = None
    for old, new in mapping.items():
        result = (F.when if result is None else result.when)(probe == F.lit(old), F.lit(new))
    return value if result is None else result.otherwise(value)


# The vacancy flag is recorded as single letters on some sales and as words on others.
VACANCY_CODES = {"Y": "Yes", "N": "No"}


def calendar_date(timestamp: Column) -> Column:
    """The calendar date of a timestamp without time zone; the time of day is dropped."""
    return timestamp.cast("date")
