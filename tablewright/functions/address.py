"""Splitting free-text addresses into parts with built-in string functions.

Property addresses read ``street, CITY`` and are split at their first comma. Owner addresses read
``street, CITY, ST`` and are split from the right, with commas and periods both separating parts, as
a four-part dotted name is read: more than four parts means the text is not such a name and every
part is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_first_comma(address: Column) -> tuple[Column, Column]:
    """``(street, city)``: the text before and after the first comma, untrimmed.

    With no comma the street is NULL and the city is the whole text. NULL gives two NULLs.
    """
    comma = F.instr(address, ",")
    street = F.when(comma > 0, address.substr(F.lit(1), comma - 1))
    city = F.when(comma > 0, address.substr(comma + 1, F.char_length(address))).otherwise(address)
    return street, city


def split_from_right(address: Column, parts: int = 3, max_parts: int = 4) -> list[Column]:
    """The last ``parts`` parts, last first, separated by commas or periods, untrimmed.

    A missing or empty part is NULL; text with more than ``max_parts`` parts gives only NULLs.
    """
    pieces = F.split(address, r"[,.]", -1)
    fits = F.size(pieces) <= max_parts
    return [
        F.when(fits, F.nullif(F.try_element_at(pieces, F.lit(-k)), F.lit("")))
        for k in range(1, parts + 1)
    ]


def split_owner_address(address: Column) -> tuple[Column, Column, Column]:
    """``(street, city, state)`` of an owner address, counted from the right."""
    state, city, street = split_from_right(address, 3)
    return street, city, state
