"""Helpers for column names, report labels and strict number parsing."""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, nullif, when

UNKNOWN = "Unknown"


def quoted(name: str) -> str:
    """Quote a Spark identifier so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def snake_case(name: str) -> str:
    """Convert to snake case, splitting before uppercase runs: ``ProductID`` -> ``product_id``."""
    segments = (
        ("_" if is_upper else "") + "".join(chars)
        for is_upper, chars in groupby(name, str.isupper)
    )
    return "".join(segments).lower().lstrip("_")


def or_unknown(label: Column | str) -> Column:
    """Replace null or empty labels with ``Unknown``."""
    return coalesce(nullif(label, lit("")), lit(UNKNOWN))


def parse_integer(text: Column, integer_type: str) -> Column:
    """Parse digits with an optional minus sign, returning null if malformed or out of range."""
    return when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast(integer_type))


def parse_decimal(text: Column, precision: int, scale: int) -> Column:
    """Parse like :func:`parse_integer`, but allow up to ``scale`` decimal places."""
    is_well_formed = text.rlike(rf"\A-?[0-9]+(?:\.[0-9]{{1,{scale}}})?\z")
    return when(is_well_formed, text.try_cast(f"decimal({precision},{scale})"))
