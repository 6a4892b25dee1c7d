"""Type conversion during a copy."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, substring
from pyspark.sql.types import BooleanType, DataType, NumericType, StructField

from tallyhouse.functions.text import quoted

CHAR_TYPE_PATTERN = re.compile(r"(?:var)?char\((\d+)\)", re.IGNORECASE)


def convert_columns(df: DataFrame, target_types: Mapping[str, str]) -> DataFrame:
    """Cast the given columns to Spark SQL types, leaving other columns unchanged.

    Casts may be lossy: ``varchar(n)`` truncates strings to n code points, a smaller decimal scale
    rounds, and a value that cannot be represented becomes null instead of failing the copy.
    Boolean columns are left unchanged when the target type is numeric.
    """
    casts = {
        name: _cast_column(df.schema[name], dtype)
        for name, dtype in target_types.items()
    }
    return df.withColumns(casts) if casts else df


def _cast_column(field: StructField, target_type: str) -> Column:
    column = col(quoted(field.name))
    if char_match := CHAR_TYPE_PATTERN.fullmatch(target_type):
        return substring(column.cast("string"), 1, int(char_match.group(1)))
    if field.dataType == BooleanType() and isinstance(
        DataType.fromDDL(target_type), NumericType
    ):
        return column
    return column.try_cast(target_type)
