"""As-of join: match each event to the version of its key that was valid at the event time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    sort_array,
    struct,
    try_element_at,
)

from tallyhouse.operators.combine import lookup_join
from tallyhouse.operators.series import Series
from tallyhouse.storage.scratch import materialize

PAGE_SIZE = 64


def as_of_join(
    events: DataFrame, versions: Series, event_time_col: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Add the columns of the latest version at or before each event, or nulls if there is none.

    ``versions`` must have a single key column, also present in ``events``, and be ordered by a
    single non-null valid-from column.

    A range join would compare each event with every version of its key. Instead, each key's
    versions are packed into a B-tree-style index of sorted pages. Events traverse it from the root
    with one many-to-one join per level, which avoids fanning out or sorting the events. If no key
    has more than ``page_size`` versions, only one join is needed.
    """
    (key,), (valid_from,) = versions.keys, versions.order
    payload_cols = [name for name in versions.rows().columns if name != key]
    candidates = F.filter(
        "_entries", lambda entry: entry[valid_from] <= col(event_time_col)
    )
    joined = events.withColumn("_page", lit(0).cast("long"))
    for pages in _build_page_index(versions, key, payload_cols, page_size):
        joined = (
            lookup_join(joined, pages, key, "_page")
            .withColumn("_found", try_element_at(candidates, lit(-1)))
            .withColumn("_page", col("_found._slot"))
            .drop("_entries")
        )
    return joined.select(*events.columns, *(f"_found.{name}" for name in payload_cols))


def _build_page_index(
    versions: Series, key: str, payload_cols: list[str], page_size: int
) -> list[DataFrame]:
    """Build each key's index levels, root first. An entry's ``_slot`` is its child page number."""
    numbered = materialize(versions.with_position("_slot").rows())
    max_versions = numbered.agg(F.max("_slot")).first()[0] or 0
    entries = numbered.withColumn("_slot", col("_slot") - 1)
    levels: list[DataFrame] = []
    while not levels or page_size ** len(levels) < max_versions:
        pages = entries.groupBy(key, expr(f"_slot div {page_size}").alias("_page")).agg(
            sort_array(collect_list(struct("_slot", *payload_cols))).alias("_entries")
        )
        levels.insert(0, pages)
        entries = pages.selectExpr(
            key,
            "_page AS _slot",
            *(f"_entries[0].{name} AS {name}" for name in payload_cols),
        )
    return levels
