"""Tests for the sales rollup over the category hierarchy."""

from __future__ import annotations

import re

from tallyhouse.definitions import get_definition
from tallyhouse.reports.categories import category_tree_sales
from tests.comparison import assert_matches_sql


def test_rollup_deduplicates_orders_without_aggregating_amounts_per_order(
    spread_out, awkward, capsys
):
    sales_df = category_tree_sales(spread_out, awkward)
    sales_df.explain()
    order_aggregate_pattern = (
        r"Aggregate\(keys=\[[^]]*sales_order_id[^]]*\], functions=\[(.*)\]"
    )
    assert set(re.findall(order_aggregate_pattern, capsys.readouterr().out)) == {""}
    assert_matches_sql(sales_df, get_definition("category_tree_sales"), awkward)
