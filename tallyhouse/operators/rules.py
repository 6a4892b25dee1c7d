"""Data quality rules, defined as named row-level predicates on a single column."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tallyhouse.functions.text import quoted


@dataclass(frozen=True)
class Rule:
    """A SQL predicate ``template`` with ``{0}`` as the column placeholder. A null result fails."""

    column: str
    kind: str
    template: str

    @property
    def condition(self) -> str:
        """The rule as a SQL predicate."""
        return f"({self.template.format(quoted(self.column))})"

    def fails(self) -> Column:
        """Return a non-null boolean column that is true for rows that violate this rule."""
        return any_fails([self])


def not_null(column: str) -> Rule:
    """Require a non-null value. Empty strings pass."""
    return Rule(column, "not_null", "{0} IS NOT NULL")


def non_negative(column: str) -> Rule:
    """Require a non-null value greater than or equal to zero."""
    return Rule(column, "non_negative", "{0} >= 0")


def null_or_non_negative(column: str) -> Rule:
    """Require a value greater than or equal to zero, allowing nulls."""
    return Rule(column, "null_or_non_negative", "{0} IS NULL OR {0} >= 0")


def positive(column: str) -> Rule:
    """Require a non-null value greater than zero."""
    return Rule(column, "positive", "{0} > 0")


def at_most(column: str, limit: int | float) -> Rule:
    """Require a non-null value less than or equal to ``limit``."""
    return Rule(column, "at_most", f"{{0}} <= {Decimal(str(limit))}")


def all_pass(rules: Iterable[Rule]) -> Column:
    """Combine the rules with AND into a predicate that Spark can push down to the scan."""
    return expr(_build_conjunction_sql(rules))


def any_fails(rules: Iterable[Rule]) -> Column:
    """Return a non-null boolean column that is true for rows that violate any rule."""
    return expr(f"({_build_conjunction_sql(rules)}) IS NOT TRUE")


def _build_conjunction_sql(rules: Iterable[Rule]) -> str:
    return " AND ".join(rule.condition for rule in rules) or "TRUE"
