"""Declarative data quality rules that warn, drop the row or fail the job on a violation."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    concat_ws,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from cartlake.functions.sql_text import from_sql


class Action(Enum):
    """The action to take when a row violates a rule."""

    WARN = "warn"
    DROP = "drop"
    FAIL = "fail"


@dataclass(frozen=True)
class Expectation:
    """A SQL condition that every row should satisfy; a null result counts as a violation."""

    name: str
    condition: str
    action: Action = Action.DROP

    @property
    def broken(self) -> Column:
        """Whether a row violates the rule; never null."""
        return expr(f"({self.condition}) IS NOT TRUE")


class ExpectationFailed(Exception):
    """Raised when rows violate a FAIL rule; ``violations`` maps each such rule's name to its failed row count."""

    def __init__(self, violations: Mapping[str, int]):
        super().__init__(
            "; ".join(
                f"{count} rows break rule {name}" for name, count in violations.items()
            )
        )
        self.violations = dict(violations)


def _rejecting_rules(rules: Sequence[Expectation]) -> list[Expectation]:
    return [rule for rule in rules if rule.action is not Action.WARN]


@from_sql
def is_accepted(rules: Sequence[Expectation]) -> str:
    """Return a predicate that is true if a row passes every DROP and FAIL rule, otherwise false or null."""
    return (
        " AND ".join(f"({rule.condition})" for rule in _rejecting_rules(rules))
        or "true"
    )


def is_rejected(rules: Sequence[Expectation]) -> Column:
    """Return a predicate that is true if a row violates a DROP or FAIL rule; never null."""
    return ~is_accepted(rules).eqNullSafe(True)


def broken_rules(rules: Sequence[Expectation], in_group: bool = False) -> Column:
    """Return the sorted, comma-separated names of the DROP and FAIL rules that a row violates.

    With ``in_group``, return an aggregate expression listing the rules violated by any row in the group.
    """
    sorted_rules = sorted(_rejecting_rules(rules), key=lambda rule: rule.name)
    names = (
        when(bool_or(rule.broken) if in_group else rule.broken, rule.name)
        for rule in sorted_rules
    )
    return concat_ws(",", *names)


def rule_counts(
    df: DataFrame, rules: Sequence[Expectation], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``rule_name``, ``action`` and the ``passed`` and ``failed`` counts per rule and ``by`` group."""
    rule_metrics = (
        struct(
            lit(rule.name).alias("rule_name"),
            lit(rule.action.value).alias("action"),
            (F.count("*") - count_if(rule.broken)).alias("passed"),
            count_if(rule.broken).alias("failed"),
        )
        for rule in rules
    )
    return (
        df.groupBy(*by)
        .agg(array(*rule_metrics).alias("outcomes"))
        .select(*by, inline("outcomes"))
    )


def enforce(df: DataFrame, rules: Sequence[Expectation]) -> None:
    """Raise ``ExpectationFailed`` if any row violates a FAIL rule. Call this before writing."""
    fail_rules = [rule for rule in rules if rule.action is Action.FAIL]
    if not fail_rules:
        return
    counts = (
        df.agg(*(count_if(rule.broken).alias(rule.name) for rule in fail_rules))
        .first()
        .asDict()
    )
    violations = {name: count for name, count in counts.items() if count}
    if violations:
        raise ExpectationFailed(violations)
