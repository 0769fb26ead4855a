"""Evaluate named rules. A rule set maps each name to an SQL predicate that is true for matching rows."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwright.functions.quoting import literal, quote

Rules = Mapping[str, str]


def matching_rule_names(rules: Rules) -> Column:
    """Return the names of the rules that match the row, in rule set order."""
    match_arrays = ", ".join(
        f"if({condition}, array({literal(name)}), array())"
        for name, condition in rules.items()
    )
    return F.expr(f"concat({match_arrays})")


def count_rule_matches(rules: Rules) -> list[Column]:
    """Return one aggregate per rule that counts its matching rows, aliased to the rule name."""
    return [
        F.expr(f"count_if({condition}) as {quote(name)}")
        for name, condition in rules.items()
    ]
