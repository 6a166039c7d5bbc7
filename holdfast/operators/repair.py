"""Strict cleaning policy: set invalid values to null and fix cross-field inconsistencies."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions import sqltext
from holdfast.functions.labels import PLANS
from holdfast.operators.cleaning import (
    PAYMENT_METHODS,
    PLAUSIBLE_RANGES,
    deduplicate_by_key,
    missing_to_null,
)
from holdfast.operators.profiling import count_duplicates

STRICT_RANGES = {
    **PLAUSIBLE_RANGES,
    "tenure_months": (0, 120),
    "months_to_contract_end": (0, 36),
    "months_to_loyalty_end": (0, 24),
}

# Allowed values for each categorical column. Values must match exactly.
ALLOWED_CATEGORIES = {
    "plan_type": PLANS,
    "payment_method": PAYMENT_METHODS,
    "internet_service": ("dsl", "fiber", "none"),
    "billing_type": ("digital", "paper", "auto"),
    "nps_category": ("promoter", "passive", "detractor"),
}


@dataclass(frozen=True)
class RepairRule:
    """A rule that sets columns to the SQL values in ``changes`` on rows matching the SQL ``condition``."""

    kind: str
    reads: tuple[str, ...]
    condition: str
    changes: dict[str, str]

    @property
    def name(self) -> str:
        """The name of the primary column that the rule updates."""
        return next(iter(self.changes))

    @property
    def flag(self) -> str:
        """The name of the temporary column that flags rows changed by the rule."""
        return f"_{self.kind}_{self.name}"


def _range_rule(col_name: str, lower: float, upper: float | None) -> RepairRule:
    condition = (
        f"{col_name} < {sqltext.number(lower)} OR {col_name} > {sqltext.number(upper)}"
    )
    return RepairRule("range", (col_name,), condition, {col_name: "NULL"})


def _category_rule(col_name: str, allowed: tuple[str, ...]) -> RepairRule:
    return RepairRule(
        "category",
        (col_name,),
        f"{col_name} NOT IN ({', '.join(map(sqltext.string, allowed))})",
        {col_name: "NULL"},
    )


NULLIFY_RULES = (
    *(_range_rule(name, *bounds) for name, bounds in STRICT_RANGES.items()),
    *(_category_rule(name, allowed) for name, allowed in ALLOWED_CATEGORIES.items()),
)

CONSISTENCY_RULES = (
    RepairRule(
        "repair",
        ("has_loyalty", "months_to_loyalty_end"),
        "has_loyalty = 0 AND months_to_loyalty_end > 0",
        {"months_to_loyalty_end": "0", "loyalty_end_date": "NULL"},
    ),
    RepairRule(
        "repair",
        ("default_flag", "days_past_due"),
        "default_flag = 0 AND days_past_due > 0",
        {"default_flag": "1"},
    ),
    RepairRule(
        "repair",
        ("retention_offer_accepted", "retention_offer_made"),
        "retention_offer_accepted = 1 AND retention_offer_made = 0",
        {"retention_offer_made": "1"},
    ),
)


def repair_customers(df: DataFrame) -> DataFrame:
    """Keep the first row per customer, set invalid values to null, then fix cross-field inconsistencies."""
    repaired_df, rules = _apply_repair_rules(df)
    return repaired_df.drop(*(rule.flag for rule in rules))


def repair_audit(df: DataFrame) -> DataFrame:
    """Report how many rows deduplication removed and how many of the remaining rows each rule changed."""
    repaired_df, rules = _apply_repair_rules(df)
    dedup_count_exprs = {
        ("dedup", "rows_before"): "n_rows",
        ("dedup", "exact_copies"): "surplus_rows",
        ("dedup", "surplus_ids"): "surplus_ids",
        ("dedup", "rows_after"): "n_rows - surplus_ids",
    }
    totals_df = repaired_df.selectExpr(
        *(f"count_if({rule.flag}) AS {rule.flag}" for rule in rules)
    )
    rule_count_exprs = {(rule.kind, rule.name): rule.flag for rule in rules}
    return _audit_rows(count_duplicates(df), dedup_count_exprs).unionByName(
        _audit_rows(totals_df, rule_count_exprs)
    )


def _apply_repair_rules(df: DataFrame) -> tuple[DataFrame, list[RepairRule]]:
    """Return the repaired rows with a flag per rule, and the applied rules. Rules with missing inputs are skipped."""
    columns = set(df.columns)
    repaired_df = missing_to_null(deduplicate_by_key(df))
    applied_rules = []
    for stage in (NULLIFY_RULES, CONSISTENCY_RULES):
        rules = [rule for rule in stage if columns.issuperset(rule.reads)]
        updates = {rule.flag: rule.condition for rule in rules}
        for rule in rules:
            for name in columns.intersection(rule.changes):
                updates[name] = f"if({rule.condition}, {rule.changes[name]}, {name})"
        repaired_df = repaired_df.withColumns(
            {name: F.expr(sql) for name, sql in updates.items()}
        )
        applied_rules += rules
    return repaired_df, applied_rules


def _audit_rows(
    totals_df: DataFrame, count_exprs: dict[tuple[str, str], str]
) -> DataFrame:
    stack_args = ", ".join(
        f"'{kind}', '{name}', {count_expr}"
        for (kind, name), count_expr in count_exprs.items()
    )
    return totals_df.selectExpr(
        f"stack({len(count_exprs)}, {stack_args}) AS (rule_kind, rule_name, n_rows)"
    )
