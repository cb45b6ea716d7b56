"""Ordered validation rules, where the first failing rule determines a request's outcome."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from tallyhouse.functions.conditions import any_of, is_true

SUCCESS_CODE = "00000"


class ValidationRule(NamedTuple):
    """A rejection condition with its error code and message. The rule passes if `fails` evaluates to null."""

    code: str
    fails: Column
    message: Column | str


def passes_all_rules(rules: Sequence[ValidationRule]) -> Column:
    """Return a predicate that is true when no rule fails."""
    return ~is_true(any_of(rule.fails for rule in rules))


def apply_rules(
    df: DataFrame, rules: Sequence[ValidationRule], success_message: Column | str
) -> DataFrame:
    """Add `success`, `code` and `message` from the first failing rule, or the success values if none fails."""
    first_rule, *remaining_rules = rules
    code = when(first_rule.fails, first_rule.code)
    message = when(first_rule.fails, first_rule.message)
    for rule in remaining_rules:
        code = code.when(rule.fails, rule.code)
        message = message.when(rule.fails, rule.message)
    evaluated = df.withColumns(
        {
            "code": code.otherwise(SUCCESS_CODE),
            "message": message.otherwise(success_message),
        }
    )
    return evaluated.withColumn("success", col("code") == SUCCESS_CODE)


def build_account_status_rules(*parties: str) -> list[ValidationRule]:
    """Build rules checking that each party's account exists, is active and has an active owner.

    Each party is the name of a struct column from `Bank.parties`.
    """
    rule_templates = (
        (
            "ACCNF",
            "{}.has_owner IS NULL",
            "The {}'s account or its owner does not exist",
        ),
        ("ACCIN", "NOT {}.is_active", "The {}'s account is not active"),
        ("CUSBL", "{}.owner_status != 'active'", "The {} is not an active customer"),
    )
    return [
        ValidationRule(code, expr(condition.format(party)), message.format(party))
        for code, condition, message in rule_templates
        for party in parties
    ]
