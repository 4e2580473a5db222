"""Column expressions for rule keys and rule actions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    coalesce,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    transform,
    trim,
)

from tallywatch import policy
from tallywatch.functions import ColumnOrName


def parse_fired_rules(rule_key: ColumnOrName = "rule_key") -> Column:
    """Split a comma-separated key into distinct, trimmed rule ids; empty for a null key."""
    rule_ids = split(coalesce(rule_key, lit("")), ",")
    return array_except(transform(rule_ids, lambda rule_id: trim(rule_id)), lit([""]))


def extract_action_types(actions: ColumnOrName) -> Column:
    """Extract a rule version's sorted, distinct action types at any depth; empty for null."""
    text = coalesce(actions, lit(""))
    action_types = regexp_extract_all(text, lit(policy.ACTION_TYPE_PATTERN), 1)
    return sort_array(array_distinct(action_types))


def requires_verification(action_types: ColumnOrName) -> Column:
    """Check if the actions accept a payment but require a follow-up, with no step-up login."""
    return (
        array_contains(action_types, policy.ACCEPT_ACTION)
        & (size(action_types) > 1)
        & ~array_contains(action_types, policy.STEP_UP_ACTION)
    )
