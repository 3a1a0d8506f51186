"""Constraint violation counts across many tables, using one scan per table and one shuffle.

Each row emits a usage record for every key value it contains, and usages are grouped by value. Each
key has numbered slots: slot 0 counts rows in the key's own table, and each later slot counts rows
referencing the value through one foreign key. A slot 0 count above one violates the unique
constraint, and a count of zero violates every foreign key that references the value. Check
constraints are encoded as a synthetic key with no slot 0 rows, whose value lists the checks that a
row fails.

Most values occur only once or twice, so map-side aggregation would buffer a task's entire input.
Large tables are therefore sampled in an extra scan and their usages repartitioned before
aggregation.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from coachyard.catalog.rules import Check, ForeignKey, Rule, Unique
from coachyard.catalog.table import Catalog, Table
from coachyard.operators.literals import create_literal_df
from coachyard.operators.mutations import union_all
from coachyard.operators.sizing import repartition_with_salt
from coachyard.operators.validation import normalized_key_sql
from coachyard.policy import BUSINESS_DATE

_NumberedRules = Mapping[int, tuple[Table, Rule]]
# Maps (table, key columns) to the rule number for each slot, or None if the slot has no rule.
_Slots = dict[tuple[Table, tuple[str, ...]], list[int | None]]

_FAILED_CHECKS = -1
_KEY_VALUE_COLUMNS = ("key_no", "number", "text")
# Size of a key value and its hash table entry, in columns, excluding the per-slot counts.
_VALUE_WIDTH = 12


def count_violations(
    tables: Mapping[str, DataFrame],
    catalog: Catalog,
    rules: Sequence[tuple[Table, Rule]],
    today: date = BUSINESS_DATE,
) -> DataFrame:
    """Return ``rule_no`` (1-based), ``table_name``, ``rule`` and ``violations`` for each rule.

    Violations are counted in rows. For a unique constraint, every row in a duplicate group counts.
    """
    numbered_rules = dict(enumerate(rules, start=1))
    slots = _assign_slots(catalog, numbered_rules)
    usages = union_all(
        tables[table_name].selectExpr(f"inline(array({', '.join(usage_exprs)}))")
        for table_name, usage_exprs in _key_usages_by_table(
            numbered_rules, slots, today
        ).items()
    )
    rules_df = create_literal_df(
        usages.sparkSession,
        "rule_no int, table_name string, rule string",
        [
            (rule_no, table.name, rule.name)
            for rule_no, (table, rule) in numbered_rules.items()
        ],
    )
    return rules_df.join(
        _count_rule_violations(usages, slots), "rule_no", "left"
    ).fillna(0, ["violations"])


def _assign_slots(catalog: Catalog, rules: _NumberedRules) -> _Slots:
    slots: _Slots = defaultdict(lambda: [None])
    for rule_no, (table, rule) in rules.items():
        if isinstance(rule, Unique):
            slots[table, rule.columns][0] = rule_no
        elif isinstance(rule, ForeignKey):
            slots[catalog[rule.parent], catalog[rule.parent].key].append(rule_no)
    return slots


def _key_usages_by_table(
    rules: _NumberedRules, slots: _Slots, today: date
) -> dict[str, list[str]]:
    usage_exprs = defaultdict(list)
    check_exprs = defaultdict(list)
    for key_no, ((table, columns), rule_numbers) in enumerate(slots.items()):
        usage_exprs[table.name].append(
            _key_usage_sql(key_no, 0, **_key_value_sql(table, columns))
        )
        for slot, rule_no in enumerate(rule_numbers[1:], start=1):
            child_table, foreign_key = rules[rule_no]
            usage_exprs[child_table.name].append(
                _key_usage_sql(key_no, slot, number=foreign_key.column)
            )
    for rule_no, (table, rule) in rules.items():
        if isinstance(rule, Check):
            check_exprs[table.name].append(
                f"IF({rule.broken_sql(today)}, '{rule_no}', NULL)"
            )
    for table_name, exprs in check_exprs.items():
        usage_exprs[table_name].append(
            _key_usage_sql(
                _FAILED_CHECKS, 1, text=f"concat_ws(',', {', '.join(exprs)})"
            )
        )
    return usage_exprs


def _key_value_sql(table: Table, columns: tuple[str, ...]) -> dict[str, str]:
    """Return SQL encoding a single bigint key as a compact ``number``, or any other as ``text``."""
    key_exprs = normalized_key_sql(table, columns)
    if len(key_exprs) > 1:
        return {"text": f"to_json(struct({', '.join(key_exprs)}))"}
    return {
        "number" if table.field(columns[0]).type == "bigint" else "text": key_exprs[0]
    }


def _key_usage_sql(
    key_no: int, slot: int, number: str = "NULL", text: str = "NULL"
) -> str:
    return (
        f"struct({key_no} AS key_no, {slot} AS slot,"
        f" CAST({number} AS bigint) AS number, CAST({text} AS string) AS text)"
    )


def _count_usages_by_slot(usages: DataFrame, num_slots: int) -> DataFrame:
    """Count each value's usages per slot as ``tally``. Values violating the same rules may merge."""

    def aggregate_per_slot(sql_template: str) -> Column:
        return expr(
            f"array({', '.join(map(sql_template.format, range(num_slots)))}) AS tally"
        )

    # Only salted hot keys have partial counts to merge. For other values, it is enough to know
    # whether they exist in the key's own table.
    return (
        repartition_with_salt(usages, _KEY_VALUE_COLUMNS, num_slots + _VALUE_WIDTH)
        .groupBy(*_KEY_VALUE_COLUMNS, "salt")
        .agg(aggregate_per_slot("count_if(slot = {})"))
        .where("salt IS NOT NULL OR tally[0] <> 1")
        .groupBy(
            "key_no",
            expr("IF(salt IS NOT NULL, number, NULL) AS number"),
            expr(
                f"IF(salt IS NOT NULL OR key_no = {_FAILED_CHECKS}, text, NULL) AS text"
            ),
            expr("IF(salt IS NULL, tally[0] > 0, NULL) AS held"),
        )
        .agg(aggregate_per_slot("sum(tally[{}])"))
    )


def _count_rule_violations(usages: DataFrame, slots: _Slots) -> DataFrame:
    num_slots = max([2, *map(len, slots.values())])
    padded_slots = [
        rule_numbers + [None] * (num_slots - len(rule_numbers))
        for rule_numbers in slots.values()
    ]
    slot_rules_sql = ", ".join(
        str(rule_no or "NULL")
        for rule_numbers in padded_slots
        for rule_no in rule_numbers
    )
    violated_rules_sql = (
        f"IF(key_no = {_FAILED_CHECKS}, CAST(split(text, ',') AS array<int>),"
        f" array(get(array({slot_rules_sql}), key_no * {num_slots} + slot)))"
    )
    return (
        _count_usages_by_slot(
            usages.where("slot = 0 OR number IS NOT NULL OR text <> ''"), num_slots
        )
        .where("tally[0] <> 1")
        .selectExpr("*", "posexplode(tally) AS (slot, violations)")
        .where("violations > 0 AND (slot = 0 OR tally[0] = 0)")
        .selectExpr(f"explode({violated_rules_sql}) AS rule_no", "violations")
        .groupBy("rule_no")
        .agg(F.sum("violations").alias("violations"))
    )
