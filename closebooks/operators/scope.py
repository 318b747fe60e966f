"""Account scope: which accounts of a chart an extract covers.

A rule passes an account when each of the nine segments (NULL read as '0')
lies within the rule's text range and is not excluded.  An account is in scope
when any rule passes; no rules select nothing.  For one configuration the rules
fold into a single OR-of-ANDs filter on the account dimension, evaluated in the
scan without any join.  For many configurations at once see ``rule_index``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebooks.functions.predicates import segment_in_range, segment_not_excluded
from closebooks.sources.configs import OPEN_RULE, SEGMENTS, ScopeRule

BALANCE_SHEET_TYPES = ("A", "L", "O")
ALL_ACCOUNT_TYPES = ("A", "L", "O", "R", "E")


def rule_predicate(rule: ScopeRule) -> Column:
    cond = F.lit(True)
    for pos in SEGMENTS:
        rng = rule.range_of(pos)
        col = f"segment{pos}"
        if rng.lo is not None or rng.hi is not None:
            cond = cond & segment_in_range(col, rng.lo, rng.hi)
        if rng.exclude is not None:
            cond = cond & segment_not_excluded(col, rng.exclude)
    return cond


def rules_predicate(rules) -> Column:
    """OR of the rules; an empty rule list selects nothing."""
    rules = tuple(rules)
    if not rules:
        return F.lit(False)
    cond = rule_predicate(rules[0])
    for rule in rules[1:]:
        cond = cond | rule_predicate(rule)
    return cond


def account_scope(accounts: DataFrame, rules=(OPEN_RULE,), chart: int | None = None,
                  balance_sheet_only: bool = False) -> DataFrame:
    """Accounts of ``chart`` (all charts when None) selected by ``rules``.

    Enabled flag and account type are not tested here unless
    ``balance_sheet_only`` keeps types A, L and O.  Each account appears once.
    """
    df = accounts
    if chart is not None:
        df = df.filter(F.col("chart_of_accounts_id") == F.lit(chart))
    df = df.filter(rules_predicate(rules))
    if balance_sheet_only:
        df = df.filter(F.col("account_type").isin(*BALANCE_SHEET_TYPES))
    return df


def rule_table(configs) -> list[tuple]:
    """Rows of a rule table from ``(config_name, [ScopeRule, ...])`` pairs."""
    rows = []
    for config_name, rules in configs:
        for seq, rule in enumerate(rules):
            row = [config_name, seq]
            for pos in SEGMENTS:
                rng = rule.range_of(pos)
                row += [rng.lo, rng.hi, rng.exclude]
            rows.append(tuple(row))
    return rows


RULE_TABLE_SCHEMA = "config_name string, rule_seq int, " + ", ".join(
    f"segment{i}_lo string, segment{i}_hi string, segment{i}_exclude string" for i in SEGMENTS)


def describe_rules(rules: DataFrame) -> DataFrame:
    """Per config and segment, ``name(from-to-exclude)`` of each rule in rule order.

    ``rules`` has ``RULE_TABLE_SCHEMA``.  Unset parts are empty; segments no
    rule constrains are omitted.  Each config's rules are a small bounded group.
    """
    parts = []
    for i in SEGMENTS:
        lo, hi, ex = (F.col(f"segment{i}_{k}") for k in ("lo", "hi", "exclude"))
        text = F.concat(F.coalesce(F.col("rule_name"), F.col("rule_seq").cast("string")),
                        F.lit("("), F.coalesce(lo, F.lit("")), F.lit("-"),
                        F.coalesce(hi, F.lit("")), F.lit("-"), F.coalesce(ex, F.lit("")),
                        F.lit(")"))
        parts.append(F.when(lo.isNotNull() | hi.isNotNull() | ex.isNotNull(),
                            F.struct(F.lit(i).alias("segment_num"), text.alias("text"))))
    base = rules if "rule_name" in rules.columns else rules.withColumn(
        "rule_name", F.lit(None).cast("string"))
    exploded = base.select("config_name", "rule_seq",
                           F.explode(F.array_compact(F.array(*parts))).alias("p"))
    grouped = exploded.groupBy("config_name", F.col("p.segment_num").alias("segment_num")).agg(
        F.sort_array(F.collect_list(F.struct("rule_seq", F.col("p.text").alias("text"))))
        .alias("_items"))
    return grouped.select("config_name", "segment_num",
                          F.array_join(F.transform("_items", lambda x: x["text"]), ",")
                          .alias("rules"))
