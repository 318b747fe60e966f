import random
from closebooks.operators.scope import account_scope
from closebooks.sources.configs import OPEN_RULE, ScopeRule, SegmentRange

COLS = ", ".join(f"segment{i} string" for i in range(1, 10))


def accounts(spark):
    rows = [(1, "01", "1000", "A"), (2, "01", "1500", "A"), (3, "01", "4000", "R"),
            (4, "02", "1000", "A"), (5, "01", None, "L"), (6, "01", "15", "A")]
    data = [(i, 101, s1, s2, None, None, None, None, None, None, None, t, "Y")
            for i, s1, s2, t in rows]
    return spark.createDataFrame(
        data, f"code_combination_id bigint, chart_of_accounts_id bigint, {COLS}, "
              "account_type string, enabled_flag string")


R1 = ScopeRule.of("r1", segment1=SegmentRange("01", "01"),
                  segment2=SegmentRange("1000", "1999", "1500"))
R2 = ScopeRule.of("r2", segment2=SegmentRange(None, "1000"))


def ids(df):
    return sorted(r.code_combination_id for r in df.select("code_combination_id").collect())


def test_scope_rules(spark):
    acc = accounts(spark)
    assert ids(account_scope(acc, (R1,))) == [1, 6]
    assert ids(account_scope(acc, (R2,))) == [1, 4, 5]
    assert ids(account_scope(acc, (R1, R2))) == [1, 4, 5, 6]
    assert ids(account_scope(acc, (OPEN_RULE,), balance_sheet_only=True)) == [1, 2, 4, 5, 6]
    assert ids(account_scope(acc, ())) == []


def test_exclusion_tokens_are_not_trimmed(spark):
    acc = accounts(spark)
    rule = ScopeRule.of("x", segment2=SegmentRange(None, None, ",,1500, 1000"))
    assert ids(account_scope(acc, (rule,))) == [1, 3, 4, 5, 6]
    only_commas = ScopeRule.of("y", segment2=SegmentRange(None, None, ",,,"))
    assert ids(account_scope(acc, (only_commas,))) == [1, 2, 3, 4, 5, 6]
