import datetime as dt
from decimal import Decimal

import pytest

from closebooks.operators.scope import RULE_TABLE_SCHEMA, describe_rules, rule_table
from closebooks.plans.inventory import InventoryTables, inventory_balances
from closebooks.sources.configs import ExtractConfig, ScopeRule, SegmentRange
from test_subledgers import _small_tables


def _inventory(spark, duplicate_category=False):
    ts = dt.datetime
    onhand = spark.createDataFrame(
        [(10, 1, "STORES", Decimal(3), ts(2020, 1, 31, 18)),
         (10, 1, "STORES", Decimal(2), ts(2020, 1, 5)),
         (10, 1, "STORES", Decimal(7), ts(2020, 2, 1))],
        "organization_id bigint, inventory_item_id bigint, subinventory_code string, "
        "primary_transaction_quantity decimal(17,5), date_received timestamp_ntz")
    items = spark.createDataFrame([(10, 1, "Bolt")], "organization_id bigint, "
                                  "inventory_item_id bigint, description string")
    costs = spark.createDataFrame([(10, 1, 1, Decimal(4)), (10, 1, 2, Decimal(5))],
                                  "organization_id bigint, inventory_item_id bigint, "
                                  "cost_type_id bigint, item_cost decimal(20,5)")
    types = spark.createDataFrame([(1, "Frozen"), (2, "Average")],
                                  "cost_type_id bigint, cost_type string")
    cat_rows = [(10, 1, 1)] + ([(10, 1, 1)] if duplicate_category else [])
    cats = spark.createDataFrame(cat_rows, "organization_id bigint, inventory_item_id bigint, "
                                           "category_set_id bigint")
    subs = spark.createDataFrame([(10, "STORES", 500)], "organization_id bigint, "
                                 "secondary_inventory_name string, material_account bigint")
    orgs = spark.createDataFrame([(10, "M1", "Main plant", 1)],
                                 "organization_id bigint, organization_code string, "
                                 "organization_name string, set_of_books_id bigint")
    return InventoryTables(onhand, items, costs, types, cats, subs, orgs)


def test_inventory_value_per_cost_type(spark):
    t = _small_tables(spark)
    rows = inventory_balances(t, _inventory(spark), (1, 99),
                              ExtractConfig(period_name="Jan-20")).collect()
    got = {r.costtype: r.ccy2amt for r in rows}
    assert got == {"Frozen": Decimal("20.00"), "Average": Decimal("25.00")}
    dup = inventory_balances(t, _inventory(spark, True), (1, 99),
                             ExtractConfig(period_name="Jan-20"), reference_quirks=True).collect()
    assert {r.costtype: r.ccy2amt for r in dup} == {"Frozen": Decimal("40.00"),
                                                     "Average": Decimal("50.00")}
    with pytest.raises(ValueError):
        inventory_balances(t, _inventory(spark), None)


def test_describe_rules(spark):
    r1 = ScopeRule.of("r1", segment1=SegmentRange("01", "03"),
                      segment3=SegmentRange("1000", "2999", "2990,,2100"))
    r2 = ScopeRule.of("r2", segment3=SegmentRange(None, "1000"))
    rows = spark.createDataFrame(rule_table([("c", (r1, r2))]), RULE_TABLE_SCHEMA)
    got = {r.segment_num: r.rules for r in describe_rules(rows).collect()}
    assert got == {1: "0(01-03-)", 3: "0(1000-2999-2990,,2100),1(-1000-)"}
