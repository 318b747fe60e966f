"""Inventory extract: stock on hand valued at quantity times unit cost.

On-hand rows received by the period end (the whole last day counts) are
valued at ``quantity * coalesce(item_cost, 0)`` for each cost type of the
item, and booked to the subinventory's material account.  The grain is the
account, item, organisation, cost type, category set and unit cost, so
without a cost-type or category-set filter stock appears once per cost type
and category set.  An item listed twice in one category set counts once by
default (``reference_quirks`` counts it per listing).  The organisation range
is required; item range, category set and cost type are optional.

The inputs are the ERP's on-hand, item, cost, cost-type, category,
subinventory and organisation tables, passed as DataFrames.  Item and cost
tables are joined on the composite (organisation, item) key; the
subinventory on (organisation, subinventory).  Values keep ten decimal places
until they are converted, then round to three and to cents.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebooks.functions.predicates import optional_eq, optional_range, up_to_day
from closebooks.plans.common import AMOUNT, scoped_accounts
from closebooks.plans.context import ok_context, run_context
from closebooks.sources.configs import ExtractConfig

VALUE = "decimal(24,10)"


@dataclass(frozen=True)
class InventoryTables:
    """The inventory inputs: one DataFrame per ERP table."""

    onhand: DataFrame         # organization_id, inventory_item_id, subinventory_code,
                              # primary_transaction_quantity, date_received
    items: DataFrame          # organization_id, inventory_item_id, description
    item_costs: DataFrame     # organization_id, inventory_item_id, cost_type_id, item_cost
    cost_types: DataFrame     # cost_type_id, cost_type
    item_categories: DataFrame  # organization_id, inventory_item_id, category_set_id
    subinventories: DataFrame   # organization_id, secondary_inventory_name, material_account
    organizations: DataFrame    # organization_id, organization_code, organization_name,
                                # set_of_books_id


def load_inventory(spark: SparkSession, location: str) -> InventoryTables:
    """The inventory inputs from a folder of the stock module's exports.

    ``inv_items`` lists each item's costs and categories, and
    ``inv_subinventories`` carries the organisation's columns.
    """
    onhand, items, subinventories = (
        spark.read.parquet(f"{location.rstrip('/')}/inv_{name}.parquet")
        for name in ("onhand_quantities", "items", "subinventories"))
    key = ["organization_id", "inventory_item_id"]
    costs = items.select(*key, F.inline("costs")).withColumnRenamed("cost_type", "cost_type_id")
    return InventoryTables(
        onhand=onhand, items=items.select(*key, "description"), item_costs=costs,
        cost_types=costs.select("cost_type_id", F.col("cost_type_id").alias("cost_type")).distinct(),
        item_categories=items.select(*key, F.inline("categories")),
        subinventories=subinventories.select("organization_id", "secondary_inventory_name",
                                             "material_account"),
        organizations=subinventories.select("organization_id", "organization_code",
                                            "organization_name", "set_of_books_id").distinct())


INVENTORY_COLUMNS = ["ledger_id", "period_name", "segment1", "natural_account",
                     "orgid", "orgcode", "orgdescription", "costtype", "categoryset", "item",
                     "unitcost", "accountdescription", "ccy1", "ccy1amt", "ccy2", "ccy2amt",
                     "ccy3", "ccy3amt"]


def inventory_balances(tables, inv: InventoryTables, org_range: tuple,
                       config: ExtractConfig = ExtractConfig(), item_range: tuple | None = None,
                       category_set_id: int | None = None, cost_type: str | None = None,
                       reference_quirks: bool = False) -> DataFrame:
    """Inventory value per account, item, organisation, cost type and category set."""
    if org_range is None or len(org_range) != 2:
        raise ValueError("an organisation range (lo, hi) is required")
    ctx = ok_context(run_context(tables.gl_ledgers, tables.gl_periods, tables.gl_daily_rates,
                                 config.global_currency))
    if config.period_name is not None:
        ctx = ctx.filter(F.col("period_name") == F.lit(config.period_name))
    if config.ledger_id is not None:
        ctx = ctx.filter(F.col("ledger_id") == F.lit(config.ledger_id))
    orgs = (inv.organizations.filter(optional_range("organization_id", *org_range))
            .withColumnRenamed("set_of_books_id", "ledger_id"))
    onhand = inv.onhand.join(orgs, "organization_id")
    if item_range is not None:
        onhand = onhand.filter(optional_range("inventory_item_id", *item_range))
    onhand = onhand.join(ctx.select("ledger_id", "period_name", "end_date",
                                    "chart_of_accounts_id", "global_currency",
                                    "local_currency", "rate"), "ledger_id")
    onhand = onhand.filter(up_to_day("date_received", F.col("end_date")))
    costs = inv.item_costs.join(inv.cost_types, "cost_type_id")
    if cost_type is not None:
        costs = costs.filter(optional_eq("cost_type", cost_type))
    cats = inv.item_categories.select("organization_id", "inventory_item_id", "category_set_id")
    if category_set_id is not None:
        cats = cats.filter(optional_eq("category_set_id", category_set_id))
    if not reference_quirks:
        cats = cats.distinct()
    sub = inv.subinventories.select("organization_id",
                                    F.col("secondary_inventory_name").alias("subinventory_code"),
                                    F.col("material_account").alias("code_combination_id"))
    accounts = scoped_accounts(tables, config, enabled_only=False, typed_only=False).select(
        "code_combination_id", "chart_of_accounts_id", "segment1", "natural_account",
        "accountdescription")
    rows = (onhand.join(inv.items.select("organization_id", "inventory_item_id"),
                        ["organization_id", "inventory_item_id"])
            .join(costs, ["organization_id", "inventory_item_id"])
            .join(cats, ["organization_id", "inventory_item_id"])
            .join(sub, ["organization_id", "subinventory_code"])
            .join(accounts, ["code_combination_id", "chart_of_accounts_id"]))
    value = (F.col("primary_transaction_quantity")
             * F.coalesce(F.col("item_cost"), F.lit(0))).cast(VALUE)
    grain = ["ledger_id", "period_name", "code_combination_id", "segment1", "natural_account",
             "accountdescription", "organization_id", "organization_code", "organization_name",
             "cost_type", "category_set_id", "inventory_item_id", "item_cost",
             "global_currency", "local_currency", "rate"]
    g = rows.groupBy(*grain).agg(F.sum(value).alias("local"))
    local = F.col("local")
    ccy1 = F.round(F.round(local.cast("decimal(24,10)") * F.col("rate").cast("decimal(20,12)"), 3),
                   2).cast(AMOUNT)
    return g.select(
        "ledger_id", "period_name", "segment1", "natural_account",
        F.col("organization_id").alias("orgid"), F.col("organization_code").alias("orgcode"),
        F.col("organization_name").alias("orgdescription"), F.col("cost_type").alias("costtype"),
        F.col("category_set_id").alias("categoryset"), F.col("inventory_item_id").alias("item"),
        F.col("item_cost").alias("unitcost"), "accountdescription",
        F.col("global_currency").alias("ccy1"), ccy1.alias("ccy1amt"),
        F.col("local_currency").alias("ccy2"), F.round(local, 2).cast(AMOUNT).alias("ccy2amt"),
        F.col("local_currency").alias("ccy3"), F.round(local, 2).cast(AMOUNT).alias("ccy3amt"))
