"""Saved extract configurations.

A configuration names one extract run: its type, ledger, period (by name or by
a cutoff in days), global currency, output mode, scope rules, displayed
segments and extra columns.  In code it is a frozen dataclass; saved
configurations stored as tables are gathered into one record per config with
``gather_saved_configs``.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Optional

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENTS = tuple(range(1, 10))


@dataclass(frozen=True)
class SegmentRange:
    """Bounds and exclusions of one segment in a scope rule (all optional)."""

    lo: Optional[str] = None
    hi: Optional[str] = None
    exclude: Optional[str] = None


@dataclass(frozen=True)
class ScopeRule:
    """One account selection rule: every listed segment must pass."""

    name: str = "all"
    segments: tuple[tuple[int, SegmentRange], ...] = ()

    @staticmethod
    def of(name: str = "all", **ranges: SegmentRange) -> "ScopeRule":
        """``ScopeRule.of('r1', segment1=SegmentRange('01', '03'))``."""
        pairs = []
        for key, rng in ranges.items():
            pos = int(key.replace("segment", ""))
            if pos not in SEGMENTS:
                raise ValueError(f"no segment {key}")
            pairs.append((pos, rng))
        return ScopeRule(name, tuple(sorted(pairs)))

    def range_of(self, pos: int) -> SegmentRange:
        for p, rng in self.segments:
            if p == pos:
                return rng
        return SegmentRange()


#: The rule that selects every account of a chart.
OPEN_RULE = ScopeRule("all")


@dataclass(frozen=True)
class Selection:
    """One output column of the layout.

    ``source`` is ``segment1`` .. ``segment9`` or ``natural_account`` for a
    segment; anything else with ``text`` set is a constant column.
    """

    position: int
    source: str
    label: str
    strip_zeros: bool = False
    strip_special: bool = False
    text: Optional[str] = None

    @property
    def is_constant(self) -> bool:
        return self.text is not None


#: Default layout of the account extracts: segment 1 and the natural account.
DEFAULT_SELECTION = (
    Selection(1, "segment1", "segment1"),
    Selection(2, "natural_account", "natural_account"),
)


@dataclass(frozen=True)
class ExtractConfig:
    """A saved extract run."""

    code: str = "DEFAULT"
    extract_type: str = "GLBALS"
    ledger_id: Optional[int] = None
    period_name: Optional[str] = None
    cutoff_days: Optional[int] = None
    global_currency: Optional[str] = "USD"
    rules: tuple[ScopeRule, ...] = (OPEN_RULE,)
    balance_sheet_only: bool = False
    selection: tuple[Selection, ...] = DEFAULT_SELECTION
    extras: tuple[str, ...] = ()
    show_ledger: bool = False
    show_period_end: bool = False
    #: Name of the table that describes natural accounts instead of their value set.
    value_table: Optional[str] = None

    def with_(self, **changes) -> "ExtractConfig":
        return replace(self, **changes)

    def ordered_selection(self) -> tuple[Selection, ...]:
        """Layout columns by numeric position (2 before 10)."""
        return tuple(sorted(self.selection, key=lambda s: int(s.position)))


def gather_saved_configs(configs: DataFrame, rules: DataFrame, selections: DataFrame,
                         extras: DataFrame) -> DataFrame:
    """One record per config with its ordered child rows.

    ``rules`` rows carry ``config_id, rule_seq, rule_name`` and ``segment<i>_lo``,
    ``segment<i>_hi``, ``segment<i>_exclude`` for i in 1..9; ``selections`` rows
    ``config_id, position, source, label, strip_zeros, strip_special, text``;
    ``extras`` rows ``config_id, position, column_name``.  Children are grouped
    per config (one shuffle each, partial aggregation on the map side) and
    ordered numerically inside the record; the config table is then joined to
    the three grouped sides on ``config_id``.
    """
    seg_structs = [
        F.struct(F.lit(i).alias("segment"), F.col(f"segment{i}_lo").alias("lo"),
                 F.col(f"segment{i}_hi").alias("hi"),
                 F.col(f"segment{i}_exclude").alias("exclude"))
        for i in SEGMENTS
    ]
    rule_rows = rules.select(
        "config_id",
        F.struct(F.col("rule_seq").cast("int").alias("seq"), F.col("rule_name").alias("name"),
                 F.array(*seg_structs).alias("segments")).alias("rule"))
    grouped_rules = rule_rows.groupBy("config_id").agg(
        F.sort_array(F.collect_list("rule")).alias("rules"))
    grouped_sel = selections.select(
        "config_id",
        F.struct(F.col("position").cast("int").alias("position"), "source", "label",
                 "strip_zeros", "strip_special", "text").alias("sel")
    ).groupBy("config_id").agg(F.sort_array(F.collect_list("sel")).alias("selection"))
    grouped_extra = extras.select(
        "config_id",
        F.struct(F.col("position").cast("int").alias("position"), "column_name").alias("x")
    ).groupBy("config_id").agg(
        F.transform(F.sort_array(F.collect_list("x")), lambda x: x["column_name"]).alias("extras"))
    out = (configs.join(grouped_rules, "config_id", "left")
           .join(grouped_sel, "config_id", "left")
           .join(grouped_extra, "config_id", "left"))
    return out.select(
        *[c for c in configs.columns],
        F.coalesce("rules", F.array().cast(grouped_rules.schema["rules"].dataType)).alias("rules"),
        F.coalesce("selection", F.array().cast(grouped_sel.schema["selection"].dataType))
        .alias("selection"),
        F.coalesce("extras", F.array().cast("array<string>")).alias("extras"))
