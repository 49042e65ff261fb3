"""Data-quality rules over the order-fulfilment tables.

A rule is a named violation predicate on one table. Rules of the same table
are evaluated together: reference lookups are left joins against the
distinct non-null keys of the dimension (no fan-out), and every rule becomes
one ``count_if`` in a single aggregate, so each table is scanned once however
many rules it has. The per-table results are unpivoted to one row per rule
(check_name, table_name, violations, passed) and unioned.

A condition that cannot be decided because of a null is a violation, and
every row counts, repeated rows included. A failing rule never stops the
others. Rules of an absent stock table are skipped, not failed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.metrics import count_if
from orderlens.sources.schemas import STOCK_TABLES

REPORT_COLUMNS = ["check_name", "table_name", "violations", "passed"]


@dataclass(frozen=True)
class Reference:
    """Value of ``column`` must be among the non-null values of ``dim.key``."""
    column: str
    dim: str
    key: str


@dataclass(frozen=True)
class Rule:
    name: str
    table: str
    group: str
    violation: Callable[[], Column] | None = None
    references: tuple[Reference, ...] = field(default_factory=tuple)
    kind: str = "row"  # "row", "non_empty", "uniform"
    uniform_keys: tuple[str, ...] = ()
    uniform_column: str = ""


def _fails(cond: Column) -> Column:
    """A row violates when its condition is false or undecidable (null)."""
    return ~F.coalesce(cond, F.lit(False))


def _in(column: str, values) -> Callable[[], Column]:
    return lambda: _fails(F.col(column).isin(list(values)))


def _col(name: str) -> Column:
    return F.col(name)


# Allowed values of the coded columns, compared exactly.
CANCELLED_FLAGS = ("YES", "NO")
ORDER_TYPES = ("Standard", "Return", "Free Goods", "Sample", "Intercompany")
PERIODS = ("AM", "PM")
RISK_TIERS = ("Low", "Medium", "High", "Critical")
STATUSES = ("Green", "Yellow", "Red", "Red-Black")

TOLERANCE = 1e-6
CASES_TOLERANCE = 1e-2


def _late_flag() -> Column:
    shipped = _col("FST_ACTL_SHIP_DT").isNotNull()
    agrees = (_col("LATE_FL_MAD_IND") == "YES") == (_col("FST_ACTL_SHIP_DT") > _col("FST_PLAN_GI_DT"))
    return shipped & _fails(agrees)


def _cancel_reason() -> Column:
    cancelled = F.coalesce(_col("CANCELLED_FL") == "YES", F.lit(False))
    has_reason = _col("CANCELLED_RSN_CD").isNotNull()
    return (has_reason & ~cancelled) | (cancelled & ~has_reason)


def _report_week() -> Column:
    return F.coalesce(_col("HORIZON_OFFSET") == 0, F.lit(False)) & _fails(
        _col("REPORT_WEEK") == _col("WEEK_START_DATE"))


def _atp_cases() -> Column:
    implied = F.try_divide(_col("atp_eaches"), _col("_pack"))
    return _fails(F.abs(_col("atp_cases") - implied) < CASES_TOLERANCE)


RULES: tuple[Rule, ...] = (
    # non-empty fact tables
    *(Rule(f"{t}_has_rows", t, "non_empty", kind="non_empty") for t in
      ("shipments", "historical", "allocation", "vulnerability", "atp_snapshot", "inbound_schedule")),
    # references to dimensions
    Rule("shipments_material", "shipments", "references",
         references=(Reference("Material", "dim_product", "material"),)),
    Rule("historical_matl_desc", "historical", "references",
         references=(Reference("MATL_DESC", "dim_product", "material_desc"),)),
    Rule("historical_material", "historical", "references",
         references=(Reference("MATERIAL", "dim_product", "material"),)),
    Rule("allocation_parent", "allocation", "references",
         references=(Reference("PARENT_CODE", "dim_product", "material_parent_cd"),)),
    Rule("allocation_customer_group", "allocation", "references",
         references=(Reference("CUSTOMER_GROUP", "dim_customer", "cust_seg_cd"),)),
    Rule("vulnerability_material", "vulnerability", "references",
         references=(Reference("MATERIAL", "dim_product", "material"),)),
    Rule("atp_snapshot_material_dc", "atp_snapshot", "references",
         references=(Reference("material", "dim_product", "material"), Reference("dc", "dim_location", "plnt_cd"))),
    Rule("inbound_schedule_material_dc", "inbound_schedule", "references",
         references=(Reference("material", "dim_product", "material"), Reference("dc", "dim_location", "plnt_cd"))),
    # required order of quantities and dates
    Rule("shipments_confirmed_le_ordered", "shipments", "ordered",
         lambda: _fails(_col("Confirmed_Qty") <= _col("Order_Quantity") + TOLERANCE)),
    Rule("shipments_date_order", "shipments", "ordered",
         lambda: _fails((_col("Created_on") <= _col("MAD_Date")) & (_col("MAD_Date") <= _col("GI_Date")))),
    Rule("historical_gi_after_order", "historical", "ordered",
         lambda: _fails(_col("FST_PLAN_GI_DT") >= _col("ORDR_MATL_ALLOC_DT"))),
    Rule("historical_delivered_le_ordered", "historical", "ordered",
         lambda: _fails(_col("DELV_QTY") <= _col("ORDR_QTY") + TOLERANCE)),
    Rule("historical_value_le_ordered", "historical", "ordered",
         lambda: _fails(_col("DELV_VAL") <= _col("ORDR_VAL") + TOLERANCE)),
    # arithmetic identities
    Rule("historical_cut_identity", "historical", "identities",
         lambda: _fails(F.abs(_col("ORDR_QTY") - _col("DELV_QTY") - _col("CUT_QTY")) < TOLERANCE)),
    Rule("atp_cases_identity", "atp_snapshot", "identities", _atp_cases),
    # rules within a scope
    Rule("historical_late_flag", "historical", "conditional", _late_flag),
    Rule("historical_cancel_reason", "historical", "conditional", _cancel_reason),
    Rule("vulnerability_report_week", "vulnerability", "conditional", _report_week),
    # code domains
    Rule("historical_cancelled_flag", "historical", "domains", _in("CANCELLED_FL", CANCELLED_FLAGS)),
    Rule("historical_order_type", "historical", "domains", _in("ORDR_TYPE_DESC", ORDER_TYPES)),
    Rule("allocation_period", "allocation", "domains", _in("PERIOD", PERIODS)),
    Rule("vulnerability_risk_tier", "vulnerability", "domains", _in("RISK_TIER", RISK_TIERS)),
    Rule("vulnerability_status", "vulnerability", "domains", _in("STATUS", STATUSES)),
    # ranges
    Rule("allocation_remaining", "allocation", "ranges", lambda: _fails(_col("REMAINING_QTY") >= 0)),
    Rule("allocation_pct_consumed", "allocation", "ranges", lambda: _fails(_col("PCT_CONSUMED").between(0, 250))),
    Rule("vulnerability_offset", "vulnerability", "ranges", lambda: _fails(_col("HORIZON_OFFSET") >= 0)),
    Rule("inbound_qty", "inbound_schedule", "ranges", lambda: _fails(_col("inbound_qty_cases") >= 0)),
    # one allocation status per parent, day and period
    Rule("allocation_status_uniform", "allocation", "uniform", kind="uniform",
         uniform_keys=("PARENT_CODE", "CALENDAR_DT", "PERIOD"), uniform_column="ALLOC_STATUS"),
)

GROUPS = ("non_empty", "references", "ordered", "identities", "conditional", "domains", "ranges", "uniform")


def rules_of(*groups: str) -> tuple[Rule, ...]:
    return tuple(r for r in RULES if r.group in groups)


def _with_references(fact: DataFrame, rules, tables: Mapping[str, DataFrame]) -> tuple[DataFrame, dict]:
    """Left-join each referenced key set once; returns the frame and a flag column per reference."""
    flags: dict[Reference, str] = {}
    for rule in rules:
        for ref in rule.references:
            if ref in flags:
                continue
            i = len(flags)
            key, flag = f"_ref_key_{i}", f"_ref_hit_{i}"
            keys = (tables[ref.dim].select(F.col(ref.key).alias(key)).where(F.col(key).isNotNull())
                    .distinct().withColumn(flag, F.lit(True)))
            fact = fact.join(keys, fact[ref.column] == keys[key], "left").drop(key)
            flags[ref] = flag
    return fact, flags


def _with_lookups(df: DataFrame, rules, tables: Mapping[str, DataFrame]) -> tuple[DataFrame, dict[str, Column]]:
    """``df`` with the looked-up columns that its row rules need, and each rule's violation by name."""
    frame = df
    if any(r.name == "atp_cases_identity" for r in rules):
        packs = tables["dim_product"].select(F.col("material").alias("_pack_material"),
                                             F.col("case_pack_size").alias("_pack"))
        packs = packs.groupBy("_pack_material").agg(F.max("_pack").alias("_pack"))
        frame = frame.join(packs, frame["material"] == packs["_pack_material"], "left")
    frame, flags = _with_references(frame, rules, tables)
    broken = {}
    for rule in rules:
        if rule.references:
            broken[rule.name] = reduce(Column.__or__, [F.col(flags[ref]).isNull() for ref in rule.references])
        elif rule.violation:
            broken[rule.name] = rule.violation()
    return frame, broken


def _mixed_groups(df: DataFrame, rule: Rule) -> DataFrame:
    """The groups of a uniform rule with whether they hold more than one value, null counting as a value."""
    value = F.coalesce(F.col(rule.uniform_column), F.lit("\u0000<null>"))
    return df.groupBy(*rule.uniform_keys).agg((F.min(value) != F.max(value)).alias("_mixed"))


def _table_report(table: str, df: DataFrame, rules, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
    row_rules = [r for r in rules if r.kind in ("row", "non_empty")]
    uniform_rules = [r for r in rules if r.kind == "uniform"]
    parts: list[DataFrame] = []
    if row_rules:
        frame, broken = _with_lookups(df, row_rules, tables)
        measures = [(F.when(F.count(F.lit(1)) == 0, F.lit(1)).otherwise(F.lit(0)) if rule.kind == "non_empty"
                     else count_if(broken[rule.name])).cast("bigint").alias(rule.name) for rule in row_rules]
        agg = frame.agg(*measures)
        names = [r.name for r in row_rules]
        parts.append(agg.unpivot([], names, "check_name", "violations")
                     .select("check_name", F.lit(table).alias("table_name"), "violations"))
    for rule in uniform_rules:
        parts.append(_mixed_groups(df, rule).agg(count_if(F.col("_mixed")).cast("bigint").alias("violations"))
                     .select(F.lit(rule.name).alias("check_name"), F.lit(table).alias("table_name"),
                             "violations"))
    return parts


def with_broken_checks(tables: Mapping[str, DataFrame], table: str) -> DataFrame:
    """The rows of a table with ``broken_checks``: the names of the rules each breaks, ascending, joined by commas.

    A clean row has the empty string. Every row of a group that breaks a uniform rule breaks it.
    """
    df, rules = tables[table], [r for r in RULES if r.table == table]
    frame, broken = _with_lookups(df, [r for r in rules if r.kind == "row"], tables)
    for i, rule in enumerate(r for r in rules if r.kind == "uniform"):
        keys = {key: f"_group_{i}_{key}" for key in rule.uniform_keys}
        mixed = _mixed_groups(df, rule).where("_mixed").withColumnsRenamed({**keys, "_mixed": f"_mixed_{i}"})
        frame = frame.join(mixed, [frame[key].eqNullSafe(mixed[name]) for key, name in keys.items()], "left")
        broken[rule.name] = F.col(f"_mixed_{i}").isNotNull()
    names = F.concat_ws(",", *[F.when(broken[name], F.lit(name)) for name in sorted(broken)])
    return frame.select(*[df[c] for c in df.columns], names.alias("broken_checks"))


def run_checks(tables: Mapping[str, DataFrame], rules=RULES) -> DataFrame:
    """Evaluate ``rules`` over ``tables``: one row per rule that applies.

    Rules of an absent stock table are skipped; any other missing table is an error.
    """
    order = {r.name: i for i, r in enumerate(RULES)}
    by_table: dict[str, list[Rule]] = {}
    for rule in rules:
        needed = {rule.table} | {ref.dim for ref in rule.references}
        if rule.name == "atp_cases_identity":
            needed.add("dim_product")
        absent = [t for t in needed if tables.get(t) is None]
        if absent:
            if all(t in STOCK_TABLES for t in absent):
                continue
            raise KeyError(f"rule {rule.name} needs absent tables {absent}")
        by_table.setdefault(rule.table, []).append(rule)
    parts: list[DataFrame] = []
    for table, table_rules in by_table.items():
        parts += _table_report(table, tables[table], table_rules, tables)
    if not parts:
        raise ValueError("no rule applies to the given tables")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    rank = F.create_map(*[x for name, i in order.items() for x in (F.lit(name), F.lit(i))])
    return (out.withColumn("passed", F.col("violations") == 0)
            .orderBy(rank[F.col("check_name")])
            .select(*REPORT_COLUMNS))


def check_non_empty(tables) -> DataFrame:
    return run_checks(tables, rules_of("non_empty"))


def check_references(tables) -> DataFrame:
    return run_checks(tables, rules_of("references"))


def check_ordered(tables) -> DataFrame:
    return run_checks(tables, rules_of("ordered"))


def check_identities(tables) -> DataFrame:
    return run_checks(tables, rules_of("identities"))


def check_conditional_rules(tables) -> DataFrame:
    return run_checks(tables, rules_of("conditional"))


def check_domains(tables) -> DataFrame:
    return run_checks(tables, rules_of("domains"))


def check_ranges(tables) -> DataFrame:
    return run_checks(tables, rules_of("ranges"))


def check_uniform_status(tables) -> DataFrame:
    return run_checks(tables, rules_of("uniform"))


def quality_report(tables) -> DataFrame:
    """Every rule of every group in one job: 34 rows when both stock tables are present."""
    return run_checks(tables, RULES)


def overall_passed(report: DataFrame) -> bool:
    """Whether every rule passed: the gate that decides whether publishing may go ahead."""
    return bool(report.agg(F.coalesce(F.bool_and("passed"), F.lit(True))).first()[0])


# DuckDB statements of every rule: (check_name, table_name, statement giving one ``violations`` value).
_REF = ("(SELECT count(*) FROM {t} f WHERE f.{c} IS NULL OR f.{c} NOT IN "
        "(SELECT {k} FROM {d} WHERE {k} IS NOT NULL))")
_REF2 = ("(SELECT count(*) FROM {t} f WHERE f.material IS NULL OR f.dc IS NULL "
         "OR f.material NOT IN (SELECT material FROM dim_product WHERE material IS NOT NULL) "
         "OR f.dc NOT IN (SELECT plnt_cd FROM dim_location WHERE plnt_cd IS NOT NULL))")


def _cnt(table: str, cond: str) -> str:
    return f"(SELECT count(*) FROM {table} WHERE NOT coalesce({cond}, false))"


RULE_SQL = (
    *((f"{t}_has_rows", t, f"(SELECT CASE WHEN count(*) = 0 THEN 1 ELSE 0 END FROM {t})") for t in
      ("shipments", "historical", "allocation", "vulnerability", "atp_snapshot", "inbound_schedule")),
    ("shipments_material", "shipments", _REF.format(t="shipments", c="Material", d="dim_product", k="material")),
    ("historical_matl_desc", "historical",
     _REF.format(t="historical", c="MATL_DESC", d="dim_product", k="material_desc")),
    ("historical_material", "historical", _REF.format(t="historical", c="MATERIAL", d="dim_product", k="material")),
    ("allocation_parent", "allocation",
     _REF.format(t="allocation", c="PARENT_CODE", d="dim_product", k="material_parent_cd")),
    ("allocation_customer_group", "allocation",
     _REF.format(t="allocation", c="CUSTOMER_GROUP", d="dim_customer", k="cust_seg_cd")),
    ("vulnerability_material", "vulnerability",
     _REF.format(t="vulnerability", c="MATERIAL", d="dim_product", k="material")),
    ("atp_snapshot_material_dc", "atp_snapshot", _REF2.format(t="atp_snapshot")),
    ("inbound_schedule_material_dc", "inbound_schedule", _REF2.format(t="inbound_schedule")),
    ("shipments_confirmed_le_ordered", "shipments", _cnt("shipments", "Confirmed_Qty <= Order_Quantity + 1e-6")),
    ("shipments_date_order", "shipments", _cnt("shipments", "Created_on <= MAD_Date AND MAD_Date <= GI_Date")),
    ("historical_gi_after_order", "historical", _cnt("historical", "FST_PLAN_GI_DT >= ORDR_MATL_ALLOC_DT")),
    ("historical_delivered_le_ordered", "historical", _cnt("historical", "DELV_QTY <= ORDR_QTY + 1e-6")),
    ("historical_value_le_ordered", "historical", _cnt("historical", "DELV_VAL <= ORDR_VAL + 1e-6")),
    ("historical_cut_identity", "historical", _cnt("historical", "abs(ORDR_QTY - DELV_QTY - CUT_QTY) < 1e-6")),
    ("atp_cases_identity", "atp_snapshot",
     "(SELECT count(*) FROM atp_snapshot a LEFT JOIN (SELECT material, max(case_pack_size) AS pack "
     "FROM dim_product GROUP BY material) d ON d.material = a.material "
     "WHERE NOT coalesce(abs(a.atp_cases - a.atp_eaches / nullif(d.pack, 0)) < 0.01, false))"),
    ("historical_late_flag", "historical",
     "(SELECT count(*) FROM historical WHERE FST_ACTL_SHIP_DT IS NOT NULL AND NOT coalesce("
     "(LATE_FL_MAD_IND = 'YES') = (FST_ACTL_SHIP_DT > FST_PLAN_GI_DT), false))"),
    ("historical_cancel_reason", "historical",
     "(SELECT count(*) FROM historical WHERE (CANCELLED_RSN_CD IS NOT NULL AND NOT coalesce(CANCELLED_FL = 'YES', "
     "false)) OR (coalesce(CANCELLED_FL = 'YES', false) AND CANCELLED_RSN_CD IS NULL))"),
    ("vulnerability_report_week", "vulnerability",
     "(SELECT count(*) FROM vulnerability WHERE HORIZON_OFFSET = 0 AND NOT coalesce(REPORT_WEEK = WEEK_START_DATE, "
     "false))"),
    ("historical_cancelled_flag", "historical", _cnt("historical", "CANCELLED_FL IN ('YES', 'NO')")),
    ("historical_order_type", "historical",
     _cnt("historical", "ORDR_TYPE_DESC IN ('Standard', 'Return', 'Free Goods', 'Sample', 'Intercompany')")),
    ("allocation_period", "allocation", _cnt("allocation", "PERIOD IN ('AM', 'PM')")),
    ("vulnerability_risk_tier", "vulnerability",
     _cnt("vulnerability", "RISK_TIER IN ('Low', 'Medium', 'High', 'Critical')")),
    ("vulnerability_status", "vulnerability",
     _cnt("vulnerability", "STATUS IN ('Green', 'Yellow', 'Red', 'Red-Black')")),
    ("allocation_remaining", "allocation", _cnt("allocation", "REMAINING_QTY >= 0")),
    ("allocation_pct_consumed", "allocation", _cnt("allocation", "PCT_CONSUMED BETWEEN 0 AND 250")),
    ("vulnerability_offset", "vulnerability", _cnt("vulnerability", "HORIZON_OFFSET >= 0")),
    ("inbound_qty", "inbound_schedule", _cnt("inbound_schedule", "inbound_qty_cases >= 0")),
    ("allocation_status_uniform", "allocation",
     "(SELECT count(*) FROM (SELECT PARENT_CODE, CALENDAR_DT, PERIOD FROM allocation "
     "GROUP BY PARENT_CODE, CALENDAR_DT, PERIOD HAVING count(DISTINCT coalesce(ALLOC_STATUS, chr(0))) > 1))"),
)


def rules_sql(*groups: str) -> str:
    """DuckDB statement producing the report rows of the rules in ``groups`` (all when empty)."""
    wanted = {r.name for r in RULES if not groups or r.group in groups}
    selects = [
        f"SELECT {i} AS pos, '{name}' AS check_name, '{table}' AS table_name, CAST({stmt} AS BIGINT) AS violations"
        for i, (name, table, stmt) in enumerate(RULE_SQL) if name in wanted
    ]
    return ("SELECT check_name, table_name, violations, violations = 0 AS passed FROM (\n"
            + "\nUNION ALL\n".join(selects) + "\n) ORDER BY pos")


CHECK_NON_EMPTY_SQL = rules_sql("non_empty")
CHECK_REFERENCES_SQL = rules_sql("references")
CHECK_ORDERED_SQL = rules_sql("ordered")
CHECK_IDENTITIES_SQL = rules_sql("identities")
CHECK_CONDITIONAL_RULES_SQL = rules_sql("conditional")
CHECK_DOMAINS_SQL = rules_sql("domains")
CHECK_RANGES_SQL = rules_sql("ranges")
CHECK_UNIFORM_STATUS_SQL = rules_sql("uniform")
QUALITY_REPORT_SQL = rules_sql()
