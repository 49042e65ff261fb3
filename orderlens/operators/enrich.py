"""Enrichment and derived measures on order lines, stock and dimensions.

Lookups join a fact to a dimension on its key; a dimension that may list a key
more than once is first reduced to one row per key, so lookups never multiply
fact rows. Joins are plain equi-joins: Spark broadcasts a side when its size
statistics are under the broadcast threshold and adaptive execution re-plans
from the measured shuffle sizes, otherwise it shuffles both sides on the key.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import codes, labels
from orderlens.functions.periods import week_start
from orderlens.operators.calendar import distribution_centers


# ------------------------------------------------------------ fiscal labels

LABEL_COLUMNS = (
    ("MAD_FISC_YR_WK_NUM", "ORDR_MATL_ALLOC_DT", "week"),
    ("MAD_FISC_YR_NBR", "ORDR_MATL_ALLOC_DT", "year"),
    ("MAD_FISC_YR_MO_NUM", "ORDR_MATL_ALLOC_DT", "month"),
    ("PGI_FISC_YR_WK_NUM", "FST_PLAN_GI_DT", "week"),
    ("PGI_FISC_YR_NBR", "FST_PLAN_GI_DT", "year"),
    ("PGI_FISC_YR_MO_NUM", "FST_PLAN_GI_DT", "month"),
)


def _expected_label(date_col: str, kind: str):
    if kind == "week":
        return labels.yr_wk_label(date_col)
    if kind == "year":
        return labels.iso_year(date_col).cast("string")
    return labels.yr_mo_label(date_col)


def fiscal_label_check(historical: DataFrame) -> DataFrame:
    """Per stored label column: lines with a date, and those whose stored label disagrees.

    Lines are first counted per distinct (dates, stored labels) combination,
    a partial-then-final aggregate whose size follows the calendar, not the
    line count; the expected labels are then formatted once per combination.
    """
    keys = ["ORDR_MATL_ALLOC_DT", "FST_PLAN_GI_DT"] + [c for c, _, _ in LABEL_COLUMNS]
    combos = historical.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    measures = []
    for column, date_col, kind in LABEL_COLUMNS:
        has_date = F.col(date_col).isNotNull()
        stored = F.col(column).cast("string")
        mismatch = has_date & (stored.isNull() | (stored != _expected_label(date_col, kind)))
        measures += [F.coalesce(F.sum(F.when(has_date, F.col("_n"))), F.lit(0)).alias(f"{column}__checked"),
                     F.coalesce(F.sum(F.when(mismatch, F.col("_n"))), F.lit(0)).alias(f"{column}__mismatched")]
    agg = combos.agg(*measures)
    rows = [F.struct(F.lit(column).alias("label_column"),
                     F.col(f"{column}__checked").cast("bigint").alias("checked_lines"),
                     F.col(f"{column}__mismatched").cast("bigint").alias("mismatched_lines"))
            for column, _, _ in LABEL_COLUMNS]
    return agg.select(F.inline(F.array(*rows)))


FISCAL_LABEL_CHECK_SQL = """
SELECT label_column, checked_lines, mismatched_lines FROM (
  SELECT 'MAD_FISC_YR_WK_NUM' AS label_column, count(ORDR_MATL_ALLOC_DT) AS checked_lines,
         count(*) FILTER (WHERE ORDR_MATL_ALLOC_DT IS NOT NULL AND (MAD_FISC_YR_WK_NUM IS NULL OR
           MAD_FISC_YR_WK_NUM <> printf('%d_wk%02d', isoyear(ORDR_MATL_ALLOC_DT), week(ORDR_MATL_ALLOC_DT))))
           AS mismatched_lines, 1 AS pos FROM historical
  UNION ALL
  SELECT 'MAD_FISC_YR_NBR', count(ORDR_MATL_ALLOC_DT),
         count(*) FILTER (WHERE ORDR_MATL_ALLOC_DT IS NOT NULL AND (MAD_FISC_YR_NBR IS NULL OR
           MAD_FISC_YR_NBR <> isoyear(ORDR_MATL_ALLOC_DT))), 2 FROM historical
  UNION ALL
  SELECT 'MAD_FISC_YR_MO_NUM', count(ORDR_MATL_ALLOC_DT),
         count(*) FILTER (WHERE ORDR_MATL_ALLOC_DT IS NOT NULL AND (MAD_FISC_YR_MO_NUM IS NULL OR
           MAD_FISC_YR_MO_NUM <> printf('%d_%02d', year(ORDR_MATL_ALLOC_DT), month(ORDR_MATL_ALLOC_DT)))), 3
  FROM historical
  UNION ALL
  SELECT 'PGI_FISC_YR_WK_NUM', count(FST_PLAN_GI_DT),
         count(*) FILTER (WHERE FST_PLAN_GI_DT IS NOT NULL AND (PGI_FISC_YR_WK_NUM IS NULL OR
           PGI_FISC_YR_WK_NUM <> printf('%d_wk%02d', isoyear(FST_PLAN_GI_DT), week(FST_PLAN_GI_DT)))), 4
  FROM historical
  UNION ALL
  SELECT 'PGI_FISC_YR_NBR', count(FST_PLAN_GI_DT),
         count(*) FILTER (WHERE FST_PLAN_GI_DT IS NOT NULL AND (PGI_FISC_YR_NBR IS NULL OR
           PGI_FISC_YR_NBR <> isoyear(FST_PLAN_GI_DT))), 5 FROM historical
  UNION ALL
  SELECT 'PGI_FISC_YR_MO_NUM', count(FST_PLAN_GI_DT),
         count(*) FILTER (WHERE FST_PLAN_GI_DT IS NOT NULL AND (PGI_FISC_YR_MO_NUM IS NULL OR
           PGI_FISC_YR_MO_NUM <> printf('%d_%02d', year(FST_PLAN_GI_DT), month(FST_PLAN_GI_DT)))), 6
  FROM historical)
ORDER BY pos
"""


# ------------------------------------------------------------------- risk

def latest_risk_per_material(vulnerability: DataFrame) -> DataFrame:
    """Each material's indicators from its own latest observed week.

    ``max_by`` over (week, score) keeps one row per material in a single
    partial-then-final aggregate, so a material with many weeks never
    gathers in one place.
    """
    picked = F.max_by(F.struct("BACKORDER_RISK_SCORE", "DAYS_OF_SUPPLY", "STATUS"),
                      F.struct("WEEK_START_DATE", "BACKORDER_RISK_SCORE"))
    return (vulnerability.where((F.col("HORIZON_OFFSET") == 0) & F.col("MATERIAL").isNotNull())
            .groupBy("MATERIAL")
            .agg(F.max("WEEK_START_DATE").alias("latest_week"), picked.alias("_v"))
            .select("MATERIAL", "latest_week", "_v.BACKORDER_RISK_SCORE", "_v.DAYS_OF_SUPPLY", "_v.STATUS"))


LATEST_RISK_PER_MATERIAL_SQL = """
SELECT MATERIAL, WEEK_START_DATE AS latest_week, BACKORDER_RISK_SCORE, DAYS_OF_SUPPLY, STATUS FROM (
  SELECT *, row_number() OVER (PARTITION BY MATERIAL ORDER BY WEEK_START_DATE DESC, BACKORDER_RISK_SCORE DESC,
                                DAYS_OF_SUPPLY DESC, STATUS DESC) AS rn
  FROM vulnerability WHERE HORIZON_OFFSET = 0 AND MATERIAL IS NOT NULL)
WHERE rn = 1
"""


def current_risk(vulnerability: DataFrame) -> DataFrame:
    """(MATERIAL, risk): BACKORDER_RISK_SCORE ÷ 100 of each material's latest observed row."""
    return latest_risk_per_material(vulnerability).select(
        "MATERIAL", (F.col("BACKORDER_RISK_SCORE") / 100.0).alias("risk"))


def lookup_or_mean(df: DataFrame, lookup: DataFrame, key: str, lookup_key: str, value: str,
                   default: float, out: str = "risk") -> DataFrame:
    """Attach ``lookup.value`` by key; a miss takes the lookup's mean, or ``default`` if it is empty.

    The mean is a scalar subquery, evaluated once on the executors.
    """
    mean = lookup.select(F.avg(value)).scalar()
    right = lookup.select(F.col(lookup_key).alias("_lk"), F.col(value).alias("_lv"))
    joined = df.join(right, df[key] == right["_lk"], "left")
    return (joined.withColumn(out, F.coalesce(F.col("_lv"), mean, F.lit(default)))
            .withColumn("matched", F.col("_lv").isNotNull())
            .drop("_lk", "_lv"))


def attach_current_risk(shipments: DataFrame, vulnerability: DataFrame, default: float = 0.15) -> DataFrame:
    """Current risk for each material on the open-order book, with a mean fallback."""
    materials = shipments.select("Material").where(F.col("Material").isNotNull()).distinct()
    return lookup_or_mean(materials, current_risk(vulnerability), "Material", "MATERIAL", "risk", default) \
        .select("Material", "risk", "matched")


ATTACH_CURRENT_RISK_SQL = """
WITH lk AS (
  SELECT MATERIAL, BACKORDER_RISK_SCORE / 100.0 AS risk FROM (
    SELECT *, row_number() OVER (PARTITION BY MATERIAL ORDER BY WEEK_START_DATE DESC, BACKORDER_RISK_SCORE DESC) rn
    FROM vulnerability WHERE HORIZON_OFFSET = 0 AND MATERIAL IS NOT NULL) WHERE rn = 1),
m AS (SELECT DISTINCT Material FROM shipments WHERE Material IS NOT NULL)
SELECT m.Material, coalesce(lk.risk, (SELECT avg(risk) FROM lk), 0.15) AS risk, lk.risk IS NOT NULL AS matched
FROM m LEFT JOIN lk ON lk.MATERIAL = m.Material
"""


def weekly_series(vulnerability: DataFrame) -> DataFrame:
    """(MATERIAL, WEEK_START_DATE, risk) of observed rows, one row per key."""
    return (vulnerability.where(F.col("HORIZON_OFFSET") == 0)
            .groupBy("MATERIAL", "WEEK_START_DATE")
            .agg(F.max(F.col("BACKORDER_RISK_SCORE") / 100.0).alias("risk")))


def attach_weekly(df: DataFrame, series: DataFrame, key: str, date_col: str, series_key: str,
                  series_week: str, value: str, default: float, out: str = "risk") -> DataFrame:
    """Join each dated row to its week's value (Monday-keyed); a miss or null takes ``default``."""
    right = series.select(F.col(series_key).alias("_sk"), F.col(series_week).alias("_sw"),
                          F.col(value).alias("_sv"))
    withweek = df.withColumn("week", week_start(date_col))
    joined = withweek.join(right, (withweek[key] == right["_sk"]) & (withweek["week"] == right["_sw"]), "left")
    return joined.withColumn(out, F.coalesce(F.col("_sv"), F.lit(default))).drop("_sk", "_sw", "_sv")


def attach_weekly_risk(historical: DataFrame, vulnerability: DataFrame, default: float = 0.15) -> DataFrame:
    """Each history line with its material's risk in its goods-issue week (row count unchanged)."""
    lines = historical.select("MATERIAL", "FST_PLAN_GI_DT")
    return attach_weekly(lines, weekly_series(vulnerability), "MATERIAL", "FST_PLAN_GI_DT", "MATERIAL",
                         "WEEK_START_DATE", "risk", default).select("MATERIAL", "FST_PLAN_GI_DT", "week", "risk")


ATTACH_WEEKLY_RISK_SQL = """
WITH s AS (SELECT MATERIAL, WEEK_START_DATE, max(BACKORDER_RISK_SCORE / 100.0) AS risk
           FROM vulnerability WHERE HORIZON_OFFSET = 0 GROUP BY MATERIAL, WEEK_START_DATE)
SELECT h.MATERIAL, h.FST_PLAN_GI_DT, CAST(date_trunc('week', h.FST_PLAN_GI_DT) AS DATE) AS week,
       coalesce(s.risk, 0.15) AS risk
FROM historical h LEFT JOIN s ON s.MATERIAL = h.MATERIAL
 AND s.WEEK_START_DATE = CAST(date_trunc('week', h.FST_PLAN_GI_DT) AS DATE)
"""


# ---------------------------------------------------------------- parents

PARENT_ATTRIBUTES = ("material_parent_desc", "gbu", "franchise", "category", "brand", "case_pack_size",
                     "dstn_chn_sts_cd", "mfg_plnt_cd")


def parent_attributes(dim_product: DataFrame, attributes=PARENT_ATTRIBUTES) -> DataFrame:
    """One row per parent; each attribute from its lowest material (as text) that has a value."""
    material = F.col("material").cast("string")
    aggs = [F.min(F.when(F.col(a).isNotNull(), F.struct(material.alias("m"), F.col(a).alias("v"))))["v"].alias(a)
            for a in attributes]
    return (dim_product.where(F.col("material_parent_cd").isNotNull())
            .groupBy("material_parent_cd")
            .agg(*aggs, F.count(F.lit(1)).alias("materials"))
            .select("material_parent_cd", *attributes, "materials"))


PARENT_ATTRIBUTES_SQL = """
SELECT material_parent_cd,
       arg_min(material_parent_desc, material) FILTER (WHERE material_parent_desc IS NOT NULL) AS material_parent_desc,
       arg_min(gbu, material) FILTER (WHERE gbu IS NOT NULL) AS gbu,
       arg_min(franchise, material) FILTER (WHERE franchise IS NOT NULL) AS franchise,
       arg_min(category, material) FILTER (WHERE category IS NOT NULL) AS category,
       arg_min(brand, material) FILTER (WHERE brand IS NOT NULL) AS brand,
       arg_min(case_pack_size, material) FILTER (WHERE case_pack_size IS NOT NULL) AS case_pack_size,
       arg_min(dstn_chn_sts_cd, material) FILTER (WHERE dstn_chn_sts_cd IS NOT NULL) AS dstn_chn_sts_cd,
       arg_min(mfg_plnt_cd, material) FILTER (WHERE mfg_plnt_cd IS NOT NULL) AS mfg_plnt_cd,
       count(*) AS materials
FROM dim_product WHERE material_parent_cd IS NOT NULL
GROUP BY material_parent_cd
"""


def allocation_weeks(allocation: DataFrame) -> DataFrame:
    """(PARENT_CODE, week, on_allocation): any row of the parent that week was on allocation.

    Aggregated before any join, so the flag table has one row per parent-week.
    """
    return (allocation.groupBy("PARENT_CODE", week_start("CALENDAR_DT").alias("week"))
            .agg(F.coalesce(F.bool_or(F.col("ALLOC_STATUS") == "On Allocation"), F.lit(False))
                 .alias("on_allocation")))


def allocation_week_flags(historical: DataFrame, dim_product: DataFrame, allocation: DataFrame) -> DataFrame:
    """For each distinct (MATERIAL, GI week) of the history: its parent and whether that
    parent was on allocation in the week (false on any miss)."""
    pairs = historical.select("MATERIAL", week_start("FST_PLAN_GI_DT").alias("week")).distinct()
    parents = (dim_product.groupBy(F.col("material").alias("_m"))
               .agg(F.min("material_parent_cd").alias("parent")))
    flags = allocation_weeks(allocation).select(F.col("PARENT_CODE").alias("_p"), F.col("week").alias("_w"),
                                                F.col("on_allocation").alias("_on"))
    with_parent = pairs.join(parents, pairs["MATERIAL"] == parents["_m"], "left")
    joined = with_parent.join(flags, (with_parent["parent"] == flags["_p"]) & (with_parent["week"] == flags["_w"]),
                              "left")
    return joined.select("MATERIAL", "week", "parent",
                         F.coalesce(F.col("_on"), F.lit(False)).alias("on_allocation"))


ALLOCATION_WEEK_FLAGS_SQL = """
WITH f AS (SELECT PARENT_CODE, CAST(date_trunc('week', CALENDAR_DT) AS DATE) AS week,
                  bool_or(coalesce(ALLOC_STATUS = 'On Allocation', false)) AS on_allocation
           FROM allocation GROUP BY 1, 2),
p AS (SELECT DISTINCT MATERIAL, CAST(date_trunc('week', FST_PLAN_GI_DT) AS DATE) AS week FROM historical)
SELECT p.MATERIAL, p.week, d.material_parent_cd AS parent, coalesce(f.on_allocation, false) AS on_allocation
FROM p LEFT JOIN dim_product d ON d.material = p.MATERIAL
LEFT JOIN f ON f.PARENT_CODE = d.material_parent_cd AND f.week = p.week
"""


# ------------------------------------------------------------------ stock

def pivot_inventory(atp_snapshot: DataFrame, dim_location: DataFrame) -> DataFrame:
    """One wide row per material: eaches and cases per DC plus network totals.

    Written as conditional aggregates over the DC list (what ``pivot`` does),
    so the layout is fixed by the DCs and the table is scanned once.
    """
    dcs = distribution_centers(dim_location)
    latest = atp_snapshot.select(F.max("as_of_date")).scalar()
    rows = atp_snapshot.where((F.col("as_of_date") == latest) & F.col("dc").isin(dcs))
    aggs = []
    for dc in dcs:
        aggs.append(F.max(F.when(F.col("dc") == dc, F.col("atp_eaches"))).alias(f"{dc}_ATP_EA"))
        aggs.append(F.max(F.when(F.col("dc") == dc, F.col("atp_cases"))).alias(f"{dc}_ATP_CS"))
    wide = rows.groupBy("material").agg(*aggs)

    def total(unit):
        cols = [F.col(f"{dc}_ATP_{unit}") for dc in dcs]
        summed = cols[0] if len(cols) == 1 else F.aggregate(
            F.filter(F.array(*cols), lambda x: x.isNotNull()), F.lit(0.0), lambda acc, x: acc + x)
        return summed

    return wide.select("material", *[f"{dc}_ATP_{u}" for dc in dcs for u in ("EA", "CS")],
                       total("EA").alias("TOTAL_ATP_EA"), total("CS").alias("TOTAL_ATP_CS"))


PIVOT_INVENTORY_SQL = """
WITH dcs AS (SELECT plnt_cd FROM dim_location WHERE is_distribution_center),
r AS (SELECT material, dc, max(atp_eaches) AS ea, max(atp_cases) AS cs FROM atp_snapshot
      WHERE as_of_date = (SELECT max(as_of_date) FROM atp_snapshot) AND dc IN (SELECT plnt_cd FROM dcs)
      GROUP BY material, dc)
SELECT material,
  max(ea) FILTER (WHERE dc = 'QA14') AS QA14_ATP_EA, max(cs) FILTER (WHERE dc = 'QA14') AS QA14_ATP_CS,
  max(ea) FILTER (WHERE dc = 'QB27') AS QB27_ATP_EA, max(cs) FILTER (WHERE dc = 'QB27') AS QB27_ATP_CS,
  max(ea) FILTER (WHERE dc = 'QC31') AS QC31_ATP_EA, max(cs) FILTER (WHERE dc = 'QC31') AS QC31_ATP_CS,
  max(ea) FILTER (WHERE dc = 'QD45') AS QD45_ATP_EA, max(cs) FILTER (WHERE dc = 'QD45') AS QD45_ATP_CS,
  sum(ea) AS TOTAL_ATP_EA, sum(cs) AS TOTAL_ATP_CS
FROM r GROUP BY material
"""


def to_cases(atp_snapshot: DataFrame, dim_product: DataFrame, digits: int = 4) -> DataFrame:
    """Stock in eaches converted to cases with the product's case pack (halves to even)."""
    packs = dim_product.groupBy(F.col("material").alias("_m")).agg(F.max("case_pack_size").alias("case_pack_size"))
    joined = atp_snapshot.join(packs, atp_snapshot["material"] == packs["_m"], "left")
    return joined.select("material", "dc", "atp_eaches", "case_pack_size",
                         F.bround(F.try_divide(F.col("atp_eaches"), F.col("case_pack_size")), digits)
                         .alias("cases"))


TO_CASES_SQL = """
SELECT a.material, a.dc, a.atp_eaches, d.case_pack_size,
       round_even(a.atp_eaches / nullif(d.case_pack_size, 0), 4) AS cases
FROM atp_snapshot a LEFT JOIN dim_product d ON d.material = a.material
"""


# ---------------------------------------------------------- line measures

def open_order_measures(shipments: DataFrame) -> DataFrame:
    """Unconfirmed units, ordered/confirmed/unconfirmed value and line fill percent, unrounded."""
    ordered, confirmed, price = F.col("Order_Quantity"), F.col("Confirmed_Qty"), F.col("List_price")
    unconfirmed = ordered - confirmed
    ufr = (F.when(ordered.isNull() | confirmed.isNull(), F.lit(None).cast("double"))
           .when(ordered > 0, F.lit(100.0) * confirmed / ordered).otherwise(F.lit(0.0)))
    return shipments.select(
        "Sales_Doc", "Item", "Material",
        unconfirmed.alias("Unit_Unconfirmed"),
        (ordered * price).alias("GTS_Order"),
        (confirmed * price).alias("GTS_Confirmed"),
        (unconfirmed * price).alias("GTS_Unconfirmed"),
        ufr.alias("UFR"), ufr.alias("FR"))


OPEN_ORDER_MEASURES_SQL = """
SELECT Sales_Doc, Item, Material, Order_Quantity - Confirmed_Qty AS Unit_Unconfirmed,
       Order_Quantity * List_price AS GTS_Order, Confirmed_Qty * List_price AS GTS_Confirmed,
       (Order_Quantity - Confirmed_Qty) * List_price AS GTS_Unconfirmed,
       CASE WHEN Order_Quantity IS NULL OR Confirmed_Qty IS NULL THEN NULL
            WHEN Order_Quantity > 0 THEN 100.0 * Confirmed_Qty / Order_Quantity ELSE 0.0 END AS UFR,
       CASE WHEN Order_Quantity IS NULL OR Confirmed_Qty IS NULL THEN NULL
            WHEN Order_Quantity > 0 THEN 100.0 * Confirmed_Qty / Order_Quantity ELSE 0.0 END AS FR
FROM shipments
"""


def allocation_measures(allocation: DataFrame) -> DataFrame:
    """Percent consumed (1 decimal, halves to even, clamped to 0..250) and remaining quantity."""
    ordered, allocated = F.col("ORDERED_QTY"), F.col("ALLOCATED_QTY")
    raw = F.bround(F.try_divide(F.lit(100.0) * ordered, allocated), 1)
    pct = F.when(raw.isNotNull(), F.least(F.greatest(raw, F.lit(0.0)), F.lit(250.0)))
    remaining = F.when(ordered.isNotNull() & allocated.isNotNull(), F.greatest(allocated - ordered, F.lit(0.0)))
    return allocation.select("PARENT_CODE", "CALENDAR_DT", "PERIOD", "CUSTOMER_GROUP",
                             pct.alias("PCT_CONSUMED"), remaining.alias("REMAINING_QTY"))


ALLOCATION_MEASURES_SQL = """
SELECT PARENT_CODE, CALENDAR_DT, PERIOD, CUSTOMER_GROUP,
       least(greatest(round_even(100.0 * ORDERED_QTY / nullif(ALLOCATED_QTY, 0), 1), 0), 250) AS PCT_CONSUMED,
       greatest(ALLOCATED_QTY - ORDERED_QTY, 0) AS REMAINING_QTY
FROM allocation
"""


def denormalize_open_lines(shipments: DataFrame, dim_product: DataFrame, dim_location: DataFrame,
                           dim_customer: DataFrame) -> DataFrame:
    """Product hierarchy, site and banner names copied onto every open line (row count unchanged)."""
    product_cols = ["material_desc", "material_parent_cd", "brand", "category", "franchise", "gbu", "list_price"]
    products = dim_product.select(F.col("material").alias("_m"), *product_cols)
    sites = dim_location.select(F.col("plnt_cd").alias("_s"), "plnt_nm", "geo_ctry_nm")
    banners = dim_customer.groupBy(F.col("key_cust_num").alias("_k")).agg(F.min("key_cust_nm").alias("key_cust_nm"))
    lines = shipments.select("Sales_Doc", "Item", "Material", "ShPt", "KEY_CUST_NUM")
    out = (lines.join(products, lines["Material"] == products["_m"], "left")
           .join(sites, lines["ShPt"] == sites["_s"], "left")
           .join(banners, lines["KEY_CUST_NUM"] == banners["_k"], "left"))
    return out.select("Sales_Doc", "Item", "Material", *product_cols, "plnt_nm", "geo_ctry_nm", "key_cust_nm",
                      F.concat(F.col("category"), F.lit(" - "), F.col("brand")).alias("sales_franchise"))


DENORMALIZE_OPEN_LINES_SQL = """
SELECT s.Sales_Doc, s.Item, s.Material, d.material_desc, d.material_parent_cd, d.brand, d.category, d.franchise,
       d.gbu, d.list_price, l.plnt_nm, l.geo_ctry_nm, c.key_cust_nm, d.category || ' - ' || d.brand AS sales_franchise
FROM shipments s
LEFT JOIN dim_product d ON d.material = s.Material
LEFT JOIN dim_location l ON l.plnt_cd = s.ShPt
LEFT JOIN (SELECT key_cust_num, min(key_cust_nm) AS key_cust_nm FROM dim_customer GROUP BY key_cust_num) c
  ON c.key_cust_num = s.KEY_CUST_NUM
"""


# ---------------------------------------------------------------- decoding

DECODE_PAIRS = (
    ("cut_reason", "CUT_RSN_PRIM_CD", "CUT_RSN_PRIM_DESC"),
    ("cut_reason", "CUT_RSN_SECO_CD", "CUT_RSN_SECO_DESC"),
    ("cancellation", "CANCELLED_RSN_CD", "CANCELLED_RSN_DESC"),
    ("rejection", "RJCTN_RSN_PRIM_CD", "RJCTN_RSN_PRIM_DESC"),
    ("rejection", "RJCTN_RSN_SECO_CD", "RJCTN_RSN_SECO_DESC"),
    ("order_type", "ORDR_TYPE_CD", "ORDR_TYPE_DESC"),
    ("delivery_block", "DELV_HDR_BLK_CD", "DELV_HDR_BLK_DESC"),
)


def decode_check(historical: DataFrame, pairs=DECODE_PAIRS) -> DataFrame:
    """Per (domain, code) seen on the history: its meaning, lines carrying it, and lines whose
    stored description is not exactly that meaning.

    Pairs are unpivoted and counted per (domain, code, description) first; the
    meaning is then looked up on that small aggregate with a literal map.
    """
    items = F.array(*[F.struct(F.lit(d).alias("domain"), F.col(c).alias("code"), F.col(t).alias("desc"))
                      for d, c, t in pairs])
    counted = (historical.select(F.explode(items).alias("_p"))
               .select("_p.domain", "_p.code", "_p.desc")
               .where(F.col("code").isNotNull())
               .groupBy("domain", "code", "desc").agg(F.count(F.lit(1)).alias("n")))
    meaning = F.try_element_at(F.create_map(*[F.lit(x) for row in codes.code_rows()
                                              for x in (f"{row[0]}\u0001{row[1]}", row[2])]),
                               F.concat(F.col("domain"), F.lit("\u0001"), F.col("code")))
    return (counted.withColumn("meaning", meaning)
            .groupBy("domain", "code", "meaning")
            .agg(F.sum("n").alias("lines"),
                 F.coalesce(F.sum(F.when(~F.col("desc").eqNullSafe(F.col("meaning")), F.col("n"))), F.lit(0))
                 .alias("mismatched_lines"))
            .select("domain", "code", "meaning", F.col("lines").cast("bigint"),
                    F.col("mismatched_lines").cast("bigint"))
            .orderBy("domain", "code"))


def _code_values_sql() -> str:
    rows = ", ".join("('{}', '{}', '{}')".format(d, c, m.replace("'", "''")) for d, c, m in codes.code_rows())
    return f"(VALUES {rows}) AS ct(domain, code, meaning)"


DECODE_CHECK_SQL = f"""
WITH p AS (
  SELECT 'cut_reason' AS domain, CUT_RSN_PRIM_CD AS code, CUT_RSN_PRIM_DESC AS "desc" FROM historical
  UNION ALL SELECT 'cut_reason', CUT_RSN_SECO_CD, CUT_RSN_SECO_DESC FROM historical
  UNION ALL SELECT 'cancellation', CANCELLED_RSN_CD, CANCELLED_RSN_DESC FROM historical
  UNION ALL SELECT 'rejection', RJCTN_RSN_PRIM_CD, RJCTN_RSN_PRIM_DESC FROM historical
  UNION ALL SELECT 'rejection', RJCTN_RSN_SECO_CD, RJCTN_RSN_SECO_DESC FROM historical
  UNION ALL SELECT 'order_type', ORDR_TYPE_CD, ORDR_TYPE_DESC FROM historical
  UNION ALL SELECT 'delivery_block', DELV_HDR_BLK_CD, DELV_HDR_BLK_DESC FROM historical)
SELECT p.domain, p.code, ct.meaning, count(*) AS lines,
       count(*) FILTER (WHERE p."desc" IS DISTINCT FROM ct.meaning) AS mismatched_lines
FROM p LEFT JOIN {_code_values_sql()} ON ct.domain = p.domain AND ct.code = p.code
WHERE p.code IS NOT NULL
GROUP BY p.domain, p.code, ct.meaning
ORDER BY p.domain, p.code
"""


#: Code columns of the order and allocation tables by domain.
CODE_COLUMNS = {
    "historical": tuple((domain, code) for domain, code, _ in DECODE_PAIRS),
    "shipments": (("rejection", "Rj"), ("delivery_block", "DELIVERY_BLOCK_CD"), ("billing_block", "BILLING_BLOCK_CD"),
                  ("credit_block", "CREDIT_BLOCK_CD")),
    "allocation": (("allocation_reason", "KC"),),
}


def code_usage(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every code of the domains in ``CODE_COLUMNS`` with its meaning and the number of cells that hold exactly it.

    Each table is read once, whatever its number of code columns. Codes that no cell holds have 0 uses; cells
    with an unknown code count nowhere.
    """
    spark, counts = tables["historical"].sparkSession, None
    for name, columns in CODE_COLUMNS.items():
        cells = F.array(*[F.struct(F.lit(domain).alias("domain"), F.col(column).alias("code")) for domain, column in columns])
        part = tables[name].select(F.explode(cells).alias("cell")).groupBy("cell.domain", "cell.code").agg(F.count("*").alias("uses"))
        counts = part if counts is None else counts.unionByName(part)
    domains = {domain for columns in CODE_COLUMNS.values() for domain, _ in columns}
    return (codes.code_table(spark).where(F.col("domain").isin(*domains)).join(counts, ["domain", "code"], "left")
            .groupBy("domain", "code", "meaning").agg(F.coalesce(F.sum("uses"), F.lit(0)).alias("uses"))
            .orderBy("domain", "code"))


CODE_USAGE_SQL = f"""
WITH cells AS ({" UNION ALL ".join(f"SELECT '{domain}' AS domain, {column} AS code FROM {name}"
                                   for name, columns in CODE_COLUMNS.items() for domain, column in columns)})
SELECT ct.domain, ct.code, ct.meaning, count(c.code) AS uses
FROM {_code_values_sql()} LEFT JOIN cells c ON c.domain = ct.domain AND c.code = ct.code
WHERE ct.domain IN (SELECT domain FROM cells)
GROUP BY ct.domain, ct.code, ct.meaning
ORDER BY ct.domain, ct.code
"""
