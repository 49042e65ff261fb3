"""Open order lines that are confirmed short: why, when they can ship, and which stock could be moved for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.frames import at_latest
from orderlens.operators.running import repeat_rows, running_total

#: Lines of a material and DC are served in this order.
SERVED_BY = ["GI_Date", "Sales_Doc", "Item"]


def short_lines(shipments: DataFrame) -> DataFrame:
    """Open lines confirmed below the ordered quantity, with what is missing as ``short_qty`` in eaches."""
    return (shipments.where(F.col("Confirmed_Qty") < F.col("Order_Quantity"))
            .withColumn("short_qty", F.col("Order_Quantity") - F.col("Confirmed_Qty")))


def stock_on_hand(atp_snapshot: DataFrame) -> DataFrame:
    """(material, dc, as_of_date, eaches) at the snapshot's latest date; rows sent twice count once."""
    return (at_latest(atp_snapshot, "as_of_date").groupBy("material", "dc", "as_of_date")
            .agg(F.coalesce(F.max("atp_eaches"), F.lit(0.0)).alias("eaches")))


def supply_steps(atp_snapshot: DataFrame, inbound_schedule: DataFrame, dim_product: DataFrame) -> DataFrame:
    """(material, dc, steps): the dates on which supply reaches a new height, with that height in eaches.

    Supply is the stock at the snapshot's latest date plus all receipts so far. Reversals lower it, but what it
    could cover before, it has covered, so only new heights matter. A list is as long as the schedule at most.
    """
    as_of = atp_snapshot.select(F.max("as_of_date")).scalar()
    packs = dim_product.groupBy("material").agg(F.max("case_pack_size").alias("pack"))
    receipts = inbound_schedule.join(packs, "material").select(
        "material", "dc", F.greatest("inbound_week", as_of).alias("date"), (F.col("inbound_qty_cases") * F.col("pack")).alias("eaches"))
    stock = stock_on_hand(atp_snapshot).withColumnRenamed("as_of_date", "date")
    daily = stock.unionByName(receipts).where(as_of.isNotNull()).groupBy("material", "dc", "date").agg(F.sum("eaches").alias("eaches"))
    by_date = Window.partitionBy("material", "dc").orderBy("date")
    heights = daily.withColumn("supply", F.sum("eaches").over(by_date)).withColumn("before", F.max("supply").over(by_date.rowsBetween(Window.unboundedPreceding, -1)))
    return (heights.where(F.col("before").isNull() | (F.col("supply") > F.col("before")))
            .groupBy("material", "dc").agg(F.collect_list(F.struct("date", "supply")).alias("steps")))


def promise_open_orders(shipments: DataFrame, atp_snapshot: DataFrame, inbound_schedule: DataFrame,
                        dim_product: DataFrame) -> DataFrame:
    """For every short open line, the first date on which supply covers it and all lines served before it.

    Lines of a material and DC are served by planned goods issue, document and item; lines equal in these are
    served together. Equal lines are counted first, and the running demand of a material that is on most lines is
    split over tasks. The date is null when the schedule never covers the line.
    """
    columns = ["Material", "ShPt", *SERVED_BY, "short_qty"]
    lines = (short_lines(shipments).groupBy(*columns).agg(F.count("*").alias("lines"))
             .withColumn("missing", F.col("short_qty") * F.col("lines")))
    demand = running_total(lines, ["Material", "ShPt"], SERVED_BY, "missing", "need")
    supply = supply_steps(atp_snapshot, inbound_schedule, dim_product)
    same = (F.col("Material") == F.col("_material")) & (F.col("ShPt") == F.col("dc"))
    covering = F.filter("steps", lambda step: step["supply"] >= F.col("need"))
    promised = (demand.join(supply.withColumnRenamed("material", "_material"), same, "left")
                .withColumn("promise_date", F.array_min(F.transform(covering, lambda step: step["date"]))))
    return repeat_rows(promised.select("Sales_Doc", "Item", "Material", "ShPt", "GI_Date", "short_qty", "promise_date", "lines"), "lines")


PROMISE_OPEN_ORDERS_SQL = """
WITH lines AS (
  SELECT Sales_Doc, Item, Material, ShPt, GI_Date, Order_Quantity - Confirmed_Qty AS short_qty,
         sum(Order_Quantity - Confirmed_Qty) OVER (
           PARTITION BY Material, ShPt ORDER BY GI_Date NULLS FIRST, Sales_Doc NULLS FIRST, Item NULLS FIRST) AS need
  FROM shipments WHERE Confirmed_Qty < Order_Quantity),
stock AS (
  SELECT material, dc, as_of_date, max(atp_eaches) AS eaches FROM atp_snapshot
  WHERE as_of_date = (SELECT max(as_of_date) FROM atp_snapshot) GROUP BY ALL),
arrivals AS (
  SELECT material, dc, as_of_date AS date, eaches FROM stock
  UNION ALL
  SELECT i.material, i.dc, greatest(i.inbound_week, (SELECT max(as_of_date) FROM atp_snapshot)),
         i.inbound_qty_cases * p.case_pack_size
  FROM inbound_schedule i JOIN dim_product p ON p.material = i.material),
supply AS (
  SELECT DISTINCT material, dc, date, sum(eaches) OVER (PARTITION BY material, dc ORDER BY date) AS eaches FROM arrivals)
SELECT Sales_Doc, Item, Material, ShPt, GI_Date, short_qty,
       (SELECT min(date) FROM supply s WHERE s.material = l.Material AND s.dc = l.ShPt AND s.eaches >= l.need) AS promise_date
FROM lines l
"""


def trace_short_lines(shipments: DataFrame, allocation: DataFrame, vulnerability: DataFrame, atp_snapshot: DataFrame,
                      inbound_schedule: DataFrame) -> DataFrame:
    """Every short open line with what can explain it.

    That is its rejection, a block, its parent being on allocation at the latest date, the supply status of its
    material in that material's latest observed week, the stock at its DC and the next receipt there. The last
    three are null where the tables hold nothing. Each lookup has one row per key, so lines never multiply.
    """
    allocated = (at_latest(allocation, "CALENDAR_DT").where(F.col("ALLOC_STATUS") == "On Allocation")
                 .select(F.col("PARENT_CODE").alias("MATL_PARNT_CD"), F.lit(True).alias("allocated")).distinct())
    risk = (vulnerability.where(F.col("HORIZON_OFFSET") == 0).groupBy(F.col("MATERIAL").alias("_material"))
            .agg(F.max(F.struct("WEEK_START_DATE", "STATUS"))["STATUS"].alias("risk_status")))
    as_of = atp_snapshot.select(F.max("as_of_date")).scalar()
    site = [F.col("material").alias("_material"), F.col("dc").alias("ShPt")]
    stock = stock_on_hand(atp_snapshot).select(*site, F.col("eaches").alias("stock_eaches"))
    receipts = (inbound_schedule.where((F.col("inbound_week") >= as_of) & (F.col("inbound_qty_cases") > 0))
                .groupBy(*site).agg(F.min("inbound_week").alias("next_receipt")))
    blocked = F.coalesce("DELIVERY_BLOCK_CD", "BILLING_BLOCK_CD", "CREDIT_BLOCK_CD").isNotNull()
    lines = short_lines(shipments).select("Sales_Doc", "Item", "Material", "ShPt", "short_qty", "Rejection_Description", "MATL_PARNT_CD",
                                          blocked.alias("blocked"), F.col("Material").alias("_material"))
    return (lines.join(allocated, "MATL_PARNT_CD", "left").join(risk, "_material", "left")
            .join(stock, ["_material", "ShPt"], "left").join(receipts, ["_material", "ShPt"], "left")
            .select("Sales_Doc", "Item", "Material", "ShPt", "short_qty", "Rejection_Description", "blocked",
                    F.coalesce("allocated", F.lit(False)).alias("on_allocation"), "risk_status", "stock_eaches", "next_receipt"))


TRACE_SHORT_LINES_SQL = """
WITH day AS (SELECT max(as_of_date) AS as_of FROM atp_snapshot)
SELECT Sales_Doc, Item, Material, ShPt, Order_Quantity - Confirmed_Qty AS short_qty, Rejection_Description,
       DELIVERY_BLOCK_CD IS NOT NULL OR BILLING_BLOCK_CD IS NOT NULL OR CREDIT_BLOCK_CD IS NOT NULL AS blocked,
       EXISTS (SELECT 1 FROM allocation a WHERE a.PARENT_CODE = s.MATL_PARNT_CD AND a.ALLOC_STATUS = 'On Allocation'
               AND a.CALENDAR_DT = (SELECT max(CALENDAR_DT) FROM allocation)) AS on_allocation,
       (SELECT arg_max(v.STATUS, v.WEEK_START_DATE) FROM vulnerability v
        WHERE v.MATERIAL = s.Material AND v.HORIZON_OFFSET = 0) AS risk_status,
       (SELECT max(t.atp_eaches) FROM atp_snapshot t, day
        WHERE t.as_of_date = as_of AND t.material = s.Material AND t.dc = s.ShPt) AS stock_eaches,
       (SELECT min(i.inbound_week) FROM inbound_schedule i, day
        WHERE i.inbound_week >= as_of AND i.inbound_qty_cases > 0 AND i.material = s.Material AND i.dc = s.ShPt) AS next_receipt
FROM shipments s WHERE Confirmed_Qty < Order_Quantity
"""


def rebalance_stock(shipments: DataFrame, atp_snapshot: DataFrame) -> DataFrame:
    """Per material and DC: stock, what short open lines need, and the eaches to move in (or out, if negative).

    As much is moved as the DCs with too little lack and the others can spare. The DC that lacks most is served
    first and the one that can spare most sends first, which keeps transfers few. A material has one row per
    DC by then, however many lines it is on.
    """
    stock = stock_on_hand(atp_snapshot).select("material", "dc", F.col("eaches").alias("stock"), F.lit(0.0).alias("short"))
    needs = short_lines(shipments).select(F.col("Material").alias("material"), F.col("ShPt").alias("dc"), F.lit(0.0).alias("stock"), F.col("short_qty").alias("short"))
    sites = (stock.unionByName(needs).groupBy("material", "dc").agg(F.sum("stock").alias("stock_eaches"), F.sum("short").alias("short_eaches"))
             .withColumn("lacking", F.greatest(F.col("short_eaches") - F.col("stock_eaches"), F.lit(0.0)))
             .withColumn("spare", F.greatest(F.col("stock_eaches") - F.col("short_eaches"), F.lit(0.0))))
    material = Window.partitionBy("material")
    moved = sites.withColumn("moved", F.least(F.sum("lacking").over(material), F.sum("spare").over(material)))

    def share(side: str):
        """The site's part of what is moved, after the sites with more on this side."""
        earlier = F.sum(side).over(material.orderBy(F.desc(side), "dc").rowsBetween(Window.unboundedPreceding, -1))
        left = F.greatest(F.col("moved") - F.coalesce(earlier, F.lit(0.0)), F.lit(0.0))
        return F.least(side, left)

    return (moved.withColumn("received", share("lacking")).withColumn("sent", share("spare"))
            .select("material", "dc", "stock_eaches", "short_eaches", (F.col("received") - F.col("sent")).alias("moved_eaches")))
