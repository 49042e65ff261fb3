"""Column profiling and the documentation map used for catalog comments.

``data_dictionary`` gives one row per column of every table: its Spark type,
the smallest non-null value as text, and its description. Examples come from
one aggregate per table (a ``min`` per column), so each table is scanned once.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.sources.schemas import TABLE_NAMES

UNDOCUMENTED = "undocumented"

TABLE_DOCS = {
    "dim_location": "Plants and distribution centers, one row per site.",
    "dim_product": "Product hierarchy, one row per material (SKU).",
    "dim_customer": "Customer hierarchy, one row per ship-to location.",
    "historical": "Past order lines with delivery outcome, cut, rejection and cancellation detail.",
    "shipments": "Open-order snapshot, one row per open order line, with per-DC stock.",
    "allocation": "Daily AM/PM allocation per parent material and customer group.",
    "vulnerability": "Weekly supply-risk report per material, observed weeks plus the projected horizon.",
    "atp_snapshot": "Available-to-promise stock per material and DC at the snapshot date.",
    "inbound_schedule": "Scheduled inbound receipts per material, DC and week.",
}

_COLUMN_DOCS = {
    "dim_location": {
        "plnt_cd": "Site code; key of the table.",
        "plnt_nm": "Site name.",
        "is_distribution_center": "True for sites that hold saleable stock and ship orders.",
        "is_manufacturing_site": "True for sites that make product.",
        "geo_ctry_nm": "Country of the site.",
    },
    "dim_product": {
        "material": "Material (SKU) code; key of the table.",
        "client_item_no": "Customer-facing item number, when known.",
        "material_parent_cd": "Parent material code; allocation is managed at this level.",
        "material_desc": "Material description.",
        "material_parent_desc": "Parent material description.",
        "gbu": "Global business unit.",
        "franchise": "Franchise within the business unit.",
        "category": "Category within the franchise.",
        "brand": "Brand within the category.",
        "each_upc": "UPC of one each.",
        "case_upc": "UPC of one case.",
        "case_pack_size": "Eaches per case.",
        "list_price": "List price per each.",
        "npi_ind": "True for a new product introduction.",
        "dstn_chn_sts_cd": "Distribution-chain status code (31 active, 32 discontinued, 33 and 37 obsolete).",
        "dstn_chn_sts_desc": "Distribution-chain status text.",
        "mfg_plnt_cd": "Manufacturing site of the material.",
    },
    "dim_customer": {
        "key_cust_num": "Key customer (banner) number.",
        "key_cust_nm": "Key customer (banner) name.",
        "sold_to_pt": "Sold-to party number.",
        "sold_to_nm": "Sold-to party name.",
        "ship_to_num": "Ship-to location number; key of the table.",
        "ship_to_nm": "Ship-to location name.",
        "cust_seg_cd": "Customer segment; also the allocation customer group.",
        "geo_clus_cust_chnl_cd": "Region and channel cluster code.",
    },
    "historical": {
        "LATE_FL_MAD_IND": "YES when the line shipped after its planned goods-issue date.",
        "CUST_PO_NUM": "Customer purchase-order number.",
        "CUST_SEG_CD": "Customer segment.",
        "KEY_CUST_NM": "Key customer (banner) name.",
        "KEY_CUST_NUM": "Key customer (banner) number.",
        "DELV_DOC_NUM": "Delivery document number; a delivery holds several lines.",
        "SHIP_TO_CUST_NUM": "Ship-to location number.",
        "SHIP_TO_CUST_NM": "Ship-to location name.",
        "DELV_HDR_BLK_CD": "Delivery header block code.",
        "DELV_HDR_BLK_DESC": "Delivery header block text.",
        "MAD_FISC_YR_MO_NUM": "Year and month label of the order date.",
        "MAD_FISC_YR_NBR": "ISO year of the order date.",
        "MAD_FISC_YR_WK_NUM": "ISO year and week label of the order date.",
        "PGI_FISC_YR_MO_NUM": "Year and month label of the planned goods-issue date.",
        "PGI_FISC_YR_NBR": "ISO year of the planned goods-issue date.",
        "PGI_FISC_YR_WK_NUM": "ISO year and week label of the planned goods-issue date.",
        "FST_ACTL_SHIP_DT": "Actual ship date; null when not shipped.",
        "ORDR_MATL_ALLOC_DT": "Date the order line was created.",
        "FST_DELV_CRT_DT": "Date the delivery was created.",
        "FST_PLAN_GI_DT": "Planned goods-issue (ship) date.",
        "CUST_REQ_DELV_DT": "Delivery date the customer requested.",
        "MATL_DESC": "Material description.",
        "MATERIAL": "Material (SKU) code.",
        "PLNT_CD": "Shipping distribution center.",
        "PLNT_NM": "Shipping distribution center name.",
        "GEO_CTRY_NM": "Country of the shipping site.",
        "MFG_SITE_NM": "Manufacturing site name.",
        "ORDR_QTY": "Ordered quantity in cases.",
        "DELV_QTY": "Delivered quantity in cases.",
        "CUT_QTY": "Cut quantity in cases: ordered minus delivered.",
        "ORDR_VAL": "Ordered value.",
        "DELV_VAL": "Delivered value.",
        "ORDR_TYPE_CD": "Order type code.",
        "ORDR_TYPE_DESC": "Order type text (Standard, Return, Free Goods, Sample, Intercompany).",
        "CANCELLED_FL": "YES when the line was cancelled.",
        "CANCELLED_RSN_CD": "Cancellation reason code; set exactly when cancelled.",
        "CANCELLED_RSN_DESC": "Cancellation reason text.",
        "CUT_RSN_PRIM_CD": "Primary cut reason code.",
        "CUT_RSN_PRIM_DESC": "Primary cut reason text.",
        "CUT_RSN_SECO_CD": "Secondary cut reason code.",
        "CUT_RSN_SECO_DESC": "Secondary cut reason text.",
        "RJCTN_RSN_PRIM_CD": "Primary rejection reason code.",
        "RJCTN_RSN_PRIM_DESC": "Primary rejection reason text.",
        "RJCTN_RSN_SECO_CD": "Secondary rejection reason code.",
        "RJCTN_RSN_SECO_DESC": "Secondary rejection reason text.",
    },
    "shipments": {
        "Sales_Doc": "Sales document number.",
        "Item": "Line item number within the sales document.",
        "Material": "Material (SKU) code.",
        "Created_on": "Date the line was created.",
        "Req_dlv_dt": "Delivery date the customer requested.",
        "ShPt": "Shipping point (distribution center).",
        "MAD_Date": "Material availability date.",
        "GI_Date": "Planned goods-issue date.",
        "Confirmed_Qty": "Quantity confirmed to ship, in the ordered unit.",
        "Order_Quantity": "Ordered quantity.",
        "Rj": "Rejection reason code.",
        "Rejection_Description": "Rejection reason text.",
        "DELIVERY_BLOCK_CD": "Delivery block code.",
        "DELIVERY_BLOCK_DESC": "Delivery block text.",
        "BILLING_BLOCK_CD": "Billing block code.",
        "BILLING_BLOCK_DESC": "Billing block text.",
        "CREDIT_BLOCK_CD": "Credit block code.",
        "CREDIT_BLOCK_DESC": "Credit block text.",
        "MATL_SHRT_DESC": "Material short description.",
        "SC_BRND_DESC": "Brand of the material.",
        "NPI_Line_Flag": "True for a new-product line.",
        "List_price": "List price per each.",
        "Unit_Unconfirmed": "Ordered minus confirmed quantity.",
        "GTS_Order": "Ordered value.",
        "GTS_Confirmed": "Confirmed value.",
        "GTS_Unconfirmed": "Unconfirmed value.",
        "UFR": "Line fill percent: confirmed over ordered.",
        "FR": "Line fill percent: confirmed over ordered.",
        "KEY_CUST_NUM": "Key customer (banner) number.",
        "KEY_CUST_NM": "Key customer (banner) name.",
        "DSTN_CHN_STS_CD": "Distribution-chain status code of the material.",
        "REPORT_REFRESHED_DT": "Time the snapshot was refreshed.",
        "TOTAL_ATP_EA": "Available-to-promise stock over all DCs, in eaches.",
        "TOTAL_ATP_CS": "Available-to-promise stock over all DCs, in cases.",
        "NETWORK_IN_TRANSIT_EA": "Stock in transit over all DCs, in eaches.",
    },
    "allocation": {
        "PARENT_CODE": "Parent material code.",
        "PARENT_DESC": "Parent material description.",
        "ALLOC_STATUS": "'On Allocation' when the parent is rationed that day and period.",
        "KC": "Allocation reason code.",
        "KC_DESC": "Allocation reason text.",
        "CALENDAR_DT": "Allocation day.",
        "PERIOD": "AM or PM run of the day.",
        "CUSTOMER_GROUP": "Customer segment receiving the allocation.",
        "ALLOCATED_QTY": "Allocated quantity in cases.",
        "ORDERED_QTY": "Ordered quantity against the allocation, in cases.",
        "REMAINING_QTY": "Allocated minus ordered, floored at 0.",
        "PCT_CONSUMED": "Stored percent of the allocation consumed.",
    },
    "vulnerability": {
        "WEEK_START_DATE": "Monday of the report week.",
        "MATERIAL": "Material (SKU) code.",
        "MATERIAL_DESC": "Material description.",
        "REPORT_WEEK": "Observed week the row was reported in.",
        "HORIZON_OFFSET": "0 for observed weeks, 1..n for projected weeks.",
        "SINGLE_SOURCE_FLAG": "True when the material has one supply source.",
        "SAFETY_STOCK_DAYS": "Safety stock in days of demand.",
        "DAYS_OF_SUPPLY": "Stock on hand in days of demand.",
        "BACKORDER_RISK_SCORE": "Backorder risk score, 0 to 100.",
        "FORECAST_ERROR_PCT": "Forecast error percent.",
        "OPEN_PO_COVERAGE_DAYS": "Days of demand covered by open purchase orders.",
        "RISK_TIER": "Risk tier: Low, Medium, High or Critical.",
        "STATUS": "Report status: Green, Yellow, Red or Red-Black.",
    },
    "atp_snapshot": {
        "as_of_date": "Snapshot date.",
        "material": "Material (SKU) code.",
        "dc": "Distribution center.",
        "atp_eaches": "Available-to-promise stock in eaches.",
        "atp_cases": "Available-to-promise stock in cases.",
    },
    "inbound_schedule": {
        "material": "Material (SKU) code.",
        "dc": "Receiving distribution center.",
        "inbound_week": "Monday of the receipt week.",
        "inbound_qty_cases": "Scheduled receipt in cases; 0 when none, negative for a reversal.",
    },
}

# (table, column) -> description
DOCS = {(table, column): text for table, cols in _COLUMN_DOCS.items() for column, text in cols.items()}

_DC_PATTERN = r"^([A-Za-z0-9]+)_(ATP|Inventory_QI_Hold|Blocked_Inventory|IN_TRANSIT)_(EA|CS)$"
_DC_METRICS = {
    "ATP": "Available-to-promise stock",
    "Inventory_QI_Hold": "Stock on quality-inspection hold",
    "Blocked_Inventory": "Blocked stock",
    "IN_TRANSIT": "Stock in transit",
}


def describe(table: str, column: str, docs: Mapping = DOCS) -> str:
    """The documented text, else a text built from a per-DC stock column name, else the marker."""
    if (table, column) in docs:
        return docs[(table, column)]
    m = re.match(_DC_PATTERN, column)
    if m:
        unit = "eaches" if m.group(3) == "EA" else "cases"
        return f"{_DC_METRICS[m.group(2)]} at distribution center {m.group(1)}, in {unit}."
    return UNDOCUMENTED


def data_dictionary(spark: SparkSession, tables: Mapping[str, DataFrame], docs: Mapping = DOCS) -> DataFrame:
    """One row per column of every table, in table then column order.

    The column list, types and descriptions come from the schemas (metadata);
    the examples are the per-column minimum of one aggregate per table.
    """
    meta = []
    parts = []
    for t_pos, (table, df) in enumerate(tables.items()):
        for c_pos, field in enumerate(df.schema.fields):
            meta.append((t_pos, c_pos, table, field.name, field.dataType.simpleString(),
                         describe(table, field.name, docs)))
        mins = df.agg(*[F.min(F.col(f"`{f.name}`")).cast("string").alias(f"c{i}")
                        for i, f in enumerate(df.schema.fields)])
        parts.append(mins.select(F.lit(table).alias("_t"), F.inline(F.array(*[
            F.struct(F.lit(i).alias("_c"), F.col(f"c{i}").alias("example"))
            for i in range(len(df.schema.fields))]))))
    examples = parts[0]
    for p in parts[1:]:
        examples = examples.unionByName(p)
    layout = spark.createDataFrame(meta, "_tp int, _c int, table_name string, column_name string, "
                                         "data_type string, description string")
    return (layout.join(examples, (layout["table_name"] == examples["_t"]) & (layout["_c"] == examples["_c"]), "left")
            .orderBy("_tp", layout["_c"])
            .select("table_name", "column_name", "data_type", "example", "description"))


def profile_tables(spark: SparkSession, tables: Mapping[str, DataFrame], docs: Mapping = DOCS) -> DataFrame:
    """``data_dictionary`` over the tables in their usual order."""
    ordered = {name: tables[name] for name in TABLE_NAMES if name in tables}
    return data_dictionary(spark, ordered, docs)
