"""Declared schemas of the nine order-fulfilment tables.

Column names are the data contract and keep the source system's mixed casing.
Identifiers are strings (leading zeros matter), quantities and money are
doubles, dates are dates. The per-DC stock columns of ``shipments`` depend on
the list of distribution centers, so that schema is a function of it.
"""

from __future__ import annotations

from pyspark.sql import types as T

DIM_PRODUCT = """
material STRING, client_item_no STRING, material_parent_cd STRING, material_desc STRING,
material_parent_desc STRING, gbu STRING, franchise STRING, category STRING, brand STRING, each_upc STRING,
case_upc STRING, case_pack_size BIGINT, list_price DOUBLE, npi_ind BOOLEAN, dstn_chn_sts_cd STRING,
dstn_chn_sts_desc STRING, mfg_plnt_cd STRING
"""

DIM_CUSTOMER = """
key_cust_num STRING, key_cust_nm STRING, sold_to_pt STRING, sold_to_nm STRING, ship_to_num STRING,
ship_to_nm STRING, cust_seg_cd STRING, geo_clus_cust_chnl_cd STRING
"""

DIM_LOCATION = """
plnt_cd STRING, plnt_nm STRING, is_distribution_center BOOLEAN, is_manufacturing_site BOOLEAN,
geo_ctry_nm STRING
"""

SHIPMENTS_BASE = """
Name_1 STRING, Sold_to_pt STRING, Sales_Doc STRING, Created_on DATE, Req_dlv_dt DATE, Item STRING,
Material STRING, DIBI BIGINT, DB BIGINT, ItCa STRING, SU STRING, ShPt STRING, MAD_Date DATE, GI_Date DATE,
Confirmed_Qty DOUBLE, Order_Quantity DOUBLE, Rj STRING, Route STRING, PO_number STRING,
Delivery_Header_Description STRING, Line_Block_Description STRING, DELIVERY_BLOCK_CD STRING,
DELIVERY_BLOCK_DESC STRING, BILLING_BLOCK_CD STRING, BILLING_BLOCK_DESC STRING, CREDIT_BLOCK_CD STRING,
CREDIT_BLOCK_DESC STRING, Rejection_Description STRING, Forward_Scheduling_Flag BOOLEAN,
MATL_SHRT_DESC STRING, SC_GBU_DESC STRING, SC_FRAN_DESC STRING, SC_CAT_DESC STRING, SC_BRND_DESC STRING,
MATL_PARNT_CD STRING, MATL_PARNT_DESC STRING, DSPLY_IND STRING, NPI_IND STRING, Display_Line_Flag BOOLEAN,
NPI_Line_Flag BOOLEAN, Future_Dated_PO_Flag BOOLEAN, List_price DOUBLE, Unit_Unconfirmed DOUBLE,
GTS_Order DOUBLE, GTS_Confirmed DOUBLE, GTS_Unconfirmed DOUBLE, UFR DOUBLE, FR DOUBLE, CLIENT_ITEM_NO STRING,
GBU STRING, NEED_STATE_DS STRING, SALES_FRANCHISE STRING, KEY_CUST_NUM STRING, KEY_CUST_NM STRING,
CUST_MATL_NUM STRING, DSTN_CHN_STS_CD STRING, SHIP_DT DATE, REPORT_REFRESHED_DT TIMESTAMP_NTZ
"""

# Per-DC stock metrics of the open-order snapshot, in column order; each comes in eaches then cases.
DC_METRICS = ("ATP", "Inventory_QI_Hold", "Blocked_Inventory", "IN_TRANSIT")
DC_UNITS = ("EA", "CS")
SHIPMENTS_TOTALS = "TOTAL_ATP_EA DOUBLE, TOTAL_ATP_CS DOUBLE, NETWORK_IN_TRANSIT_EA DOUBLE"

HISTORICAL = """
LINE_ITEM_CAT_CD STRING, LATE_FL_MAD_IND STRING, CUST_PO_NUM STRING, GEO_CLUS_CUST_CHNL_CD STRING,
CUST_SEG_CD STRING, KEY_CUST_NM STRING, KEY_CUST_NUM STRING, DELV_DOC_NUM STRING, SHIP_TO_CUST_NM STRING,
SHIP_TO_CUST_NUM STRING, SOLD_TO_CUST_NM STRING, DELV_HDR_BLK_CD STRING, DELV_HDR_BLK_DESC STRING,
MAD_FISC_YR_MO_NUM STRING, MAD_FISC_YR_NBR INT, MAD_FISC_YR_WK_NUM STRING, PGI_FISC_YR_MO_NUM STRING,
PGI_FISC_YR_NBR INT, PGI_FISC_YR_WK_NUM STRING, FST_ACTL_SHIP_DT DATE, ORDR_MATL_ALLOC_DT DATE,
FST_DELV_CRT_DT DATE, DATA_PRVDR_CLS_NM STRING, TRD_CSTM_MNG_CD STRING, DATA_PRVDR_BRK_OUT_VAL STRING,
DSTN_CHN_STS_CD STRING, FST_PLAN_GI_DT DATE, MATL_DESC STRING, GEO_CTRY_NM STRING, POM_SEG_DESC STRING,
MFG_SITE_NM STRING, PLNT_CD STRING, PLNT_NM STRING, REGN_BRND_DESC STRING, REGN_CAT_DESC STRING,
REGN_FRAN_DESC STRING, REGN_GLOBL_BU_DESC STRING, MATERIAL STRING, ORDR_QTY DOUBLE, DELV_QTY DOUBLE,
CUT_QTY DOUBLE, ORDR_VAL DOUBLE, DELV_VAL DOUBLE, ORDR_TYPE_CD STRING, ORDR_TYPE_DESC STRING,
CANCELLED_FL STRING, CANCELLED_RSN_CD STRING, CANCELLED_RSN_DESC STRING, CUT_RSN_PRIM_CD STRING,
CUT_RSN_PRIM_DESC STRING, CUT_RSN_SECO_CD STRING, CUT_RSN_SECO_DESC STRING, RJCTN_RSN_PRIM_CD STRING,
RJCTN_RSN_PRIM_DESC STRING, RJCTN_RSN_SECO_CD STRING, RJCTN_RSN_SECO_DESC STRING, CUST_REQ_DELV_DT DATE
"""

ALLOCATION = """
SAP_MOD STRING, PARENT_CODE STRING, ALLOCATION_LEVEL STRING, SAP_DESC STRING, PARENT_DESC STRING,
EACH_UPC STRING, CASE_UPC STRING, SC_GBU STRING, SC_FRANCHISE STRING, SC_BRAND STRING, POM_4_BOX STRING,
PSE STRING, ALLOC_STATUS STRING, KC STRING, KC_DESC STRING, MONTHYEAR STRING, CALENDAR_DT DATE,
PERIOD STRING, CUSTOMER_GROUP STRING, ALLOCATED_QTY DOUBLE, ORDERED_QTY DOUBLE, REMAINING_QTY DOUBLE,
PCT_CONSUMED DOUBLE
"""

VULNERABILITY = """
WEEK_START_DATE DATE, CALYEAR INT, FISCPER STRING, CALWEEK STRING, WEEK_NUM INT, NATIONAL_CODE STRING,
EANUPC STRING, MATERIAL STRING, MATERIAL_DESC STRING, AS_REGION STRING, AS_COO STRING, AS_OP_CO STRING,
AS_GBU STRING, AS_SUB_GBU STRING, REPORT_WEEK DATE, HORIZON_OFFSET BIGINT, SINGLE_SOURCE_FLAG BOOLEAN,
SAFETY_STOCK_DAYS DOUBLE, DAYS_OF_SUPPLY DOUBLE, BACKORDER_RISK_SCORE DOUBLE, FORECAST_ERROR_PCT DOUBLE,
OPEN_PO_COVERAGE_DAYS DOUBLE, RISK_TIER STRING, STATUS STRING
"""

ATP_SNAPSHOT = "as_of_date DATE, material STRING, dc STRING, atp_eaches DOUBLE, atp_cases DOUBLE"

INBOUND_SCHEDULE = "material STRING, dc STRING, inbound_week DATE, inbound_qty_cases DOUBLE"

TABLE_NAMES = (
    "dim_location", "dim_product", "dim_customer", "historical", "shipments",
    "allocation", "vulnerability", "atp_snapshot", "inbound_schedule",
)
DIMENSIONS = ("dim_location", "dim_product", "dim_customer")
FACTS = ("shipments", "historical", "allocation", "vulnerability", "atp_snapshot", "inbound_schedule")
STOCK_TABLES = ("atp_snapshot", "inbound_schedule")

_FIXED = {
    "dim_product": DIM_PRODUCT,
    "dim_customer": DIM_CUSTOMER,
    "dim_location": DIM_LOCATION,
    "historical": HISTORICAL,
    "allocation": ALLOCATION,
    "vulnerability": VULNERABILITY,
    "atp_snapshot": ATP_SNAPSHOT,
    "inbound_schedule": INBOUND_SCHEDULE,
}


_TYPES = {
    "STRING": T.StringType(),
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "DOUBLE": T.DoubleType(),
    "BOOLEAN": T.BooleanType(),
    "DATE": T.DateType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(),
}


def _parse(ddl: str) -> T.StructType:
    """Parse ``name TYPE, ...`` without needing a running session."""
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


def dc_column_names(dcs) -> list[str]:
    """The wide stock columns for each DC, in table order."""
    return [f"{dc}_{metric}_{unit}" for dc in dcs for metric in DC_METRICS for unit in DC_UNITS]


def shipments_schema(dcs) -> T.StructType:
    """Schema of the open-order snapshot for a given DC list."""
    base = _parse(SHIPMENTS_BASE)
    fields = list(base.fields)
    fields += [T.StructField(name, T.DoubleType(), True) for name in dc_column_names(dcs)]
    fields += list(_parse(SHIPMENTS_TOTALS).fields)
    return T.StructType(fields)


def schema_for(table: str, dcs=None) -> T.StructType:
    """Declared schema of ``table``; ``shipments`` needs the DC list."""
    if table == "shipments":
        if dcs is None:
            raise ValueError("the shipments schema needs the list of distribution centers")
        return shipments_schema(dcs)
    if table not in _FIXED:
        raise KeyError(f"no declared schema for table {table!r}")
    return _parse(_FIXED[table])
