"""Jobs over a dataset folder: each takes ``(spark, folder)`` and returns a DataFrame.

These are the entry points a scheduler calls. Each reads the tables it needs
from ``folder`` with their declared schemas and runs one analysis with its
default parameters. Reporting periods are relative to ``as_of``; when it is
not given, the as-of date recorded in the snapshot itself is used (see
``Dataset.as_of``), so rerunning a job on a stored snapshot gives the same
answer on any day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.periods import last_month
from orderlens.operators import calendar, enrich, inject, names, quality, risk, sampling, synth, verify
from orderlens.operators import profile
from orderlens.plans import answers, demand, history, lead_times, open_orders, promises, snapshots
from orderlens.sources import catalog, quarantine, sinks
from orderlens.sources import tables as tables_io
from orderlens.sources.tables import Dataset


def _ds(spark: SparkSession, folder: str) -> Dataset:
    return Dataset(spark, folder)


# ------------------------------------------------------------- open orders

def open_orders_for_customer(spark: SparkSession, folder: str, customer: str | None = None) -> DataFrame:
    return open_orders.open_orders_for_customer(_ds(spark, folder)["shipments"], customer)


def fill_rate_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    return open_orders.fill_rate_by_customer(_ds(spark, folder)["shipments"])


def why_orders_short(spark: SparkSession, folder: str) -> DataFrame:
    return open_orders.why_orders_short(_ds(spark, folder)["shipments"])


def otif_style_filter(spark: SparkSession, folder: str) -> DataFrame:
    return open_orders.otif_style_filter(_ds(spark, folder)["shipments"])


def cut_rate_by_brand(spark: SparkSession, folder: str) -> DataFrame:
    return open_orders.cut_rate_by_brand(_ds(spark, folder)["shipments"])


def npi_lines_open(spark: SparkSession, folder: str) -> DataFrame:
    return open_orders.npi_lines_open(_ds(spark, folder)["shipments"])


def discontinued_with_open_orders(spark: SparkSession, folder: str) -> DataFrame:
    return open_orders.discontinued_with_open_orders(_ds(spark, folder)["shipments"])


def block_rate_by_code(spark: SparkSession, folder: str) -> DataFrame:
    return open_orders.block_rate_by_code(_ds(spark, folder)["shipments"])


def customers_most_blocked(spark: SparkSession, folder: str) -> DataFrame:
    return open_orders.customers_most_blocked(_ds(spark, folder)["shipments"])


# ----------------------------------------------------------------- history

def historical_fill_rate_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return history.historical_fill_rate_by_month(_ds(spark, folder)["historical"])


def historical_fill_rate_by_dc_last_month(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    ds = _ds(spark, folder)
    return history.historical_fill_rate_by_dc_last_month(ds["historical"], ds.as_of(as_of))


def historical_dollar_fill_rate_by_banner_last_quarter(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    ds = _ds(spark, folder)
    return history.historical_dollar_fill_rate_by_banner_last_quarter(ds["historical"], ds.as_of(as_of))


def lowest_fill_rate_skus_last_month(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    ds = _ds(spark, folder)
    return history.lowest_fill_rate_skus_last_month(ds["historical"], ds.as_of(as_of))


def dc2_fill_rate_drop_investigation(spark: SparkSession, folder: str) -> DataFrame:
    return history.dc2_fill_rate_drop_investigation(_ds(spark, folder)["historical"])


def cuts_by_reason_last_month(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    ds = _ds(spark, folder)
    return history.cuts_by_reason_last_month(ds["historical"], ds.as_of(as_of))


def cut_share_from_allocation_last_quarter(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    ds = _ds(spark, folder)
    return history.cut_share_from_allocation_last_quarter(ds["historical"], ds.as_of(as_of))


def cut_trace_recent(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    ds = _ds(spark, folder)
    return history.cut_trace_recent(ds["historical"], ds["dim_product"], ds["allocation"], ds.as_of(as_of))


def rejection_rate_by_customer_last_quarter(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    ds = _ds(spark, folder)
    return history.rejection_rate_by_customer_last_quarter(ds["historical"], ds.as_of(as_of))


def cancellation_rate_by_reason_this_year(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    ds = _ds(spark, folder)
    return history.cancellation_rate_by_reason_this_year(ds["historical"], ds.as_of(as_of))


def on_time_rate_last_month(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    ds = _ds(spark, folder)
    return history.on_time_rate_last_month(ds["historical"], ds.as_of(as_of))


def on_time_month_over_month(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    ds = _ds(spark, folder)
    return history.on_time_month_over_month(ds["historical"], ds.as_of(as_of))


def worst_dc_on_time_this_quarter(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    ds = _ds(spark, folder)
    return history.worst_dc_on_time_this_quarter(ds["historical"], ds.as_of(as_of))


def late_gi_investigation(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    ds = _ds(spark, folder)
    return history.late_gi_investigation(ds["historical"], ds.as_of(as_of))


def etd_by_lane(spark: SparkSession, folder: str) -> DataFrame:
    return history.etd_by_lane(_ds(spark, folder)["historical"])


# --------------------------------------------------------------- snapshots

def skus_on_allocation_today(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots.skus_on_allocation_today(_ds(spark, folder)["allocation"])


def allocation_consumption_by_group_this_month(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    ds = _ds(spark, folder)
    return snapshots.allocation_consumption_by_group_this_month(ds["allocation"], ds.as_of(as_of))


def customers_over_90pct_allocation(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots.customers_over_90pct_allocation(_ds(spark, folder)["allocation"])


def atp_by_dc_for_sku(spark: SparkSession, folder: str) -> DataFrame:
    ds = _ds(spark, folder)
    return snapshots.atp_by_dc_for_sku(ds["atp_snapshot"], ds["dim_product"])


def inbound_qty_next_4_weeks(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots.inbound_qty_next_4_weeks(_ds(spark, folder)["inbound_schedule"])


def highest_vulnerability_skus(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots.highest_vulnerability_skus(_ds(spark, folder)["vulnerability"])


def red_skus_next_two_weeks(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots.red_skus_next_two_weeks(_ds(spark, folder)["vulnerability"])


def vreport_status_distribution_this_week(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots.vreport_status_distribution_this_week(_ds(spark, folder)["vulnerability"])


def yellow_to_red_movers(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots.yellow_to_red_movers(_ds(spark, folder)["vulnerability"])


# ----------------------------------------------------------------- quality

def check_non_empty(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_non_empty(_ds(spark, folder))


def check_references(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_references(_ds(spark, folder))


def check_ordered(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_ordered(_ds(spark, folder))


def check_identities(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_identities(_ds(spark, folder))


def check_conditional_rules(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_conditional_rules(_ds(spark, folder))


def check_domains(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_domains(_ds(spark, folder))


def check_ranges(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_ranges(_ds(spark, folder))


def check_uniform_status(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_uniform_status(_ds(spark, folder))


def quality_report(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Every rule in one job; the report is written as a table to ``output`` or a new folder and read back."""
    target = output or sinks.default_output(spark, "quality")
    quality.quality_report(_ds(spark, folder)).coalesce(1).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


# ------------------------------------------------- calendars and enrichment

def daily_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return calendar.daily_calendar(_ds(spark, folder)["historical"])


def weekly_calendar(spark: SparkSession, folder: str, align_monday: bool = False) -> DataFrame:
    return calendar.weekly_calendar(_ds(spark, folder)["historical"], align_monday=align_monday)


def fiscal_label_check(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.fiscal_label_check(_ds(spark, folder)["historical"])


def forward_week_grid(spark: SparkSession, folder: str, as_of=None, weeks: int = 14) -> DataFrame:
    ds = _ds(spark, folder)
    return calendar.forward_week_grid(ds["dim_product"], ds["dim_location"], ds.as_of(as_of), weeks)


def attach_current_risk(spark: SparkSession, folder: str) -> DataFrame:
    ds = _ds(spark, folder)
    return enrich.attach_current_risk(ds["shipments"], ds["vulnerability"])


def attach_weekly_risk(spark: SparkSession, folder: str) -> DataFrame:
    ds = _ds(spark, folder)
    return enrich.attach_weekly_risk(ds["historical"], ds["vulnerability"])


def parent_attributes(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.parent_attributes(_ds(spark, folder)["dim_product"])


def allocation_week_flags(spark: SparkSession, folder: str) -> DataFrame:
    ds = _ds(spark, folder)
    return enrich.allocation_week_flags(ds["historical"], ds["dim_product"], ds["allocation"])


def pivot_inventory(spark: SparkSession, folder: str) -> DataFrame:
    ds = _ds(spark, folder)
    return enrich.pivot_inventory(ds["atp_snapshot"], ds["dim_location"])


def to_cases(spark: SparkSession, folder: str) -> DataFrame:
    ds = _ds(spark, folder)
    return enrich.to_cases(ds["atp_snapshot"], ds["dim_product"])


def open_order_measures(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.open_order_measures(_ds(spark, folder)["shipments"])


def allocation_measures(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.allocation_measures(_ds(spark, folder)["allocation"])


def denormalize_open_lines(spark: SparkSession, folder: str) -> DataFrame:
    ds = _ds(spark, folder)
    return enrich.denormalize_open_lines(ds["shipments"], ds["dim_product"], ds["dim_location"], ds["dim_customer"])


def decode_check(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.decode_check(_ds(spark, folder)["historical"])


def dedupe_names(spark: SparkSession, folder: str) -> DataFrame:
    return names.dedupe_names(_ds(spark, folder)["dim_customer"])


def latest_risk_per_material(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.latest_risk_per_material(_ds(spark, folder)["vulnerability"])


def project_horizon(spark: SparkSession, folder: str, weeks: int = 13) -> DataFrame:
    out = risk.project_horizon(_ds(spark, folder)["vulnerability"], weeks)
    return out.select(*risk.PROJECT_HORIZON_COLUMNS)


# ------------------------------------------------------- draws and samples

ALLOCATION_KEY = ("PARENT_CODE", "CALENDAR_DT", "PERIOD", "CUSTOMER_GROUP")
DEFAULT_SEED = 20260318


def keyed_draws(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Repeatable uniform, integer, Bernoulli, sparse and identifier draws on every allocation row."""
    alloc = _ds(spark, folder)["allocation"].select(*ALLOCATION_KEY)
    return sampling.with_keyed_draws(alloc, ALLOCATION_KEY, seed)


def with_distribution(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Repeatable normal, lognormal, gamma, beta and scaled draws on every allocation row."""
    alloc = _ds(spark, folder)["allocation"].select(*ALLOCATION_KEY, "ALLOCATED_QTY")
    return sampling.with_distributions(alloc, ALLOCATION_KEY, seed).drop("ALLOCATED_QTY")


def weighted_category(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED, biased_dc: str = "QB27") -> DataFrame:
    """Weighted order types, gated block pairs and a DC-biased cut reason on every history line."""
    hist = sampling.with_row_key(_ds(spark, folder)["historical"])
    biased = (F.col("CANCELLED_FL") == "NO") & (F.col("PLNT_CD") == biased_dc)
    out = sampling.weighted_categories(hist, F.col("_row_key").cast("string"), seed, biased)
    return out.select("MATERIAL", "PLNT_CD", "CANCELLED_FL", "order_type", "block_cd", "block_desc", "cut_reason")


def group_effect(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """One base lead time per lane (customer segment, DC), shared by all of the lane's lines."""
    return sampling.group_effect(_ds(spark, folder)["historical"], ["CUST_SEG_CD", "PLNT_CD"], seed)


def sample_exact(spark: SparkSession, folder: str, k: int = 1000, seed: int = DEFAULT_SEED, by=None,
                 fraction: float | None = None) -> DataFrame:
    """Exactly min(k, n) history lines without replacement (or per group of ``by``)."""
    hist = _ds(spark, folder)["historical"]
    if fraction is not None:
        return sampling.sample_exact(hist, seed, fraction=fraction, by=by)
    return sampling.sample_exact(hist, seed, k=k, by=by)


def sample_foreign_keys(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """A uniformly drawn product for every open line, so synthesized lines have valid keys."""
    ds = _ds(spark, folder)
    out = sampling.sample_foreign_keys(ds["shipments"], ds["dim_product"], "material", seed, "sampled_material")
    return out.select("Sales_Doc", "Item", "sampled_material")


def expand_hierarchy(spark: SparkSession, folder: str, n="draw", seed: int = DEFAULT_SEED) -> DataFrame:
    """Fan every banner of the customer dimension out to numbered child rows."""
    customers = _ds(spark, folder)["dim_customer"]
    return sampling.expand_hierarchy(customers, "key_cust_num", "key_cust_nm", n=n, seed=seed,
                                     keep=("cust_seg_cd",)).select(
        "key_cust_num", "key_cust_nm", "cust_seg_cd", "child_index", "child_name", "child_key")


# ------------------------------------------------------ incident injection

FILL_DROP_COLUMNS = ["MATERIAL", "PLNT_CD", "PLNT_NM", "FST_PLAN_GI_DT", "ORDR_QTY", "DELV_QTY", "CUT_QTY",
                     "ORDR_VAL", "DELV_VAL", "CANCELLED_FL", "CANCELLED_RSN_CD", "CUT_RSN_PRIM_CD",
                     "CUT_RSN_PRIM_DESC"]


def force_cut(spark: SparkSession, folder: str, dc: str = "QB27", fraction: float = 0.6, as_of=None) -> DataFrame:
    """History with a 60% allocation cut forced on one DC's lines of last month (all columns)."""
    ds = _ds(spark, folder)
    start, end = last_month(ds.as_of(as_of))
    cond = (F.col("PLNT_CD") == dc) & (F.col("FST_PLAN_GI_DT") >= F.lit(start)) & (F.col("FST_PLAN_GI_DT") < F.lit(end))
    return inject.force_cut(ds["historical"], cond, fraction)


def inject_fill_drop(spark: SparkSession, folder: str, as_of=None, seed: int = DEFAULT_SEED) -> DataFrame:
    ds = _ds(spark, folder)
    out, _ = inject.inject_fill_drop(ds["historical"], ds["dim_location"], ds.as_of(as_of), seed)
    return out.select(*FILL_DROP_COLUMNS)


def inject_block(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    out, _ = inject.inject_block(_ds(spark, folder)["shipments"], seed)
    return out.select("Sales_Doc", "Item", "KEY_CUST_NUM", "DELIVERY_BLOCK_CD", "DELIVERY_BLOCK_DESC")


def inject_status_shift(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    out, _ = inject.inject_status_shift(_ds(spark, folder)["vulnerability"], seed)
    return out.select("MATERIAL", "WEEK_START_DATE", "HORIZON_OFFSET", "STATUS", "RISK_TIER", "BACKORDER_RISK_SCORE")


def inject_over_allocation(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    ds = _ds(spark, folder)
    alloc, _, _ = inject.inject_over_allocation(ds["allocation"], ds["historical"], ds["dim_product"], seed)
    return alloc.select("PARENT_CODE", "CALENDAR_DT", "PERIOD", "CUSTOMER_GROUP", "ALLOC_STATUS", "KC",
                        "ALLOCATED_QTY", "ORDERED_QTY", "REMAINING_QTY", "PCT_CONSUMED")


def inject_late_shipments(spark: SparkSession, folder: str, as_of=None, seed: int = DEFAULT_SEED) -> DataFrame:
    ds = _ds(spark, folder)
    out, _ = inject.inject_late_shipments(ds["historical"], ds["dim_location"], ds.as_of(as_of), seed)
    return out.select("PLNT_CD", "FST_PLAN_GI_DT", "CUST_REQ_DELV_DT", "FST_ACTL_SHIP_DT", "LATE_FL_MAD_IND")


def inject_and_verify(spark: SparkSession, folder: str, output: str | None = None, as_of=None,
                      seed: int = DEFAULT_SEED) -> DataFrame:
    """Plant all five incidents in copies of the tables, then confirm each is detectable.

    The injected tables are written as new tables to ``output`` or a new folder,
    next to a ``keys`` table, and the checks read them back; the input folder is
    never touched.
    """
    ds = _ds(spark, folder)
    names = ["historical", "shipments", "vulnerability", "allocation", "dim_product", "dim_location"]
    changed, keys = inject.inject_all({n: ds[n] for n in names}, ds.as_of(as_of), seed)
    target = output or sinks.default_output(spark, "injected")
    written = {n: changed[n] for n in ("historical", "shipments", "vulnerability", "allocation")}
    sinks.each_table(written, lambda n, df: df.write.mode("overwrite").parquet(f"{target}/{n}"))
    changed |= {n: spark.read.parquet(f"{target}/{n}") for n in written}
    key_rows = [(scenario, k, str(v)) for scenario, kv in keys.items() for k, v in kv.items()]
    spark.createDataFrame(key_rows, "scenario string, key string, value string") \
        .write.mode("overwrite").parquet(f"{target}/keys")
    return verify.verify_all(changed, keys)


# --------------------------------------------------------------- synthesis

def synth_atp(spark: SparkSession, folder: str, as_of=None, seed: int = DEFAULT_SEED) -> DataFrame:
    ds = _ds(spark, folder)
    return synth.synth_atp(ds["dim_product"], ds["dim_location"], ds["vulnerability"], ds.as_of(as_of), seed)


def synth_inbound(spark: SparkSession, folder: str, as_of=None, seed: int = DEFAULT_SEED, weeks: int = 14) -> DataFrame:
    ds = _ds(spark, folder)
    return synth.synth_inbound(ds["dim_product"], ds["dim_location"], ds["vulnerability"], ds.as_of(as_of), seed,
                               weeks)


def synth_allocation(spark: SparkSession, folder: str, as_of=None, seed: int = DEFAULT_SEED, days: int = 90) -> DataFrame:
    ds = _ds(spark, folder)
    series = enrich.weekly_series(ds["vulnerability"])
    out = synth.synth_allocation(ds["dim_product"], ds["dim_customer"], series, ds.as_of(as_of), seed, days)
    return out.select("PARENT_CODE", "CALENDAR_DT", "PERIOD", "CUSTOMER_GROUP", "ALLOC_STATUS", "KC",
                      "ALLOCATED_QTY", "ORDERED_QTY", "REMAINING_QTY", "PCT_CONSUMED")


# ------------------------------------------------- loading, export, publish

def load_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Read every table of the folder with its declared schema and register it by name."""
    return tables_io.load_tables(spark, folder)


def export_csv(spark: SparkSession, folder: str, output: str | None = None, compression: str = "gzip") -> DataFrame:
    """Write a headed CSV copy of every table, compressed unless told otherwise; one row per table with its row count."""
    target = output or sinks.default_output(spark, "csv")
    return sinks.table_sizes(spark, sinks.write_csv(tables_io.read_tables(spark, folder), target, compression))


def data_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Type, smallest example and description of every column of every table."""
    return profile.profile_tables(spark, tables_io.read_tables(spark, folder))


def publish_tables(spark: SparkSession, folder: str, namespace: str = "orderlens", parquet_copy: str | None = None,
                   partition_by=None) -> DataFrame:
    """Validate the dataset, then publish every table with descriptions into ``namespace``.

    Parquet copies go to ``parquet_copy`` or a new folder. Raises ``QualityGateError``
    and writes nothing when any quality rule fails.
    """
    parquet_copy = parquet_copy or sinks.default_output(spark, "published")
    tables = tables_io.read_tables(spark, folder)
    return catalog.publish_checked(spark, tables, namespace, partition_by=partition_by, parquet_copy=parquet_copy)


def quarantine_bad_rows(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the dataset without the rows that break quality rules to ``output`` or a new folder, and those rows beside it."""
    target = output or sinks.default_output(spark, "quarantine")
    return quarantine.quarantine(spark, tables_io.read_tables(spark, folder), target)


def publish_clean_tables(spark: SparkSession, folder: str, namespace: str = "orderlens", output: str | None = None,
                         partition_by=None) -> DataFrame:
    """Set aside the rows that break quality rules, then publish the rest like ``publish_tables``."""
    target = output or sinks.default_output(spark, "quarantine")
    quarantine_bad_rows(spark, folder, target)
    return publish_tables(spark, f"{target}/clean", namespace, partition_by=partition_by)


def verify_published_tables(spark: SparkSession, folder: str, namespace: str = "orderlens", output: str | None = None) -> DataFrame:
    """Compare the tables in ``namespace`` with those of the folder.

    A look at ten rows of each published table is written to ``output`` or a new folder, under the table's name.
    """
    target = output or sinks.default_output(spark, "preview")
    for row in catalog.list_tables(spark, namespace).collect():
        catalog.preview(spark, namespace, row.tableName).write.mode("overwrite").json(f"{target}/{row.tableName}")
    return catalog.verify_published(spark, tables_io.read_tables(spark, folder), namespace)


def answer_questions(spark: SparkSession, folder: str, output: str | None = None, namespace: str | None = None,
                     as_of=None) -> DataFrame:
    """Answer all 33 questions for one as-of date and write each answer as its own table."""
    ds = _ds(spark, folder)
    if output is None and namespace is None:
        output = sinks.default_output(spark, "answers")
    return answers.answer_questions(spark, ds, ds.as_of(as_of), output=output, namespace=namespace)


def stock_cover_by_material(spark: SparkSession, folder: str) -> DataFrame:
    """ATP plus near-term inbound against the open-order book, per material and DC."""
    ds = _ds(spark, folder)
    return snapshots.stock_cover_by_material(ds["atp_snapshot"], ds["inbound_schedule"], ds["shipments"],
                                             ds["dim_product"])


def cut_share_in_allocation_weeks(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Trailing-quarter cut cases per DC and month, with the share cut while the parent was on allocation."""
    ds = _ds(spark, folder)
    return history.cut_share_in_allocation_weeks(ds["historical"], ds["dim_product"], ds["allocation"],
                                                 ds.as_of(as_of))


def open_book_aging(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Open lines and their value by days since creation and block state per DC."""
    ds = _ds(spark, folder)
    return open_orders.open_book_aging(ds["shipments"], ds.as_of(as_of))


def delivery_measures_check(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the order history whose stored quantities, values or late flag disagree with their outcome."""
    ds = _ds(spark, folder)
    return history.delivery_measures_check(ds["historical"], ds["dim_product"])


def late_shipment_rate_by_lane_week(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Late-flag share of shipped lines per lane and GI week over the last eight weeks."""
    ds = _ds(spark, folder)
    return history.late_shipment_rate_by_lane_week(ds["historical"], ds.as_of(as_of))


def promise_open_orders(spark: SparkSession, folder: str) -> DataFrame:
    """When stock and scheduled receipts can cover each open line that is confirmed short."""
    ds = _ds(spark, folder)
    return promises.promise_open_orders(ds["shipments"], ds["atp_snapshot"], ds["inbound_schedule"], ds["dim_product"])


def estimate_lead_times(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Days from creation to shipping, estimated for every open line and tested on recent ones."""
    ds = _ds(spark, folder)
    return lead_times.estimate_lead_times(ds["historical"], ds["shipments"], ds["dim_customer"], ds["vulnerability"],
                                          ds.as_of(as_of))


def open_orders_at_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Open order value per key customer, shipping week and supply status."""
    ds = _ds(spark, folder)
    return open_orders.open_orders_at_risk(ds["shipments"], ds["vulnerability"])


def code_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every business code with its meaning and its uses in the order and allocation tables."""
    return enrich.code_usage(_ds(spark, folder))


def trace_short_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What explains each open line that is confirmed short."""
    ds = _ds(spark, folder)
    return promises.trace_short_lines(ds["shipments"], ds["allocation"], ds["vulnerability"], ds["atp_snapshot"], ds["inbound_schedule"])


def rebalance_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Stock to move between DCs so that as much as possible of the short open lines is served."""
    ds = _ds(spark, folder)
    return promises.rebalance_stock(ds["shipments"], ds["atp_snapshot"])


def allocation_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Every stretch of time a parent was on allocation, with the cases cut for it."""
    ds = _ds(spark, folder)
    return snapshots.allocation_episodes(ds["allocation"], ds["historical"], ds["dim_product"])


def explain_fill_rate_change(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Where last month's change in fill rate came from, by DC, customer and brand."""
    ds = _ds(spark, folder)
    return history.explain_fill_rate_change(ds["historical"], ds.as_of(as_of))


def forecast_demand(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Weekly demand per material and DC for the next 13 weeks, tested on the last 13."""
    ds = _ds(spark, folder)
    return demand.forecast_demand(ds["historical"], ds.as_of(as_of))
