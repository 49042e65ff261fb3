"""Run every order-intelligence question for one as-of date and keep each answer as a table.

Each question is answered with its default parameters; all share the same
``as_of``. An answer is written as its own table (replacing an earlier one);
an empty answer is an empty table. A question that raises does not stop the
others, but the job fails once all have run.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from orderlens.plans import history, open_orders, snapshots

# question name -> function of (tables, as_of)
QUESTIONS: dict[str, Callable[[Mapping[str, DataFrame], object], DataFrame]] = {
    "open_orders_for_customer": lambda t, a: open_orders.open_orders_for_customer(t["shipments"]),
    "fill_rate_by_customer": lambda t, a: open_orders.fill_rate_by_customer(t["shipments"]),
    "why_orders_short": lambda t, a: open_orders.why_orders_short(t["shipments"]),
    "skus_on_allocation_today": lambda t, a: snapshots.skus_on_allocation_today(t["allocation"]),
    "highest_vulnerability_skus": lambda t, a: snapshots.highest_vulnerability_skus(t["vulnerability"]),
    "etd_by_lane": lambda t, a: history.etd_by_lane(t["historical"]),
    "otif_style_filter": lambda t, a: open_orders.otif_style_filter(t["shipments"]),
    "cut_rate_by_brand": lambda t, a: open_orders.cut_rate_by_brand(t["shipments"]),
    "npi_lines_open": lambda t, a: open_orders.npi_lines_open(t["shipments"]),
    "discontinued_with_open_orders": lambda t, a: open_orders.discontinued_with_open_orders(t["shipments"]),
    "historical_fill_rate_by_month": lambda t, a: history.historical_fill_rate_by_month(t["historical"]),
    "historical_fill_rate_by_dc_last_month":
        lambda t, a: history.historical_fill_rate_by_dc_last_month(t["historical"], a),
    "historical_dollar_fill_rate_by_banner_last_quarter":
        lambda t, a: history.historical_dollar_fill_rate_by_banner_last_quarter(t["historical"], a),
    "lowest_fill_rate_skus_last_month": lambda t, a: history.lowest_fill_rate_skus_last_month(t["historical"], a),
    "dc2_fill_rate_drop_investigation": lambda t, a: history.dc2_fill_rate_drop_investigation(t["historical"]),
    "cuts_by_reason_last_month": lambda t, a: history.cuts_by_reason_last_month(t["historical"], a),
    "cut_share_from_allocation_last_quarter":
        lambda t, a: history.cut_share_from_allocation_last_quarter(t["historical"], a),
    "cut_trace_recent": lambda t, a: history.cut_trace_recent(t["historical"], t["dim_product"], t["allocation"], a),
    "rejection_rate_by_customer_last_quarter":
        lambda t, a: history.rejection_rate_by_customer_last_quarter(t["historical"], a),
    "cancellation_rate_by_reason_this_year":
        lambda t, a: history.cancellation_rate_by_reason_this_year(t["historical"], a),
    "on_time_rate_last_month": lambda t, a: history.on_time_rate_last_month(t["historical"], a),
    "on_time_month_over_month": lambda t, a: history.on_time_month_over_month(t["historical"], a),
    "worst_dc_on_time_this_quarter": lambda t, a: history.worst_dc_on_time_this_quarter(t["historical"], a),
    "late_gi_investigation": lambda t, a: history.late_gi_investigation(t["historical"], a),
    "block_rate_by_code": lambda t, a: open_orders.block_rate_by_code(t["shipments"]),
    "customers_most_blocked": lambda t, a: open_orders.customers_most_blocked(t["shipments"]),
    "allocation_consumption_by_group_this_month":
        lambda t, a: snapshots.allocation_consumption_by_group_this_month(t["allocation"], a),
    "customers_over_90pct_allocation": lambda t, a: snapshots.customers_over_90pct_allocation(t["allocation"]),
    "atp_by_dc_for_sku": lambda t, a: snapshots.atp_by_dc_for_sku(t["atp_snapshot"], t["dim_product"]),
    "inbound_qty_next_4_weeks": lambda t, a: snapshots.inbound_qty_next_4_weeks(t["inbound_schedule"]),
    "red_skus_next_two_weeks": lambda t, a: snapshots.red_skus_next_two_weeks(t["vulnerability"]),
    "vreport_status_distribution_this_week":
        lambda t, a: snapshots.vreport_status_distribution_this_week(t["vulnerability"]),
    "yellow_to_red_movers": lambda t, a: snapshots.yellow_to_red_movers(t["vulnerability"]),
}


class QuestionsFailed(RuntimeError):
    """Raised after every question has run when at least one of them raised."""


def answer_questions(spark: SparkSession, tables: Mapping[str, DataFrame], as_of, output: str | None = None,
                     namespace: str | None = None) -> DataFrame:
    """Write each question's answer as its own table; one row per question with its row count.

    Answers go to ``namespace`` (managed tables) or to Parquet folders under
    ``output``. Row counts are read back from what was written.
    """
    if (output is None) == (namespace is None):
        raise ValueError("give exactly one of output and namespace")
    if namespace is not None:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`")
    counts, errors = [], {}
    for name, question in QUESTIONS.items():
        try:
            answer = question(tables, as_of)
            if namespace is not None:
                answer.write.mode("overwrite").option("overwriteSchema", "true").saveAsTable(f"{namespace}.{name}")
                written = spark.table(f"`{namespace}`.`{name}`")
            else:
                path = f"{output.rstrip('/')}/{name}"
                answer.write.mode("overwrite").parquet(path)
                written = spark.read.parquet(path)
            counts.append((name, written.count()))
        except Exception as exc:  # every question runs; the failures are reported together below
            errors[name] = repr(exc)
    if errors:
        raise QuestionsFailed(f"{len(errors)} question(s) failed: {errors}")
    return spark.createDataFrame(counts, "question string, row_count bigint")
