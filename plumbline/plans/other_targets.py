"""Jobs that apply model selection and profiling to non-housing data: orders and events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.functions.folds import hash_fold
from plumbline.functions.terms import interaction, level_interaction, square
from plumbline.operators.describe import target_summary
from plumbline.operators.levels import fill_category
from plumbline.operators.lookup import Lookup
from plumbline.regression.selection import select_model
from plumbline.regression.spec import ModelSpec
from plumbline.sources.tables import read_input_table, materialized

_NUMERIC_FEATURES = (
    "n_lines",
    "total_qty",
    "avg_disc",
    "avg_tax",
    "order_year",
    "o_totalprice",
    "c_acctbal",
    "max_qty",
)
_CATEGORICAL_FEATURES = ("n_name", "c_mktsegment", "o_orderpriority", "o_orderstatus")
_SQUARES = (square("total_qty"), square("order_year"), square("o_totalprice"))
_INTERACTIONS = (
    interaction("lines_x_disc", "n_lines", "avg_disc"),
    interaction("year_x_returned", "order_year", "n_returned"),
    level_interaction("nation_x_qty", "n_name", "NATION_7", "total_qty"),
)

#: Candidate models for order revenue, from simple to complex.
REVENUE_LADDER = (
    ModelSpec("M1", ["n_lines"], rung=1),
    ModelSpec("M2", _NUMERIC_FEATURES, rung=2),
    ModelSpec("M3", _NUMERIC_FEATURES, _CATEGORICAL_FEATURES, rung=3),
    ModelSpec("M4", _NUMERIC_FEATURES + _SQUARES, _CATEGORICAL_FEATURES, rung=4),
    ModelSpec(
        "M5",
        _NUMERIC_FEATURES + _SQUARES + _INTERACTIONS,
        _CATEGORICAL_FEATURES,
        rung=5,
    ),
    ModelSpec(
        "M5_alt", _NUMERIC_FEATURES + _INTERACTIONS, _CATEGORICAL_FEATURES, rung=6
    ),
)


def order_revenue_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the candidate order revenue models and select one."""
    # Floating-point sums can differ in the last bit when recomputed, and exact medians need several
    # passes. Materializing keeps the values stable and avoids rerunning joins after executor loss.
    with materialized(_build_order_facts(spark, data_dir)) as facts:
        selection = select_model(
            facts, REVENUE_LADDER, "revenue", hash_fold("o_orderkey")
        )
    return selection.leaderboard.table(spark).select(
        "model", "rung", "cv_mae", "cv_rmse", "cv_adj_r2", "is_best", "is_selected"
    )


def _build_order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one row per order that has line items, a customer and a nation; aggregates skip null/NaN."""
    lineitem, orders, customer, nation = (
        read_input_table(spark, data_dir, name)
        for name in ("lineitem", "orders", "customer", "nation")
    )
    agg_exprs = {
        "revenue": "sum(nanvl(l_extendedprice * (1 - l_discount), NULL))",
        "n_lines": "count(*)",
        "n_returned": "count_if(l_returnflag = 'R')",
        "total_qty": "sum(nanvl(l_quantity, NULL))",
        "max_qty": "max(nanvl(l_quantity, NULL))",
        "avg_disc": "100 * avg(nanvl(l_discount, NULL))",
        "avg_tax": "100 * avg(nanvl(l_tax, NULL))",
    }
    order_aggregates = lineitem.groupBy(F.col("l_orderkey").alias("o_orderkey")).agg(
        *(F.expr(expr).alias(name) for name, expr in agg_exprs.items())
    )

    nations = nation.selectExpr("n_nationkey AS c_nationkey", "n_name").dropna(
        subset="c_nationkey"
    )
    customers = customer.selectExpr(
        "c_custkey AS o_custkey", "c_nationkey", "c_acctbal", "c_mktsegment"
    )
    customer_lookup = Lookup(
        Lookup(nations, ["c_nationkey"]).attach(customers), ["o_custkey"]
    )
    order_headers = orders.selectExpr(
        "o_orderkey",
        "o_custkey",
        "year(o_orderdate) AS order_year",
        "o_totalprice",
        "o_orderpriority",
        "o_orderstatus",
    )
    return (
        customer_lookup.attach(order_headers)
        .drop("o_custkey", "c_nationkey")
        .join(order_aggregates, "o_orderkey")
    )


def event_value_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile event values by type, including the errors of each type's best constant baselines."""
    events = fill_category(read_input_table(spark, data_dir, "events"), ["event_type"])
    return target_summary(events, "value", by=["event_type"]).drop("n_rows")
