"""Splitting paid totals over order lines, exact to the cent."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martflow.operators.allocation import allocate
from martflow.plans import change_queries as changeq
from martflow.plans import layers


def _order(spark, original, final, grosses, order_id=1):
    rows = [(order_id * 100 + i, order_id, Decimal(g), 1, Decimal(original), Decimal(final))
            for i, g in enumerate(grosses)]
    return spark.createDataFrame(rows, "order_detail_id long, order_id long, sku_price decimal(18,2), "
                                       "sku_num long, original_total_amount decimal(18,2), "
                                       "final_total_amount decimal(18,2)")


CASES = [
    ("remainder", "120", "100", ["40", "40", "40"], ["33.33", "33.33", "33.34"], ["33.00", "33.00", "34.00"]),
    ("inexact floats", "30.30", "25", ["10.10", "20.20"], ["8.33", "16.67"], ["8.00", "17.00"]),
    ("one line with freight", "50", "55", ["50"], ["55.00"], ["55.00"]),
    ("a line is missing", "120", "100", ["40", "40"], ["33.33", "33.33"], ["33.00", "33.00"]),
    ("free goods with freight", "0", "5", ["0", "0"], ["5.00", "0.00"], ["5.00", "0.00"]),
]


@pytest.mark.parametrize("name,original,final,grosses,cents,units", CASES, ids=[c[0] for c in CASES])
def test_allocation_cases(spark, name, original, final, grosses, cents, units):
    df = _order(spark, original, final, grosses)
    got = [str(r[0]) for r in allocate(df).orderBy("order_detail_id").select("final_detail_amount").collect()]
    assert got == cents
    whole = [str(r[0]) for r in allocate(df, whole_units=True).orderBy("order_detail_id")
             .select("final_detail_amount").collect()]
    assert whole == units


def test_lines_are_taken_in_id_order_not_input_order(spark):
    df = _order(spark, "120", "100", ["40", "40", "40"]).orderBy(F.desc("order_detail_id"))
    got = {r["order_detail_id"]: str(r["final_detail_amount"]) for r in allocate(df).collect()}
    assert got == {100: "33.33", 101: "33.33", 102: "33.34"}


def test_complete_orders_sum_to_paid_total(spark, sf001):
    alloc = changeq.amount_allocation(spark, sf001)
    wh = layers.Warehouse(spark, sf001)
    lines = wh.lines.select(F.col("id").alias("order_detail_id"), "order_price", "sku_num")
    h = wh.headers.select(F.col("id").alias("order_id"), "final_total_amount", "original_total_amount")
    per_order = (alloc.join(lines, "order_detail_id").join(h, "order_id").groupBy("order_id")
                 .agg(F.sum("final_detail_amount").alias("allocated"),
                      F.sum(F.col("order_price") * F.col("sku_num")).alias("gross"),
                      F.first("final_total_amount").alias("final"),
                      F.first("original_total_amount").alias("original")))
    complete = per_order.where("gross = original")
    assert complete.count() > 0
    assert complete.where("allocated <> final").count() == 0


def test_allocation_continues_across_batches(spark):
    from martflow.operators.allocation import allocate_after, allocation_state
    df = _order(spark, "120", "100", ["40", "40", "40"])
    empty = spark.createDataFrame([], "order_id long, prior_gross_cents decimal(38,0), "
                                      "prior_share_cents decimal(38,0), prior_lines long, prior_closed boolean")
    first = allocate_after(df.where("order_detail_id < 102"), empty)
    second = allocate_after(df.where("order_detail_id = 102"), allocation_state(first))
    got = {r["order_detail_id"]: str(r["final_detail_amount"]) for r in first.unionByName(second).collect()}
    assert got == {100: "33.33", 101: "33.33", 102: "33.34"}
    late_first = allocate_after(df.where("order_detail_id <> 101"), empty)
    late = allocate_after(df.where("order_detail_id = 101"), allocation_state(late_first))
    amounts = [r["final_detail_amount"] for r in late_first.unionByName(late).collect()]
    assert sum(amounts) == Decimal("100.00")
