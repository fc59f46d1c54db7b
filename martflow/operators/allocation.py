"""Split each order's paid total over its lines, exactly to the cent.

For an order's lines taken in ``order_detail_id`` order::

    gross   = sku_price * sku_num
    share   = round_half_up(gross * final_total / original_total, 2)   (0 when original is 0)
    closing = the first line at which the running gross equals original_total
    amount  = final_total - sum(earlier shares)   on the closing line
              share                               on every other line

A complete order therefore sums to ``final_total_amount`` exactly; an order
whose lines never reach the original total has no closing line.  All sums are
integer cents, so no binary floating point is involved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martflow.functions.money import CENTS, from_cents, line_gross_cents, share_cents, to_cents


def with_line_share(wide: DataFrame, price: str = "sku_price", quantity: str = "sku_num") -> DataFrame:
    """Add ``gross_cents`` and ``share_cents`` (the rounded proportional share) to each line."""
    gross = line_gross_cents(F.col(price), F.col(quantity))
    return (wide.withColumn("gross_cents", gross)
            .withColumn("share_cents", share_cents(F.col("gross_cents"), to_cents(F.col("final_total_amount")),
                                                   to_cents(F.col("original_total_amount")))))


def allocate(wide: DataFrame, whole_units: bool = False) -> DataFrame:
    """Add ``final_detail_amount`` to every wide row.

    ``whole_units=True`` reproduces the truncating variant in which shares
    lose their cents (a share of 33.33 becomes 33).
    """
    df = with_line_share(wide)
    if whole_units:
        df = df.withColumn("share_cents", (F.floor(F.col("share_cents") / 100) * 100).cast(CENTS))
    w = Window.partitionBy("order_id").orderBy("order_detail_id")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    original = to_cents(F.col("original_total_amount"))
    running = F.sum("gross_cents").over(upto)
    previous = F.sum("gross_cents").over(before)
    earlier_shares = F.coalesce(F.sum("share_cents").over(before), F.lit(0).cast(CENTS))
    closing = (running == original) & (previous.isNull() | (previous != original))
    amount = F.when(closing, to_cents(F.col("final_total_amount")) - earlier_shares).otherwise(F.col("share_cents"))
    return (df.withColumn("final_detail_amount", from_cents(amount))
            .drop("gross_cents", "share_cents"))


def allocate_after(new_rows: DataFrame, prior: DataFrame) -> DataFrame:
    """Allocate newly arrived lines, continuing each order from the lines already allocated.

    ``prior`` has one row per order seen before: ``prior_gross_cents``,
    ``prior_share_cents``, ``prior_lines`` and ``prior_closed``.  New lines
    are taken in id order after the earlier ones; the closing line is the
    first at which the running gross (earlier plus new) reaches the original
    total, unless the order already closed.  With no prior rows this is
    exactly :func:`allocate`.  Adds ``gross_cents``, ``share_cents`` and
    ``is_closing`` for the next micro-batch.
    """
    df = with_line_share(new_rows).join(prior, "order_id", "left")
    zero = F.lit(0).cast(CENTS)
    prior_gross = F.coalesce(F.col("prior_gross_cents").cast(CENTS), zero)
    prior_shares = F.coalesce(F.col("prior_share_cents").cast(CENTS), zero)
    prior_lines = F.coalesce(F.col("prior_lines"), F.lit(0))
    prior_closed = F.coalesce(F.col("prior_closed"), F.lit(False))
    w = Window.partitionBy("order_id").orderBy("order_detail_id")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    original = to_cents(F.col("original_total_amount"))
    running = prior_gross + F.sum("gross_cents").over(upto)
    in_batch_before = F.sum("gross_cents").over(before)
    previous = F.when(in_batch_before.isNull() & (prior_lines == 0), F.lit(None).cast(CENTS)) \
        .otherwise(prior_gross + F.coalesce(in_batch_before, zero))
    earlier_shares = prior_shares + F.coalesce(F.sum("share_cents").over(before), zero)
    closing = ~prior_closed & (running == original) & (previous.isNull() | (previous != original))
    amount = F.when(closing, to_cents(F.col("final_total_amount")) - earlier_shares).otherwise(F.col("share_cents"))
    return (df.withColumn("is_closing", closing)
            .withColumn("final_detail_amount", from_cents(amount))
            .drop("prior_gross_cents", "prior_share_cents", "prior_lines", "prior_closed"))


def allocation_state(allocated: DataFrame) -> DataFrame:
    """Per-order running totals of lines already allocated, the input ``prior`` of :func:`allocate_after`."""
    return allocated.groupBy("order_id").agg(
        F.sum("gross_cents").alias("prior_gross_cents"), F.sum("share_cents").alias("prior_share_cents"),
        F.count(F.lit(1)).alias("prior_lines"), F.max("is_closing").alias("prior_closed"))
