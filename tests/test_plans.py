"""Plan shape: batch queries stay inside the JVM and never build Cartesian products."""

import io
import contextlib

import pytest

from martflow.plans import change_queries as changeq
from martflow.plans import log_queries as logq
from martflow.plans import report_queries as reportq

BATCH_QUERIES = [logq.dau_by_hour, logq.new_devices, changeq.first_order_flag, changeq.order_window_join,
                 changeq.amount_allocation, reportq.top_brands, reportq.province_sales, reportq.kpi_summary,
                 reportq.sale_detail_search]


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=[q.__name__ for q in BATCH_QUERIES])
def test_no_python_udf_or_cartesian_product(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan


def test_record_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(changeq.routing_labels(spark, sf001))
    assert "ReadSchema: struct<partition" in plan or "ReadSchema: struct<value" in plan
