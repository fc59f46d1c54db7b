"""Queries against independent DuckDB statements of what they return."""

import os

import duckdb
import pytest

from martflow.plans import change_queries as changeq
from martflow.plans import log_queries as logq
from martflow.plans import report_queries as reportq
from martflow.plans.oracle import ORACLE_SQL

QUERIES = {"dau_total": logq.dau_total, "dau_by_hour": logq.dau_by_hour, "new_devices": logq.new_devices,
           "dau_dedup": logq.dau_dedup, "routing_labels": changeq.routing_labels,
           "first_order_flag": changeq.first_order_flag, "order_date_hour": changeq.order_date_hour,
           "user_gender_name": changeq.user_gender_name, "device_retention": reportq.device_retention}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_duckdb(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in ("app_log", "trade_binlog", "catalog_binlog"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    want = sorted(tuple(str(x) for x in r) for r in con.sql(ORACLE_SQL[name]).fetchall())
    got = sorted(tuple(str(x) for x in r) for r in QUERIES[name](spark, root).collect())
    assert got == want
