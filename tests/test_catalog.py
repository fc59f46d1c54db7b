"""Catalog dimensions: projection, the SKU view and its versions, and lookups, from hand-written change records."""

from datetime import datetime
from decimal import Decimal

from martflow.plans import change_queries as changeq
from martflow.plans import sink_queries as sinkq
from martflow.schemas import TOPIC_RECORD
from martflow.sinks.files import Snapshots
from martflow.streaming import jobs
from martflow.streaming.jobs import JobPaths


def _change(table, data, ts=1772150400, type_="insert"):
    # Made-up catalog rows for the test.
    return {"table": table, "type": type_, "ts": ts, "data": data}


SKU = {"id": 1, "spu_id": 1, "tm_id": 1, "category3_id": 1, "price": 50, "sku_name": "lamp"}
PARENTS = [("spu_info", {"id": 1, "spu_name": "lamps"}), ("base_trademark", {"id": "1", "tm_name": "Brand"}),
           ("base_category3", {"id": 1, "name": "lights", "category2_id": 9})]


def _write(topics, changes):
    topics.write("catalog_binlog", [(0, i, "2026-03-01 00:00:00", c) for i, c in enumerate(changes)])


def test_sku_view_keeps_complete_skus_only(spark, topics):
    _write(topics, [_change(t, d) for t, d in PARENTS] + [
        _change("sku_info", SKU), _change("sku_info", dict(SKU, id=2, tm_id=99))])
    rows = [tuple(r) for r in changeq.sku_denormalize(spark, topics.root).collect()]
    assert rows == [(1, 1, 1, 1, Decimal("50.00"), "lamp", "lamps", "Brand", "lights")]
    stored = sorted(r["id"] for r in sinkq.src_jdbc_table(spark, topics.root).collect())
    assert stored == [1, 2]


def test_dimension_rows_have_name_and_parent(spark, topics):
    _write(topics, [_change(t, d) for t, d in PARENTS] + [
        _change("sku_info", SKU), _change("user_info", {"id": 5, "gender": "F"}), _change("spu_info", {"id": "x"})])
    rows = sorted(tuple(r) for r in changeq.dim_decode(spark, topics.root).collect())
    assert rows == [("base_category3", 1, "lights", 9), ("base_trademark", 1, "Brand", None), ("sku_info", 1, "lamp", 1),
                    ("spu_info", 1, "lamps", None), ("user_info", 5, None, None)]


def test_only_sold_skus_stay(spark, topics):
    _write(topics, [_change("sku_info", SKU), _change("sku_info", dict(SKU, id=2))])
    line = {"id": "1", "order_id": "1", "sku_id": "2", "sku_num": "1", "order_price": "5.00"}
    topics.write("trade_binlog", [(0, 0, "2026-03-09 10:00:00", {
        "data": [line, dict(line, id="3")], "es": 1773000000000, "table": "order_detail", "type": "INSERT"})])
    assert [r["id"] for r in changeq.dim_key_prune(spark, topics.root).collect()] == [2]


def test_versions_follow_source_time(spark, topics):
    """The change at second 20 arrives last, the one at 30 changes no kept value, and two share second 40."""
    _write(topics, [_change("sku_info", SKU, 10), _change("sku_info", dict(SKU, price="60", weight=3), 30),
                    _change("sku_info", dict(SKU, price=70), 40), _change("sku_info", dict(SKU, price=80), 40),
                    _change("sku_info", dict(SKU, id="1", price=60), 20), _change("sku_info", SKU, 50, "delete"),
                    _change("sku_info", dict(SKU, id=2, sku_name=None), 10), _change("sku_info", dict(SKU, id=2, sku_name=None), 11)])
    rows = sorted((r["id"], r["valid_from"].timestamp(), r["valid_to"] and r["valid_to"].timestamp(), int(r["price"]),
                   r["is_current"]) for r in changeq.sku_history(spark, topics.root).collect())
    assert rows == [(1, 10, 20, 50, False), (1, 20, 40, 60, False), (1, 40, None, 80, True), (2, 10, None, 50, True)]


def test_view_is_new_after_every_batch(spark, tmp_path):
    landed, view = str(tmp_path / "landed"), str(tmp_path / "view")
    paths = JobPaths(str(tmp_path / "dims"), str(tmp_path / "checkpoint"))
    seen = []
    for offset, price in enumerate((50, 60, 70)):
        record = str(_change("sku_info", dict(SKU, price=price), offset)).replace("'", '"')
        spark.createDataFrame([("catalog", 0, offset, datetime(2026, 3, 1), record)], TOPIC_RECORD).coalesce(1) \
            .write.mode("append").parquet(landed)
        jobs.dim_refresh_job(spark, landed, paths, view)
        seen.append(int(Snapshots(view).read(spark).first()["price"]))
    assert seen == [50, 60, 70]
