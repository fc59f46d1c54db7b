"""Order facts: first orders, enrichment joins and arrival-bounded header-line matching."""

from datetime import datetime, timedelta

from martflow.plans import change_queries as changeq
from martflow.plans import layers
from martflow.plans import report_queries as reportq
from martflow.operators import orders
from martflow.streaming import jobs
from martflow.streaming.jobs import JobPaths


def _canal(table, rows, es=1773000000000, type_="INSERT"):
    return {"data": rows, "es": es, "table": table, "type": type_}


def _header(order_id, user_id, create_time, province="1", final="100.00", original="100.00"):
    # Made-up order header for the test.
    return {"id": str(order_id), "user_id": str(user_id), "province_id": province, "order_status": "1001",
            "final_total_amount": final, "benefit_reduce_amount": "0.00", "original_total_amount": original,
            "feight_fee": "0.00", "create_time": create_time, "expire_time": create_time, "operate_time": None}


def _line(line_id, order_id, sku="1", price="50.00", num="2"):
    return {"id": str(line_id), "order_id": str(order_id), "sku_id": sku, "sku_name": "lamp", "order_price": price,
            "sku_num": num, "create_time": "2026-03-09 10:00:00"}


def _catalog(table, data, ts=1772150400):
    return {"table": table, "type": "bootstrap-insert", "ts": ts, "data": data}


def _write_catalog(topics):
    topics.write("catalog_binlog", [
        (0, 0, "2026-03-01 00:00:00", _catalog("base_province", {"id": 1, "name": "P1", "area_code": "110000",
                                                                "iso_code": "XS-1"})),
        (0, 1, "2026-03-01 00:00:01", _catalog("user_info", {"id": 11, "gender": "F", "birthday": "2000-01-01",
                                                            "user_level": "1"})),
        (0, 2, "2026-03-01 00:00:02", _catalog("sku_info", {"id": 1, "spu_id": 1, "tm_id": 1, "category3_id": 1,
                                                           "price": 50, "sku_name": "lamp Black"})),
        (0, 3, "2026-03-01 00:00:03", _catalog("spu_info", {"id": 1, "spu_name": "lamp"})),
        (0, 4, "2026-03-01 00:00:04", _catalog("base_trademark", {"id": 1, "tm_name": "Brand"})),
        (0, 5, "2026-03-01 00:00:05", _catalog("base_category3", {"id": 1, "name": "lights", "category2_id": 1})),
    ])


def test_first_order_ties_break_by_id(spark, topics):
    topics.write("trade_binlog", [
        (0, 0, "2026-03-09 10:00:00", _canal("order_info", [_header(8, 11, "2026-03-09 10:00:00"),
                                                            _header(7, 11, "2026-03-09 10:00:00")])),
        (0, 1, "2026-03-09 11:00:00", _canal("order_info", [_header(6, 11, "2026-03-09 11:00:00")])),
    ])
    flags = {r["id"]: r["is_first_order"] for r in changeq.first_order_flag(spark, topics.root).collect()}
    assert flags == {6: False, 7: True, 8: False}
    assert [tuple(r) for r in changeq.user_status_rows(spark, topics.root).collect()] == [(11, True)]
    probe = {r["id"]: r["is_new"] for r in changeq.order_history_probe(spark, topics.root).collect()}
    assert probe == {6: True, 7: True, 8: True}


def test_unknown_dimension_keys_drop_or_keep(spark, topics):
    _write_catalog(topics)
    topics.write("trade_binlog", [
        (0, 0, "2026-03-09 10:00:00", _canal("order_info", [_header(1, 11, "2026-03-09 10:00:00"),
                                                            _header(2, 99, "2026-03-09 10:00:00", province="99")])),
        (0, 1, "2026-03-09 10:00:01", _canal("order_detail", [_line(10, 1), _line(11, 1, sku="404")])),
    ])
    assert [r["id"] for r in changeq.order_with_province(spark, topics.root).collect()] == [1]
    assert [r["id"] for r in changeq.order_with_user(spark, topics.root).collect()] == [1]
    assert [r["id"] for r in changeq.detail_with_sku(spark, topics.root).collect()] == [10]
    wh = layers.Warehouse(spark, topics.root)
    kept = orders.with_province(wh.headers, wh.provinces, how="left").collect()
    assert sorted((r["id"], r["province_name"]) for r in kept) == [(1, "P1"), (2, None)]


def test_arrival_bounds_of_both_joins(spark, topics):
    header_at = "2026-03-09 10:00:00"
    offsets = {10: -30, 11: 21, 12: 24, 13: 600, 14: 900}
    records = [(0, 0, header_at, _canal("order_info", [_header(1, 11, header_at)]))]
    for i, (line_id, delta) in enumerate(offsets.items(), start=1):
        at = (datetime.fromisoformat(header_at) + timedelta(seconds=delta)).isoformat(sep=" ")
        records.append((0, i, at, _canal("order_detail", [_line(line_id, 1)])))
    topics.write("trade_binlog", records)
    window = sorted(r["order_detail_id"] for r in changeq.order_window_join(spark, topics.root).collect())
    buffered = sorted(r["order_detail_id"] for r in changeq.order_buffered_join(spark, topics.root).collect())
    assert window == [11]
    assert buffered == [10, 11, 12, 13]
    unmatched = sorted((r["side"], r["id"]) for r in changeq.unmatched_order_rows(spark, topics.root).collect())
    assert unmatched == [("line", 14)]


def test_header_measure_counts_an_order_once_per_line(spark, topics):
    _write_catalog(topics)
    topics.write("trade_binlog", [
        (0, 0, "2026-03-09 10:00:00", _canal("order_info", [_header(1, 11, "2026-03-09 10:00:00", final="100.00",
                                                                    original="250.00")])),
        (0, 1, "2026-03-09 10:00:01", _canal("order_detail", [_line(10, 1), _line(11, 1), _line(12, 1, num="1")])),
    ])
    amount = reportq.order_amount_total(spark, topics.root).collect()[0]["order_amount"]
    header_measure = reportq.order_amount_total(spark, topics.root, measure="final_total_amount").collect()[0]
    assert str(amount) == "100.00"
    assert str(header_measure["order_amount"]) == "300.00"


def test_status_flow_follows_source_time(spark, topics):
    placed = "2026-03-09 10:00:00"
    paid = _header(1, 7, placed) | {"order_status": "1002", "operate_time": "2026-03-09 10:01:30"}
    cancelled = paid | {"order_status": "1003", "operate_time": "2026-03-09 12:00:00"}
    topics.write("trade_binlog", [
        (0, 0, "2026-03-09T10:00:01", _canal("order_info", [_header(1, 7, placed), _header(2, 8, placed)], 1000)),
        (0, 1, "2026-03-09T12:00:01", _canal("order_info", [cancelled], 3000, "UPDATE")),
        (0, 2, "2026-03-09T12:00:05", _canal("order_info", [paid], 2000, "UPDATE")),  # delivered late
        (0, 3, "2026-03-09T12:00:06", _canal("order_info", [paid | {"id": "3"}], 2000, "UPDATE")),  # never inserted
    ])
    rows = {r["id"]: (r["order_status"], r["seconds_to_payment"])
            for r in changeq.order_status_flow(spark, topics.root).collect()}
    assert rows == {1: ("1003", 90), 2: ("1001", None)}


def test_unmatched_rows_come_out_when_the_watermark_passes(spark, topics, tmp_path):
    """Order 1 has its line, also if a late copy of it has none; order 2 and line 30 stay alone; order 9 still waits."""
    topics.write("trade_binlog", [
        (0, 0, "2026-03-09 10:00:00", _canal("order_info", [_header(i, 11, "2026-03-09 10:00:00") for i in (1, 2)])),
        (0, 1, "2026-03-09 10:09:00", _canal("order_detail", [_line(10, 1), _line(30, 3)])),
        (0, 2, "2026-03-09 11:00:00", _canal("order_info", [_header(1, 11, "2026-03-09 10:00:00")])),
        (0, 3, "2026-03-09 15:00:00", _canal("order_info", [_header(9, 11, "2026-03-09 15:00:00")])),
        (0, 4, "2026-03-09 15:00:01", _canal("order_detail", [_line(90, 8)])),
    ])
    paths = JobPaths(str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    rows = jobs.buffered_join_job(spark, f"{topics.root}/trade_binlog.parquet", paths)
    assert sorted(tuple(r) for r in rows.collect()) == [("header", 2, 2), ("line", 30, 3)]


def test_window_and_json_forms_of_orders(spark, topics):
    """A line lies in the eight windows of 24 seconds that cover its first arrival; headers turn into compact JSON."""
    topics.write("trade_binlog", [
        (0, 0, "2026-03-09 10:00:00", _canal("order_info", [_header(1, 11, "2026-03-09 10:00:00")])),
        (0, 1, "2026-03-09 10:00:25", _canal("order_detail", [_line(10, 1)])),
        (0, 2, "2026-03-09 10:05:00", _canal("order_detail", [_line(10, 1)]))])
    windows = sorted((r["window_start"].second, r["window_end"].second)
                     for r in changeq.stream_sliding_window(spark, topics.root).collect())
    assert windows == [(second, second + 24) for second in range(3, 25, 3)]
    text = changeq.row_to_json(spark, topics.root).first()["json"]
    assert text.startswith('{"id":1,"user_id":11,"province_id":1,"order_status":"1001","final_total_amount":100.00,')
    assert [r["topic"] for r in changeq.src_multi_topic(spark, topics.root).collect()] == ["trade_binlog"] * 3
