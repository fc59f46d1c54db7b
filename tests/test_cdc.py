"""Change-feed unwrapping, keep rules, routing, decoding and keyed upserts."""

from martflow.plans import change_queries as changeq
from martflow.plans import sink_queries as sinkq


def _canal(table, type_, rows, es=1773000000000):
    return {"data": rows, "database": "shop_trade", "es": es, "isDdl": False, "table": table, "type": type_}


def _maxwell(table, type_, data=..., ts=1773000000):
    rec = {"database": "shop_catalog", "table": table, "type": type_, "ts": ts}
    if data is not ...:
        rec["data"] = data
    return rec


# Made-up order and catalog rows for the test.
HEADER = {"id": "1", "user_id": "11", "province_id": "1", "order_status": "1001", "final_total_amount": "100.00",
          "benefit_reduce_amount": "20.00", "original_total_amount": "120.00", "feight_fee": "0.00",
          "create_time": "2026-03-09 10:00:00", "expire_time": "2026-03-09 10:15:00", "operate_time": None}


def test_array_envelopes_unwrap_per_element(spark, topics):
    topics.write("trade_binlog", [
        (0, 0, "2026-03-09 10:00:00", _canal("order_detail", "INSERT", [{"id": "1"}, {"id": "2"}])),
        (0, 1, "2026-03-09 10:00:01", _canal("order_status_log", "ALTER", None)),
        (0, 2, "2026-03-09 10:00:02", _canal("order_detail", "INSERT", [{}])),
    ])
    rows = sorted((r["offset"], r["pos"], r["payload"]) for r in changeq.cdc_canal_rows(spark, topics.root).collect())
    assert rows == [(0, 0, '{"id":"1"}'), (0, 1, '{"id":"2"}'), (2, 0, "{}")]


def test_keep_rules(spark, topics):
    topics.write("trade_binlog", [
        (0, 0, "2026-03-09 10:00:00", _canal("order_info", "INSERT", [HEADER])),
        (0, 1, "2026-03-09 10:00:01", _canal("order_info", "UPDATE", [HEADER])),
        (0, 2, "2026-03-09 10:00:02", _canal("order_detail", "UPDATE", [{"id": "5"}])),
        (0, 3, "2026-03-09 10:00:03", _canal("order_detail", "DELETE", [{"id": "6"}])),
        (0, 4, "2026-03-09 10:00:04", _canal("payment_info", "INSERT", [{"id": "7"}])),
        (0, 5, "2026-03-09 10:00:05", _canal("order_detail", "INSERT", [{}])),
    ])
    topics.write("catalog_binlog", [
        (0, 0, "2026-03-01 00:00:00", _maxwell("user_info", "bootstrap-insert", {"id": 3})),
        (0, 1, "2026-03-01 00:00:01", _maxwell("user_info", "bootstrap-start", {})),
        (0, 2, "2026-03-01 00:00:02", _maxwell("user_info", "table-alter")),
        (0, 3, "2026-03-01 00:00:03", _maxwell("user_info", "delete", {"id": 3})),
    ])
    kept = sorted((r["table"], r["op"]) for r in changeq.cdc_insert_only(spark, topics.root).collect())
    assert kept == [("order_detail", "update"), ("order_info", "insert"), ("user_info", "bootstrap-insert")]
    filtered = sorted((r["table"], r["op"]) for r in changeq.cdc_filter(spark, topics.root).collect())
    assert filtered == [("order_detail", "update"), ("order_info", "insert"), ("order_info", "update"),
                        ("user_info", "bootstrap-insert")]
    topics_seen = {r["topic"] for r in changeq.src_topic_demux(spark, topics.root).collect()}
    assert topics_seen == {"ods_order_info", "ods_order_detail", "ods_user_info"}


def test_quoted_numbers_decode_and_bad_rows_are_rejected(spark, topics):
    bad = dict(HEADER, id="2", final_total_amount="NaN")
    quoted_line = {"id": "10", "order_id": "1", "sku_id": "3", "sku_num": "2", "order_price": "12.50"}
    bad_line = {"id": "11", "order_id": "1", "sku_id": "3", "sku_num": "2x", "order_price": "12.50"}
    topics.write("trade_binlog", [
        (0, 0, "2026-03-09 10:00:00", _canal("order_info", "INSERT", [HEADER, bad])),
        (0, 1, "2026-03-09 10:00:01", _canal("order_detail", "INSERT", [quoted_line, bad_line])),
    ])
    headers = changeq.order_info_decode(spark, topics.root).collect()
    assert [(h["id"], str(h["final_total_amount"]), str(h["freight_fee"])) for h in headers] == [(1, "100.00", "0.00")]
    lines = changeq.order_detail_decode(spark, topics.root).collect()
    assert [(r["id"], r["sku_num"], str(r["order_price"])) for r in lines] == [(10, 2, "12.50")]
    from martflow.plans import report_queries as reportq
    reasons = sorted(r["reason"] for r in reportq.decode_rejects(spark, topics.root).collect())
    assert reasons == ["order_detail: unparsable sku_num", "order_info: unparsable final_total_amount"]


def test_lenient_id_raw_text(spark, topics):
    topics.write("catalog_binlog", [
        (0, 0, "2026-03-01 00:00:00", _maxwell("spu_info", "insert", {"id": 7, "spu_name": "a"})),
        (0, 1, "2026-03-01 00:00:01", _maxwell("spu_info", "insert", {"id": "7", "spu_name": "b"})),
        (0, 2, "2026-03-01 00:00:02", _maxwell("spu_info", "insert", {"id": "x", "spu_name": "c"})),
    ])
    got = sorted((r["raw"], r["id"]) for r in changeq.lenient_numbers(spark, topics.root).collect())
    assert got == [('"7"', 7), ('"x"', None), ("7", 7)]


def test_latest_change_wins_by_source_order_not_arrival(spark, topics):
    topics.write("catalog_binlog", [
        (0, 0, "2026-03-01 00:00:00", _maxwell("base_trademark", "update", {"id": 1, "tm_name": "second"}, ts=2)),
        (0, 1, "2026-03-01 00:00:01", _maxwell("base_trademark", "update", {"id": 1, "tm_name": "first"}, ts=1)),
    ])
    rows = sinkq.sink_keyed_upsert(spark, topics.root).collect()
    assert [(r["table"], r["id"], r["payload"]) for r in rows] == [
        ("base_trademark", 1, '{"id":1,"tm_name":"second"}')]
    assert [r["payload"] for r in sinkq.dim_compact(spark, topics.root).collect()] == ['{"id":1,"tm_name":"second"}']


def test_both_formats_route_the_same_row(spark, topics):
    row = {"id": "4", "spu_name": "kettle"}
    topics.write("trade_binlog", [(0, 0, "2026-03-09 10:00:00", _canal("spu_info", "INSERT", [row]))])
    topics.write("catalog_binlog", [(0, 0, "2026-03-09 10:00:00", _maxwell("spu_info", "insert", row))])
    got = [(r["table"], r["op"], r["payload"]) for r in changeq.cdc_insert_only(spark, topics.root).collect()]
    assert got == [("spu_info", "insert", '{"id":"4","spu_name":"kettle"}')] * 2
