"""Order audit, net revenue, SKU figures and retention, from hand-written records."""

import json
from datetime import date
from decimal import Decimal

import pytest

from martflow.plans import report_queries as reportq
from martflow.plans import sink_queries as sinkq
from martflow.plans.layers import Warehouse
from martflow.schemas import TOPIC_RECORD
from tests.conftest import utc


def _trade(table, data, es, type_="INSERT"):
    return {"data": data, "es": es, "table": table, "type": type_}


def _header(id_, total="90.00", **other):
    # Made-up order for the test: 100.00 of goods, 15.00 off and 5.00 for freight.
    return dict({"id": str(id_), "user_id": "5", "province_id": "1", "order_status": "1001", "final_total_amount": total,
                 "benefit_reduce_amount": "15.00", "original_total_amount": "100.00", "feight_fee": "5.00",
                 "create_time": "2026-03-09 10:00:00", "operate_time": None}, **other)


def _line(id_, order, price, num=1, sku=1):
    return {"id": str(id_), "order_id": str(order), "sku_id": str(sku), "sku_num": str(num), "order_price": price,
            "sku_name": "lamp", "create_time": "2026-03-09 10:00:00"}


def _payment(id_, order, amount):
    return {"id": id_, "order_id": order, "total_amount": amount, "payment_type": "1101", "payment_time": "2026-03-09 10:05:00"}


@pytest.fixture
def shop(topics):
    """Four orders of two lines; order 2 is cancelled after its payment, and order 3 is paid too little."""
    changes = [_trade("order_info", [_header(1), _header(2), _header(3), _header(4, total="91.00")], 1000)]
    changes += [_trade("order_detail", [_line(o * 10, o, "25.00", 2), _line(o * 10 + 1, o, "50.00", sku=2)], 1000)
                for o in (1, 2, 3)]
    changes += [_trade("order_detail", [_line(40, 4, "99.99")], 1000),
                _trade("order_info", [_header(o, order_status="1002") for o in (1, 2, 3)], 2000, "UPDATE"),
                _trade("order_info", [_header(2, order_status="1003")], 3000, "UPDATE"),
                # Payment 1 comes twice and is corrected; payment 4 has no readable amount, payment 5 is deleted.
                _trade("payment_info", [_payment(1, 1, "10.00"), _payment("1", "1", "50.00"), _payment(2, 1, 40)], 2000),
                _trade("payment_info", [_payment(3, 3, "80.00"), _payment(4, 3, "ten")], 2000),
                _trade("payment_info", [_payment(5, 3, "10.00")], 2500, "DELETE")]
    topics.write("trade_binlog", [(0, i, "2026-03-09 10:00:00", c) for i, c in enumerate(changes)])
    catalog = [("base_province", {"id": 1, "name": "North", "area_code": "1", "iso_code": "N"}),
               ("user_info", {"id": 5, "user_level": "1", "birthday": "1990-01-01", "gender": "F"}),
               ("spu_info", {"id": 1, "spu_name": "lamps"}), ("base_category3", {"id": 1, "name": "lights", "category2_id": 9}),
               ("base_trademark", {"id": 7, "tm_name": "Brand"}),
               ("sku_info", {"id": 1, "spu_id": 1, "tm_id": 7, "category3_id": 1, "price": 50, "sku_name": "lamp"}),
               ("sku_info", {"id": 2, "spu_id": 1, "tm_id": None, "category3_id": 1, "price": 50, "sku_name": "shade"})]
    topics.write("catalog_binlog", [(0, i, "2026-03-01 00:00:00", {"table": t, "type": "insert", "ts": 1, "data": d})
                                    for i, (t, d) in enumerate(catalog)])
    return topics


def test_audit_lists_failed_checks_only(spark, shop):
    rows = sorted(tuple(r) for r in reportq.order_audit(spark, shop.root).collect())
    money = Decimal
    assert rows == [(3, "payment", money("90.00"), money("80.00"), money("-10.00")),
                    (4, "lines", money("100.00"), money("99.99"), money("-0.01")),
                    (4, "total", money("91.00"), money("90.00"), money("-1.00"))]


def test_an_order_without_lines_or_payments_is_reported(spark, topics):
    topics.write("trade_binlog", [(0, 0, "2026-03-09 10:00:00", _trade("order_info", [_header(1, order_status="1002")], 1))])
    rows = sorted((r["check_name"], r["actual"]) for r in reportq.order_audit(spark, topics.root).collect())
    assert rows == [("lines", Decimal("0.00")), ("payment", Decimal("0.00"))]


def test_cancelled_orders_are_taken_off(spark, shop):
    rows = {r["tm_id"]: (r["province_name"], r["tm_name"], str(r["gross_amount"]), str(r["cancelled_amount"]), str(r["net_amount"]))
            for r in reportq.refund_adjusted_revenue(spark, shop.root).collect()}
    share = Decimal("91.00") * Decimal("99.99") / 100  # order 4 lacks a line, so its only line gets its share
    brand = Decimal("135.00") + share.quantize(Decimal("0.01"))
    assert rows == {7: ("North", "Brand", str(brand), "45.00", str(brand - 45)), None: ("North", None, "135.00", "45.00", "90.00")}


def test_sku_figures_join_interest_and_sales(spark, shop):
    item = {"item": "1", "item_type": "sku_id"}
    common, ts = {"mid": "m", "uid": "5"}, 1773050400000  # 2026-03-09 10:00
    seen = {"common": common, "ts": ts, "page": dict(item, page_id="good_detail"),
            "displays": [dict(item, display_type="promotion"), dict(item, item="99", display_type="query"), dict(item, item="x1")],
            "actions": [dict(item, action_id="cart_add"), dict(item, action_id="favor_add", ts=ts + 86_400_000),
                        dict(item, action_id="get_coupon")]}
    home = {"common": common, "ts": ts, "page": dict(item, page_id="home")}
    shop.write("app_log", [(0, 0, "2026-03-09 10:00:00", seen), (0, 1, "2026-03-09 10:00:09", seen), (0, 2, "2026-03-09 10:00:00", home)])
    stats = reportq.sku_stats_job(spark, shop.root)
    assert stats.columns == ["stat_date", "sku_id", "sku_name", "tm_id", "tm_name", "displays", "views", "cart_adds",
                             "favor_adds", "orders", "units", "amount"]
    rows = {(r["stat_date"].day, r["sku_id"]): tuple(r)[2:-1] for r in stats.collect()}
    assert rows == {(9, 1): ("lamp", 7, "Brand", 1, 1, 1, 0, 4, 7), (9, 2): ("shade", None, None, 0, 0, 0, 0, 3, 3),
                    (9, 99): (None, None, None, 1, 0, 0, 0, 0, 0), (10, 1): ("lamp", 7, "Brand", 0, 0, 0, 1, 0, 0)}


def test_each_payment_meets_every_line_of_its_order(spark, shop):
    rows = sinkq.payment_wide_job(spark, shop.root)
    assert sorted((r["payment_id"], r["order_detail_id"], str(r["payment_amount"]), r["tm_name"]) for r in rows.collect()) == [
        (1, 10, "50.00", "Brand"), (1, 11, "50.00", None), (2, 10, "40.00", "Brand"), (2, 11, "40.00", None),
        (3, 30, "80.00", "Brand"), (3, 31, "80.00", None)]


def test_a_line_has_the_list_price_of_its_time(spark, topics):
    def sku(price, at, id_=1):
        return {"table": "sku_info", "type": "update", "ts": at, "data": {"id": id_, "price": price, "sku_name": f"lamp {price}"}}

    noon = 1773057600  # 2026-03-09 12:00:00
    topics.write("catalog_binlog", [(0, n, "2026-03-09 12:00:00", change) for n, change in enumerate([
        sku(7, noon + 60), sku(5, noon), sku(None, noon + 3 * 86400), sku(9, noon, 2)])])
    times = ["2026-03-09 11:59:59", "2026-03-09 12:00:00", "2026-03-09 12:00:59", "2026-03-09 12:01:00", "2026-03-11 00:00:00",
             "2026-03-12 12:00:00", None]
    lines = [dict(_line(n, 1, "6.50"), create_time=at) for n, at in enumerate(times)] + [_line(7, 1, "1.00", sku=3)]
    topics.write("trade_binlog", [(0, 0, "2026-03-09 10:00:00", _trade("order_detail", lines, 1))])
    rows = reportq.list_price_at_sale(spark, topics.root).orderBy("order_detail_id").collect()
    money = Decimal
    assert [(r["list_price"], r["list_name"], r["difference"]) for r in rows] == [
        (None, None, None), (money(5), "lamp 5", money("1.50")), (money(5), "lamp 5", money("1.50")),
        (money(7), "lamp 7", money("-0.50")), (money(7), "lamp 7", money("-0.50")), (None, "lamp None", None),
        (None, None, None), (None, None, None)]
    assert rows[4]["valid_from"] == rows[3]["valid_from"] and rows[5]["valid_from"] is not None


def test_profiles_cover_users_without_orders(spark, shop):
    day = 86_400_000
    shop.write("app_log", [(0, n, "2026-03-09 10:00:00", {"common": {"mid": "m", "uid": uid}, "ts": ts})
                           for n, (uid, ts) in enumerate([("5", 0), ("5", 1), (5, day), ("05", 9 * day), ("", 0)])])
    more = [(1, 0, "2026-03-09 10:00:00", {"table": "user_info", "type": "insert", "ts": 1, "data": {"id": 6, "gender": "M"}})]
    spark.createDataFrame([("catalog_binlog", p, o, utc(at), json.dumps(v)) for p, o, at, v in more], TOPIC_RECORD) \
        .write.mode("append").parquet(f"{shop.root}/catalog_binlog.parquet")
    rows = {r["id"]: r for r in reportq.user_profile_job(spark, shop.root).collect()}
    known = rows[5]
    assert (known["orders"], known["paid_orders"], known["paid_amount"], known["top_tm_id"]) == (4, 2, Decimal("180.00"), 7)
    assert (known["active_days"], known["last_active_date"]) == (2, date(1970, 1, 2))
    assert tuple(rows[6])[4:] == (0, 0, Decimal("0.00"), None, None, None, 0, None)


def test_devices_may_skip_days_and_return(spark, topics):
    day = 86_400_000
    launches = [("a", 0), ("a", 1), ("a", 3), ("b", 0), ("b", 0), ("A", 1), ("b", 3)]
    topics.write("app_log", [(0, i, "2026-03-09 10:00:00", {"common": {"mid": mid}, "start": {}, "ts": day * n})
                             for i, (mid, n) in enumerate(launches)])
    rows = sorted(tuple(r) for r in reportq.device_retention(spark, topics.root).collect())
    first = date(1970, 1, 1)
    assert rows == [(first, 0, 2, 2, 1.0), (first, 1, 2, 1, 0.5), (first, 3, 2, 2, 1.0), (date(1970, 1, 2), 0, 1, 1, 1.0)]


@pytest.mark.parametrize("query", [sinkq.session_job, sinkq.payment_wide_job, sinkq.late_line_repair_job,
                                   reportq.list_price_at_sale, reportq.user_profile_job])
def test_empty_topics_give_no_rows(spark, topics, query):
    assert query(spark, topics.root).count() == 0
