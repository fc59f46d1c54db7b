"""Detail tables of the event log."""

import json

from martflow.operators.events import ITEM_COLUMNS
from martflow.plans import log_queries as logq
from martflow.plans import sink_queries as sinkq

# Made-up event record for the test.
EVENT = {"common": {"mid": "m1", "uid": 5}, "page": {"page_id": "home", "item": 7, "item_type": "sku_id"},
         "actions": [{"action_id": "cart_add", "item": "7", "item_type": "sku_id", "ts": "20"}, "no object",
                     {"action_id": "favor_add", "ts": "2x"}, {"action_id": None}],
         "displays": [{"display_type": "promotion", "item": "8", "item_type": "sku_id"}],
         "err": {"error_code": 404, "msg": "x"}, "ts": 10}


def test_each_object_is_one_item_and_copies_count_once(spark, topics):
    odd = {"page": "text", "actions": {"action_id": "a"}, "displays": None, "err": [1], "ts": "11"}
    topics.write("app_log", [(0, 0, "2026-03-09 10:00:00", EVENT), (0, 1, "2026-03-10 10:00:00", EVENT),
                             (0, 2, "2026-03-09 10:00:00", odd), (0, 3, "2026-03-09 10:00:00", dict(EVENT, start={"entry": "icon"})),
                             (0, 4, "2026-03-09 10:00:00", "plain text")])
    rows = sinkq.event_log_job(spark, topics.root)
    assert rows.columns == ITEM_COLUMNS
    shared = ("m1", "5", "home")
    assert sorted((tuple(r) for r in rows.collect()), key=lambda r: r[:2]) == [
        ("action", 0, *shared, "cart_add", "7", "sku_id", 20), ("action", 2, *shared, "favor_add", None, None, None),
        ("action", 3, *shared, None, None, None, 10), ("display", 0, *shared, "promotion", "8", "sku_id", 10),
        ("error", 0, *shared, "404", None, None, 10), ("page", 0, *shared, "home", "7", "sku_id", 10)]


def test_objects_with_repeated_members_are_routed(spark, topics):
    twice = '{"ts":1,"ts":2}'
    topics.write("app_log", [(0, 0, "2026-03-09 10:00:00", twice), (0, 1, "2026-03-09 10:00:00", json.dumps([EVENT]))])
    assert [(r["kind"], r["value"]) for r in logq.log_split(spark, topics.root).collect()] == [("event", twice)]
