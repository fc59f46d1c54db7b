"""Detail items of the event log: page views, user actions, displayed items and errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions.json import lenient_long

ITEM_KINDS = ("page", "action", "display", "error")
ITEM_COLUMNS = ["kind", "pos", "mid", "uid", "page_id", "name", "item", "item_type", "ts"]

# Members are read as text.  Array elements stay JSON text, so that one of another type loses itself only.
EVENT_DDL = ("common struct<mid string, uid string>, page struct<page_id string, item string, item_type string>, "
             "actions array<string>, displays array<string>, err struct<error_code string>, ts string")
ACTION_DDL = "action_id string, item string, item_type string, ts string"
DISPLAY_DDL = "display_type string, item string, item_type string"


def _item(kind: str, name: Column, pos: Column | None = None, item: Column | None = None,
          item_type: Column | None = None, ts: Column | None = None) -> Column:
    none = F.lit(None).cast("string")
    return F.struct(F.lit(kind).alias("kind"), (F.lit(0) if pos is None else pos).alias("pos"), name.alias("name"),
                    (none if item is None else item).alias("item"),
                    (none if item_type is None else item_type).alias("item_type"), (none if ts is None else ts).alias("ts"))


def _elements(array: Column, ddl: str, kind: str, name: str, own_time: bool = False) -> Column:
    """One item for each object of an array; its position counts elements of every type."""
    def element(text: Column, pos: Column) -> Column:
        parsed = F.from_json(text, ddl)
        item = _item(kind, parsed[name], pos, parsed["item"], parsed["item_type"], parsed["ts"] if own_time else None)
        return F.when(F.ltrim(text).startswith("{"), item)

    return F.coalesce(F.transform(array, element), F.array())


def event_items(events: DataFrame) -> DataFrame:
    """One row per item of each event record (``value`` is the record's JSON text), with a digest of the record.

    A page or error gives one item, each object in ``actions`` and ``displays`` another.  Members that are missing, null
    or of another type give none.  An action may have a time of its own; all others have the record's.
    """
    e = F.from_json("value", EVENT_DDL)
    single = F.array(F.when(F.col("e.page").isNotNull(), _item("page", F.col("e.page.page_id"), None, F.col("e.page.item"),
                                                               F.col("e.page.item_type"))),
                     F.when(F.col("e.err").isNotNull(), _item("error", F.col("e.err.error_code"))))
    items = F.concat(single, _elements(F.col("e.actions"), ACTION_DDL, "action", "action_id", own_time=True),
                     _elements(F.col("e.displays"), DISPLAY_DDL, "display", "display_type"))
    rows = events.select(F.md5("value").alias("record"), e.alias("e")).select("record", "e", F.explode(items).alias("i"))
    return rows.where(F.col("i").isNotNull()).select(
        "record", "i.kind", "i.pos", F.col("e.common.mid").alias("mid"), F.col("e.common.uid").alias("uid"),
        F.col("e.page.page_id").alias("page_id"), "i.name", "i.item", "i.item_type",
        lenient_long(F.coalesce("i.ts", "e.ts")).alias("ts"))
