"""Sinks: round trips, per-topic folders, keyed replays and exactly-once commits."""

from pyspark.sql import functions as F

from martflow.plans import layers
from martflow.plans import sink_queries as sinkq
from martflow.schemas import WIDE_COLUMNS
from martflow.session import fresh_path
from martflow.sinks.files import ExactlyOnceTable, KeyedTable, offset_ranges
from martflow.sources.topics import rows_from


def test_json_topic_round_trip_is_exact(spark, sf001):
    written = layers.Warehouse(spark, sf001).wide_rows()
    read_back = sinkq.sink_topic_json(spark, sf001)
    assert read_back.columns == WIDE_COLUMNS
    assert read_back.exceptAll(written).count() == 0 and written.exceptAll(read_back).count() == 0


def test_routed_topics_land_in_their_own_folders(spark, sf001):
    back = sinkq.sink_topic_routed(spark, sf001)
    routed = layers.Warehouse(spark, sf001).routed_all.select("topic", "payload")
    assert back.exceptAll(routed).count() == 0 and routed.exceptAll(back).count() == 0


def test_keyed_table_ignores_batch_split_and_replay(spark):
    rows = spark.createDataFrame([(1, "a", 1), (1, "b", 2), (2, "c", 1)], "id long, v string, seq long")
    one = KeyedTable(fresh_path(spark, "keyed"), ["id"], ["seq"])
    one.write(rows, 0)
    split = KeyedTable(fresh_path(spark, "keyed"), ["id"], ["seq"])
    split.write(rows.where("seq = 2"), 0)
    split.write(rows.where("seq = 1"), 1)
    split.write(rows.where("seq = 1"), 1)
    expected = [(1, "b", 2), (2, "c", 1)]
    assert sorted(tuple(r) for r in one.read(spark).select("id", "v", "seq").collect()) == expected
    assert sorted(tuple(r) for r in split.read(spark).select("id", "v", "seq").collect()) == expected


def test_same_batch_twice_leaves_totals(spark):
    table = ExactlyOnceTable(fresh_path(spark, "once"))
    rows = spark.createDataFrame([("a", 5)], "k string, amount int")
    pos = spark.createDataFrame([(0, 10)], "p int, o long")
    table.commit(rows, pos, 0)
    table.commit(rows, pos, 1)
    table.commit(rows, pos, 1)
    assert table.rows(spark).agg(F.sum("amount")).collect()[0][0] == 10
    assert table.positions(spark).count() == 2


def test_daily_sinks_partition_by_event_date(spark, sf001):
    appended = sinkq.sink_daily_append(spark, sf001)
    keyed = sinkq.sink_daily_keyed(spark, sf001)
    assert appended.count() == keyed.count() == keyed.select("log_date", "mid").distinct().count()
    assert appended.exceptAll(keyed).count() == 0


def test_partitioned_wide_table_round_trip(spark, sf001):
    back = sinkq.sink_jdbc_append(spark, sf001)
    written = layers.Warehouse(spark, sf001).wide_rows()
    assert back.exceptAll(written).count() == 0 and written.exceptAll(back).count() == 0


def test_compacted_table_reads_the_same(spark):
    """Compacting every second batch leaves each key's winner, also for a replay that reads lower batches only."""
    rows = spark.range(12).selectExpr("id % 3 AS k", "id AS seq")
    plain, compacted = (KeyedTable(fresh_path(spark, "keyed"), ["k"], ["seq"], compact_every=n) for n in (None, 2))
    for batch in range(6):
        for table in (plain, compacted):
            table.write(rows.where(F.col("seq").between(2 * batch, 2 * batch + 1)), batch)
    assert compacted.changes(spark).count() == 3 < plain.changes(spark).count() == 12
    for before in (None, 1, 3, 4):
        expected = sorted(tuple(r) for r in plain.read(spark, before).select("k", "seq").collect())
        assert sorted(tuple(r) for r in compacted.read(spark, before).select("k", "seq").collect()) == expected


def test_restart_reads_from_the_committed_offsets(spark):
    table = ExactlyOnceTable(fresh_path(spark, "offsets"), "amount long")
    assert table.next_offsets(spark) == {}
    rows = spark.createDataFrame([(0, 5, 1), (0, 9, 2), (1, 3, 4), (0, 10, 8), (1, 4, 16)],
                                 "source_partition int, source_offset long, amount long")
    table.commit(rows.where("source_offset in (5, 9, 3)").select("amount"),
                 offset_ranges(rows.where("source_offset in (5, 9, 3)")), 0)
    assert table.next_offsets(spark) == {0: 10, 1: 4}
    rest = rows_from(rows, table.next_offsets(spark), "source_partition", "source_offset")
    assert sorted(r["amount"] for r in rest.collect()) == [8, 16]
