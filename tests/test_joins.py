"""Joins where a few keys hold most rows."""

from pyspark.sql import functions as F

from martflow.operators.joins import frequent_keys, join_by_key


def _rows(spark):
    """User 7 has a third of 9000 orders; some orders have no user, or one that is not registered."""
    user = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 100 == 1, None).otherwise(F.col("id") % 1000 + 1000)
    return spark.range(9000).select("id", user.cast("long").alias("user_id"))


def test_a_frequent_key_is_spread_over_all_tasks(spark):
    users = spark.range(1900).select(F.col("id").alias("user_id"), F.concat(F.lit("u"), "id").alias("name"))
    before = spark.conf.get("spark.sql.adaptive.enabled"), spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = join_by_key(_rows(spark), users, "user_id", "id")
        sizes = [r[0] for r in joined.where("user_id = 7").groupBy(F.spark_partition_id()).count().select("count").collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before[0])
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before[1])
    assert sum(sizes) == 3000 and len(sizes) == 8 and max(sizes) < 600


def test_result_is_that_of_a_plain_join(spark):
    rows, users = _rows(spark), spark.range(1900).select(F.col("id").alias("user_id"), (F.col("id") * 2).alias("twice"))
    for how in ("inner", "left"):
        got = join_by_key(rows, users, "user_id", "id", how).select("id", "user_id", "twice")
        plain = rows.join(users, "user_id", how).select("id", "user_id", "twice")
        assert got.exceptAll(plain).count() == 0 and plain.exceptAll(got).count() == 0


def test_without_frequent_keys_nothing_is_broadcast(spark):
    assert frequent_keys(spark.range(5000).withColumn("key", F.col("id") % 100), "key").count() == 0
    many = spark.range(40_000).withColumn("key", F.col("id") % 20)
    assert frequent_keys(many, "key", keys=5).count() == 5


def test_names_used_inside_may_be_taken(spark):
    rows = spark.createDataFrame([(1, "a", 5, 6)], "key int, early string, slot int, late int")
    keyed = spark.createDataFrame([(1, None), (2, "z")], "key int, found string")
    assert [tuple(r) for r in join_by_key(rows, keyed, "key", "early").collect()] == [(1, "a", 5, 6, None)]
