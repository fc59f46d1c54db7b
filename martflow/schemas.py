"""Record and entity schemas of the warehouse."""

from __future__ import annotations

from pyspark.sql import types as T

# A landed topic record, the shape of a Kafka source row.
TOPIC_RECORD = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

RECORD_COLUMNS = [f.name for f in TOPIC_RECORD.fields]

# App log, parsed with string leaves so that quoted numbers and sub-objects survive.
APP_LOG_DDL = ("common struct<mid string, uid string, ar string, ba string, ch string, md string, "
               "os string, vc string>, start string, ts string")
COMMON_FIELDS = ["mid", "uid", "ar", "ba", "ch", "md", "os", "vc"]

# Array envelope of the order database change feed.
ARRAY_ENVELOPE_DDL = "data array<string>, es string, `table` string, type string"
# Single-object record of the user and catalog change feed.
OBJECT_RECORD_DDL = "`table` string, type string, ts string, data string"

USER_INFO_DDL = "id string, user_level string, birthday string, gender string"
PROVINCE_DDL = "id string, name string, area_code string, iso_code string"
SKU_DDL = ("id string, spu_id string, price string, sku_name string, tm_id string, category3_id string, "
           "create_time string")
SPU_DDL = "id string, spu_name string"
CATEGORY3_DDL = "id string, name string, category2_id string"
TRADEMARK_DDL = "id string, tm_name string"

WIDE_COLUMNS = [
    "order_detail_id", "order_id", "order_status", "create_time", "operate_time", "user_id", "province_id",
    "sku_id", "sku_name", "sku_price", "sku_num", "spu_id", "tm_id", "category3_id", "spu_name", "tm_name",
    "category3_name", "original_total_amount", "final_total_amount", "benefit_reduce_amount", "freight_fee",
    "create_date", "create_hour", "is_first_order", "province_name", "user_age_group", "user_gender",
    "final_detail_amount",
]

WIDE_DDL = (
    "order_detail_id bigint, order_id bigint, order_status string, create_time timestamp, "
    "operate_time timestamp, user_id bigint, province_id bigint, sku_id bigint, sku_name string, "
    "sku_price decimal(18,2), sku_num bigint, spu_id bigint, tm_id bigint, category3_id bigint, "
    "spu_name string, tm_name string, category3_name string, original_total_amount decimal(18,2), "
    "final_total_amount decimal(18,2), benefit_reduce_amount decimal(18,2), freight_fee decimal(18,2), "
    "create_date date, create_hour string, is_first_order boolean, province_name string, "
    "user_age_group string, user_gender string, final_detail_amount decimal(18,2)"
)
