"""Schemas of the two topics' JSON payloads.

Row images and log sections are read as string maps, so unknown fields
survive and every value arrives as text: JSON numbers in their shortest
decimal form, strings unchanged, JSON null as a null map value.  Typed
projections happen per table (``emporia.operators.cdc.cdc_table``).
"""

from pyspark.sql import types as T

STR_MAP = T.MapType(T.StringType(), T.StringType())

# Debezium-style change envelope.  op and ts_ms are read as text and cast
# later, so one odd field does not null the whole record.
CHANGE_ENVELOPE = T.StructType([
    T.StructField("before", STR_MAP),
    T.StructField("after", STR_MAP),
    T.StructField("source", STR_MAP),
    T.StructField("op", T.StringType()),
    T.StructField("ts_ms", T.StringType()),
])

# Behaviour log record.
APP_LOG = T.StructType([
    T.StructField("common", STR_MAP),
    T.StructField("page", STR_MAP),
    T.StructField("start", STR_MAP),
    T.StructField("err", STR_MAP),
    T.StructField("displays", T.ArrayType(STR_MAP)),
    T.StructField("actions", T.ArrayType(STR_MAP)),
    T.StructField("ts", T.StringType()),
])

TOPIC = T.StructType([
    T.StructField("offset", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("kafka_ts", T.TimestampType()),
])
