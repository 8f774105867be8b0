"""Schemas shared by sources, operators and jobs."""

from pyspark.sql import types as T

# The seven fields of a reading, in wire order.
READING_FIELDS = ("id", "timestamp", "value", "property", "plug_id", "household_id", "house_id")

# Plugs are identified by all three keys; household and plug numbers recur across houses.
PLUG_KEYS = ("house_id", "household_id", "plug_id")

# Property codes carried by readings.
WORK, LOAD = 0, 1

READINGS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("value", T.FloatType()),
        T.StructField("property", T.IntegerType()),
        T.StructField("plug_id", T.IntegerType()),
        T.StructField("household_id", T.IntegerType()),
        T.StructField("house_id", T.IntegerType()),
    ]
)

# One CSV export line: seven text fields, no header, no inference.
CSV_LINE = T.StructType([T.StructField(name, T.StringType()) for name in READING_FIELDS])

# Records as a topic consumer returns them (the file-backed topic stores exactly these).
TOPIC_RECORD = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# The topic that carries readings, and the record layout of its values.
READINGS_TOPIC = "meter.readings"

FIELDS = T.ArrayType(T.StringType())

PLUG_AVERAGES = T.StructType(
    [
        T.StructField("house_id", T.IntegerType()),
        T.StructField("household_id", T.IntegerType()),
        T.StructField("plug_id", T.IntegerType()),
        T.StructField("work", T.DoubleType()),
        T.StructField("load", T.DoubleType()),
    ]
)
