"""Declared schemas of the tables gridflow reads and writes."""

from pyspark.sql import types as T

# Raw records of the landing topic: one CSV line ``bee_id,ts,x,y`` per record.
LANDING_LINES = T.StructType([
    T.StructField("record_id", T.LongType(), False),
    T.StructField("received_at", T.TimestampType(), False),
    T.StructField("record_key", T.StringType(), True),
    T.StructField("line", T.StringType(), True),
])

# Typed landing archive; equal seq means an exact copy.
LANDINGS = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("bee_id", T.StringType(), True),
    T.StructField("ts", T.LongType(), True),
    T.StructField("x", T.DoubleType(), True),
    T.StructField("y", T.DoubleType(), True),
])

# Raw records of the traveller topic: bee id and an 8-byte big-endian count.
TRAVELLER_RECORDS = T.StructType([
    T.StructField("record_id", T.LongType(), False),
    T.StructField("received_at", T.TimestampType(), False),
    T.StructField("record_key", T.StringType(), True),
    T.StructField("record_value", T.BinaryType(), True),
])

# Rows of the travellers table.
SAVED_TRAVELLERS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("bee_id", T.StringType(), False),
    T.StructField("square_count", T.LongType(), True),
])
