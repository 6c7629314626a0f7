"""Wire encoding of counts as 8-byte big-endian signed integers."""

from pyspark.sql import Column, functions as F


def encode_int64(value: Column) -> Column:
    """bigint -> 8 bytes, big-endian, two's complement (null stays null)."""
    return F.unhex(F.lpad(F.hex(value.cast("bigint")), 16, "0"))


def decode_int64(raw: Column) -> Column:
    """8 bytes -> signed bigint; any other length (or null) -> null."""
    return F.when(F.octet_length(raw) == 8, F.conv(F.hex(raw), 16, -10).cast("bigint"))
