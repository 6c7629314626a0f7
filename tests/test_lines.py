from pyspark.sql import functions as F

from gridflow.config import DEFAULT_GRID
from gridflow.functions.codec import decode_int64, encode_int64
from gridflow.functions.lines import format_line, parse_lines
from gridflow.operators.lines import check_landing_lines, rejection_summary


def _check(spark, lines, require_uuid=False):
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "record_id bigint, line string")
    parsed = parse_lines(df, DEFAULT_GRID, require_uuid)
    return parsed.select("record_id", "reason", F.col("bee_id").alias("bee"), "ts", "x", "y",
                         F.col("square_id").alias("sq")).orderBy("record_id").collect()


def test_malformed_lines(spark):
    lines = [
        "a,900,2,3",            # accepted, square 32
        "a,900,2,3,,",          # trailing commas ignored
        "a,900,2",              # three fields
        "a,900,2,3,9",          # five fields
        '"a,b",900,2,3',        # quotes mean nothing
        "a,z,2,3",              # not an integer
        "a,900,2.5,3",          # not an integer
        "a,900,10,0",           # off the grid although 10 + 0 would be a valid id
        "a,900,-1,1",
        None, "", "   ",
        "a, 900 ,07,003\r",      # padding and leading zeros are fine
        "a,t1777853000,1,1", "a,,1,1", "a,1.7e9,1,1", "a,1777853000.0,1,1",
        ",900,1,1",             # an empty bee id is still a bee
        "a,900,1,1\n",          # a newline is not padding
    ]
    rows = _check(spark, lines)
    reasons = [r["reason"] for r in rows]
    assert reasons == [None, None, "field_count", "field_count", "field_count", "not_integer", "not_integer",
                       "out_of_grid", "out_of_grid", "field_count", "field_count", "field_count", None,
                       "not_integer", "not_integer", "not_integer", "not_integer", None, "not_integer"]
    assert rows[0]["sq"] == 32 and rows[1]["sq"] == 32
    assert (rows[12]["bee"], rows[12]["ts"], rows[12]["x"], rows[12]["y"], rows[12]["sq"]) == ("a", 900, 7, 3, 37)
    assert rows[17]["bee"] == ""


def test_uuid_check_is_last_and_optional(spark):
    uuid = "3fa9c1d2-0b4e-4c1a-9d2e-0123456789ab"
    lines = [f"{uuid},900,1,1", f"{uuid.upper()},900,1,1", "tag-3fa9c1d2e0b4,900,1,1",
             f" {uuid},900,1,1", "tag-3fa9c1d2e0b4,900,12,1"]
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "record_id bigint, line string")
    got = {r["record_id"]: r["reason"] for r in check_landing_lines(df, require_uuid=True).collect()}
    assert got == {0: None, 1: None, 2: "bad_id", 3: "bad_id", 4: "out_of_grid"}
    loose = {r["record_id"]: r["accepted"] for r in check_landing_lines(df).collect()}
    assert loose == {0: True, 1: True, 2: True, 3: True, 4: False}


def test_rejection_summary_counts_every_record(spark):
    lines = ["a,1,1,1", "a,1,1,1", "a,1,1", None, "a,x,1,1", "a,1,1,10"]
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "record_id bigint, line string")
    got = {r["outcome"]: r["lines"] for r in rejection_summary(df).collect()}
    assert got == {"accepted": 2, "field_count": 2, "not_integer": 1, "out_of_grid": 1}


def test_format_then_parse_round_trip(spark):
    rows = [("b1", 1777853000, 3.999, 0.0), ("b-2", -5, -0.5, 9.2), ("x", 0, 9.0, 9.999)]
    df = spark.createDataFrame(rows, "bee_id string, ts bigint, x double, y double")
    lines = df.select(format_line(F.col("bee_id"), F.col("ts"), F.col("x"), F.col("y")).alias("line"))
    assert [r["line"] for r in lines.collect()] == ["b1,1777853000,3,0", "b-2,-5,-1,9", "x,0,9,9"]
    back = parse_lines(lines, DEFAULT_GRID).select(
        F.col("bee_id").alias("b"), F.col("ts").alias("t"), "x", "y", F.col("reason").alias("r")).collect()
    assert [(r["b"], r["t"], r["x"], r["y"]) for r in back] == [("b1", 1777853000, 3, 0), ("b-2", -5, -1, 9),
                                                               ("x", 0, 9, 9)]
    assert [r["r"] for r in back] == [None, "out_of_grid", None]


def test_int64_codec(spark):
    df = spark.createDataFrame([(3,), (-1,), (0,), (2**63 - 1,), (-(2**63),), (None,)], "n bigint")
    enc = df.select("n", encode_int64(F.col("n")).alias("b"))
    rows = enc.select("n", "b", decode_int64(F.col("b")).alias("back")).collect()
    for r in rows:
        assert r["back"] == r["n"]
        if r["n"] is not None:
            assert bytes(r["b"]) == int(r["n"]).to_bytes(8, "big", signed=True)
    short = spark.createDataFrame([(bytearray(b"\x00\x00\x00\x03"),), (None,)], "v binary")
    assert [r[0] for r in short.select(decode_int64(F.col("v"))).collect()] == [None, None]


def test_parse_modes(spark):
    import pytest
    from gridflow.operators.lines import RejectedLinesError, parse_landings
    good = spark.createDataFrame([(1, "a,900,1,2"), (2, "b,901,3,4,")], "record_id bigint, line string")
    bad = spark.createDataFrame([(1, "a,900,1,2"), (2, "b,901,3")], "record_id bigint, line string")
    assert [r["square_id"] for r in parse_landings(good).orderBy("record_id").collect()] == [21, 43]
    assert [r["record_id"] for r in parse_landings(bad, on_error="drop").collect()] == [1]
    assert sorted((r["record_id"], r["reason"]) for r in parse_landings(bad, on_error="flag").collect()) == [
        (1, None), (2, "field_count")]
    with pytest.raises(RejectedLinesError):
        parse_landings(bad, on_error="fail")


def test_landing_lines_written_as_text_replay_in_order(spark, scratch):
    import os
    from gridflow.operators.landings import format_landings
    from gridflow.operators.lines import accepted_lines
    from gridflow.plans.outputs import write_landing_lines
    rows = [(5, "b", 905, 1.5, 2.5), (1, "a", 901, 0.2, 0.3), (3, "a", 903, 9.9, 9.9), (3, "a", 903, 9.9, 9.9),
            (4, None, 904, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "seq bigint, bee_id string, ts bigint, x double, y double")
    path = os.path.join(scratch, "lines")
    write_landing_lines(format_landings(df), path, files=2, fmt="text")
    files = sorted(f for f in os.listdir(path) if f.startswith("part-"))
    text = [line for f in files for line in open(os.path.join(path, f)).read().splitlines()]
    assert text == ["a,901,0,0", "a,903,9,9", "b,905,1,2"]
    back = accepted_lines(spark.createDataFrame(list(enumerate(text)), "record_id bigint, line string"))
    assert [r["square_id"] for r in back.orderBy("record_id").collect()] == [0, 99, 21]
