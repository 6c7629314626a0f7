from gridflow.operators.records import decode_travellers, dedupe_saved_travellers
from tests.streams import count_of


def test_decode_marks_unreadable_records(spark):
    rows = [(1, "a", bytearray(count_of(3))), (2, "", bytearray(count_of(4))), (3, None, bytearray(count_of(5))),
            (4, "b", None), (5, "c", bytearray(b"\x00\x00\x00\x07")), (6, "d", bytearray(count_of(-2)))]
    df = spark.createDataFrame(rows, "record_id bigint, record_key string, record_value binary")
    got = {r["record_id"]: (r["bee_id"], r["square_count"], r["saveable"]) for r in decode_travellers(df).collect()}
    assert got == {1: ("a", 3, True), 2: ("", 4, False), 3: (None, 5, False), 4: ("b", None, False),
                   5: ("c", None, False), 6: ("d", -2, True)}


def test_dedupe_keeps_smallest_id(spark):
    rows = [(5, "a", 3), (2, "a", None), (9, "b", 4), (3, "B", 7), (4, "b ", 1)]
    df = spark.createDataFrame(rows, "id bigint, bee_id string, square_count bigint")
    got = sorted(tuple(r) for r in dedupe_saved_travellers(df).collect())
    assert got == [(2, "a", None), (3, "B", 7), (4, "b ", 1), (9, "b", 4)]


def test_folder_table_keeps_old_versions(spark, scratch):
    import os
    from gridflow.sources.travellers_table import FolderTravellersTable
    path = os.path.join(scratch, "travellers")
    table = FolderTravellersTable(spark, path)
    table.create(spark.createDataFrame([(1, "a", 3), (2, "a", 4)], "id bigint, bee_id string, square_count bigint"))
    table.dedupe()
    assert [tuple(r) for r in table.read().collect()] == [(1, "a", 3)]
    table.replace(spark.createDataFrame([(7, "b", 5)], "record_id bigint, bee_id string, square_count bigint"))
    assert [(r["bee_id"], r["square_count"]) for r in table.read().collect()] == [("b", 5)]
    kept = [spark.read.parquet(os.path.join(path, d)).count() for d in os.listdir(path) if d.startswith("rows-")]
    assert sorted(kept) == [1, 1, 2]
