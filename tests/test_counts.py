import random

from pyspark.sql import functions as F

from gridflow.operators import counts, landings


def _landings(spark, rows):
    return spark.createDataFrame(rows, "seq bigint, bee_id string, ts bigint, x double, y double")


def test_epoch_aligned_window_boundaries(spark):
    # Windows end on multiples of T; T = 900 and the example timestamps from the specification.
    rows = [(i, "b", ts, 1.0, 1.0) for i, ts in enumerate([1648054799, 1648054800, 1648055699, 1648055700])]
    usable = landings.usable_landings(_landings(spark, rows))
    got = sorted((r["window_start"], r["window_end"], r["landings"]) for r in
                 counts.landing_counts(usable, 900).collect())
    assert got == [(1648053900, 1648054800, 1), (1648054800, 1648055700, 2), (1648055700, 1648056600, 1)]


def test_anchored_windows(spark):
    rows = [(i, "b", ts, 1.0, 1.0) for i, ts in enumerate([901, 902, 903, 904, 907])]
    usable = landings.usable_landings(_landings(spark, rows))
    origin = counts.first_arrival_origin(usable)
    assert origin == 901
    got = sorted((r["window_start"], r["landings"]) for r in counts.landing_counts(usable, 3, origin).collect())
    assert got == [(901, 3), (904, 1), (907, 1)]
    # Earlier timestamps fall in windows before the origin.
    early = landings.usable_landings(_landings(spark, [(0, "b", 905, 0.0, 0.0), (1, "b", 898, 0.0, 0.0)]))
    got = sorted(r["window_start"] for r in counts.landing_counts(early, 3, 905).collect())
    assert got == [896, 905]


def test_copies_count_once_and_bad_rows_are_skipped(spark):
    rows = [(1, "a", 900, 0.5, 0.5), (1, "a", 900, 0.5, 0.5), (2, "A", 901, 0.2, 0.9),
            (3, None, 901, 1.0, 1.0), (4, "a", None, 1.0, 1.0), (5, "a", 901, 10.0, 1.0),
            (6, "a", 901, 9.9999, 9.5), (7, "a", 901, -0.2, 1.0), (8, "a", 901, float("nan"), 1.0)]
    usable = landings.usable_landings(_landings(spark, rows))
    got = sorted((r["window_start"], r["square_id"], r["landings"]) for r in counts.landing_counts(usable).collect())
    assert got == [(900, 0, 2), (900, 99, 1)]
    bees = sorted((r["square_id"], r["bees"]) for r in counts.bee_counts(usable).collect())
    assert bees == [(0, 2), (99, 1)]


def test_dense_and_gap_filled_laws(spark):
    rnd = random.Random(7)
    rows = [(i, f"b{rnd.randrange(5)}", 1000 + rnd.randrange(40) * 3 * (1 if i % 7 else 5), rnd.random() * 10,
             rnd.random() * 10) for i in range(300)]
    usable = landings.usable_landings(_landings(spark, rows))
    base = counts.landing_counts(usable, 3)
    dense = counts.dense_counts(usable, 3)
    per_window = dense.groupBy("window_start").count().select(F.min("count"), F.max("count")).first()
    assert tuple(per_window) == (100, 100)
    assert dense.select("window_start").distinct().count() == base.select("window_start").distinct().count()
    gap = counts.gap_filled_counts(spark, usable, 3)
    lo, hi = counts.window_span(base)
    assert gap.count() == 100 * ((hi - lo) // 3 + 1)
    assert gap.agg(F.sum("landings")).first()[0] == 300 == dense.agg(F.sum("landings")).first()[0]
    summary = counts.window_square_summary(spark, usable, 3)
    assert summary.where("bees > landings").count() == 0
    assert summary.count() == gap.count()


def test_running_counts_end_at_totals(spark):
    rows = [(1, "a", 900, 0.1, 0.1), (2, "b", 900, 0.1, 0.1), (3, "a", 902, 0.1, 0.1), (4, "a", 901, 5.0, 5.0)]
    usable = landings.usable_landings(_landings(spark, rows))
    got = sorted(tuple(r) for r in counts.running_counts(usable, 3).collect())
    assert got == [(900, 0, 900, 2), (900, 0, 902, 3), (900, 55, 901, 1)]


def test_estimated_bees_include_an_empty_id(spark):
    from gridflow.operators.approx import approx_bee_counts
    rows = spark.createDataFrame([("", 900, 0), ("a", 901, 0), ("b", 902, 0)], "bee_id string, ts bigint, square_id int")
    assert [r.bees for r in approx_bee_counts(rows, 3).collect()] == [3]


def test_backfill_replaces_its_own_windows_only(spark, scratch):
    from gridflow.plans.outputs import write_count_records
    schema = "window_start bigint, record_key string, record_value string"
    path = scratch + "/counts"
    write_count_records(spark.createDataFrame([(0, "0", "1"), (900, "0", "1"), (7200, "0", "1")], schema), path)
    write_count_records(spark.createDataFrame([(900, "0", "5")], schema), path)
    stored = spark.read.parquet(path).select("window_start", "record_value")
    assert sorted(tuple(r) for r in stored.collect()) == [(0, "1"), (900, "5"), (7200, "1")]
