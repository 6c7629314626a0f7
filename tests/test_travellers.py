import random

from gridflow.operators import approx, landings, travellers


def _usable(spark, rows):
    df = spark.createDataFrame(rows, "seq bigint, bee_id string, ts bigint, x double, y double")
    return landings.usable_landings(df, dedupe=False)


def _brute_detect(rows, k):
    seen, out = {}, {}
    for seq, bee, ts, x, y in sorted(rows, key=lambda r: r[0]):
        if bee is None or not (0 <= x < 10 and 0 <= y < 10):
            continue
        sq = int(x) + 10 * int(y)
        squares = seen.setdefault(bee, set())
        if sq not in squares:
            squares.add(sq)
            if len(squares) == k + 1:
                out[bee] = (k + 1, seq, ts)
    return out, seen


def test_detection_matches_brute_force(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(600):
        bee = "hot" if rnd.random() < 0.4 else rnd.choice(["a", "A", "b", "c", "d", "e"])
        rows.append((i * 3 + 1, bee, 5000 + i, rnd.uniform(0, 10), rnd.uniform(0, 3)))
    rows += rows[:20]  # copies
    usable = _usable(spark, rows)
    for k in (2, 5, 25):
        want, seen = _brute_detect(rows, k)
        got = {r["bee_id"]: (r["square_count"], r["detected_order"], r["detected_ts"])
               for r in travellers.detect_travellers(usable, k).collect()}
        assert got == want
        over = {r["bee_id"]: r["square_count"] for r in travellers.over_threshold(usable, k).collect()}
        assert over == {b: len(s) for b, s in seen.items() if len(s) > k}
    visited = {r["bee_id"]: list(r["squares"]) for r in travellers.visited_squares(usable).collect()}
    assert visited == {b: sorted(s) for b, s in seen.items()}


def test_jump_past_threshold_reports_k_plus_one(spark):
    rows = [(1, "a", 900, 0.0, 0.0), (2, "a", 901, 1.0, 0.0), (3, "a", 902, 2.0, 0.0), (4, "a", 903, 3.0, 0.0),
            (5, "b", 903, 0.0, 0.0), (6, "b", 904, 1.0, 0.0), (7, "a", 905, 2.0, 0.0)]
    got = [tuple(r) for r in travellers.detect_travellers(_usable(spark, rows), 2).collect()]
    assert got == [("a", 3, 3, 902)]


def test_approximate_counts_within_error(spark):
    rnd = random.Random(3)
    rows = [(i, f"bee{rnd.randrange(200)}", 100 + rnd.randrange(30), rnd.uniform(0, 10), rnd.uniform(0, 10))
            for i in range(5000)]
    usable = _usable(spark, rows)
    exact = {r["bee_id"]: r["square_count"] for r in travellers.square_counts(usable).collect()}
    est = {r["bee_id"]: r["square_count"] for r in approx.approx_square_counts(usable).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[b] - exact[b]) <= 0.15 * exact[b] for b in exact)
    assert all(1 <= v <= 100 for v in est.values())


def test_reconcile_marks_both_sides(spark):
    lines = spark.createDataFrame(
        [(1, "a", 1, 0, 0, 0), (2, "a", 1, 1, 0, 1), (3, "a", 1, 2, 0, 2), (4, "b", 1, 0, 0, 0),
         (5, "d", 1, 0, 0, 0), (6, "e", 1, 0, 0, 0), (7, "e", 1, 1, 0, 1), (8, "e", 1, 2, 0, 2),
         (9, "e", 1, 3, 0, 3)],
        "record_id bigint, bee_id string, ts bigint, x int, y int, square_id int")
    saved = spark.createDataFrame([(1, "c", 3), (2, "c", 4), (3, "b", None), (4, "e", 3)],
                                  "id bigint, bee_id string, square_count bigint")
    got = sorted(tuple(r) for r in travellers.reconcile_travellers(lines, saved, 2).collect())
    # "d" neither travels nor is stored, so it is absent; "b" is stored and keeps its one square.
    assert got == [("a", "not_saved", 0, 3), ("b", "not_detected", 1, 1), ("c", "not_detected", 2, 0),
                   ("e", "both", 1, 4)]


def test_approximate_bee_counts_and_rollup(spark):
    rnd = random.Random(9)
    rows = [(i, f"bee{rnd.randrange(3000)}", 1000 + rnd.randrange(600), rnd.uniform(0, 2), rnd.uniform(0, 1))
            for i in range(20000)]
    usable = _usable(spark, rows)
    from gridflow.operators import counts
    exact = {(r["window_start"], r["square_id"]): r["bees"] for r in counts.bee_counts(usable, 300).collect()}
    est = {(r["window_start"], r["square_id"]): r["bees"] for r in approx.approx_bee_counts(usable, 300).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    rolled = approx.estimate_bees(approx.merge_bee_sketches(approx.bee_sketches(usable, 3), 300), 300)
    merged = {(r["window_start"], r["square_id"]): r["bees"] for r in rolled.collect()}
    assert merged.keys() == exact.keys()
    assert all(abs(merged[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approx_travellers_agree_with_exact_away_from_k(spark):
    rnd = random.Random(4)
    rows = []
    for b in range(60):
        spread = 1 if b % 2 else 30  # half the bees stay on one square, half roam
        rows += [(b * 1000 + i, f"bee{b}", i, float(rnd.randrange(spread) % 10), float(rnd.randrange(spread) // 10))
                 for i in range(80)]
    usable = _usable(spark, rows)
    exact = {r["bee_id"] for r in travellers.over_threshold(usable, 5).collect()}
    est = {r["bee_id"] for r in approx.approx_travellers(usable, 5).collect()}
    assert est == exact and len(exact) == 30
