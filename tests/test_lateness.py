import random

from gridflow.operators import arrival, landings, lateness, lines


def _brute_late(rows, t):
    """Running maximum of window starts in seq order: the definition, row by row."""
    best = None
    out = {}
    seen = set()
    for seq, bee, ts, x, y in sorted(rows, key=lambda r: r[0]):
        if seq in seen:
            continue
        seen.add(seq)
        if bee is None or ts is None or x is None or y is None or not (0 <= x < 10 and 0 <= y < 10):
            continue
        w = ts - ts % t
        if best is not None and best > w:
            out[seq] = (bee, ts, w, best)
        best = w if best is None else max(best, w)
    return out


def _random_rows(seed, n):
    rnd = random.Random(seed)
    rows = []
    clock = 10_000
    for i in range(n):
        clock += rnd.choice([0, 0, 1, 2, 5])
        ts = clock - (rnd.choice([7, 30, 400]) if rnd.random() < 0.15 else 0)
        seq = i * 10 + rnd.randrange(3)
        row = (seq, rnd.choice(["a", "b", "C", None]) if rnd.random() < 0.05 else rnd.choice("abcde"),
               ts, rnd.uniform(-0.5, 10.4), rnd.uniform(0, 9.99))
        rows.append(row)
        if rnd.random() < 0.05:
            rows.append(row)  # an exact copy under the same seq
    rnd.shuffle(rows)
    return rows


def test_late_landings_match_running_maximum(spark):
    for seed, t in [(1, 3), (2, 10), (3, 60)]:
        rows = _random_rows(seed, 400)
        df = spark.createDataFrame(rows, "seq bigint, bee_id string, ts bigint, x double, y double")
        got = {r["seq"]: (r["bee_id"], r["ts"], r["window_start"], r["open_window_start"])
               for r in lateness.late_landings(landings.usable_landings(df, dedupe=False), t).collect()}
        assert got == _brute_late(rows, t)


def test_large_window_tables_are_joined_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(arrival, "BROADCAST_WINDOW_LIMIT", 0)
    test_late_landings_match_running_maximum(spark)


def test_late_line_corrections_add_up(spark):
    rnd = random.Random(5)
    raw = []
    for rid in range(1, 500):
        ts = 2000 + rid // 3 - (rnd.choice([4, 50]) if rnd.random() < 0.1 else 0)
        raw.append((rid, f"b{rnd.randrange(4)},{ts},{rnd.randrange(11)},{rnd.randrange(10)}"))
    df = spark.createDataFrame(raw, "record_id bigint, line string")
    accepted = lines.accepted_lines(df)
    got = {(r["window_start"], r["square_id"]): r["late_landings"]
           for r in lateness.late_line_corrections(accepted, 3).collect()}
    best, want = None, {}
    for rid, line in raw:
        bee, ts, x, y = line.split(",")
        ts, x, y = int(ts), int(x), int(y)
        if x > 9:
            continue
        w = ts - ts % 3
        if best is not None and best > w:
            want[(w, x + 10 * y)] = want.get((w, x + 10 * y), 0) + 1
        best = w if best is None else max(best, w)
    assert got == want


def test_small_blocks_carry_across_blocks(spark, monkeypatch):
    from gridflow.operators import arrival
    monkeypatch.setattr(arrival, "BLOCK_WINDOWS", 4)
    for seed, t in [(21, 3), (22, 7)]:
        rows = _random_rows(seed, 600)
        df = spark.createDataFrame(rows, "seq bigint, bee_id string, ts bigint, x double, y double")
        got = {r["seq"]: (r["bee_id"], r["ts"], r["window_start"], r["open_window_start"])
               for r in lateness.late_landings(landings.usable_landings(df, dedupe=False), t).collect()}
        assert got == _brute_late(rows, t)
        assert len(got) > 10
