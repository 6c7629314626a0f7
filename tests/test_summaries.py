"""Stored summaries merge without the landings; the archive takes a feed once; large grids."""

import os

from pyspark.sql import functions as F

from gridflow.config import GridSpec
from gridflow.operators import history
from gridflow.operators.counts import bee_counts, dense_counts
from gridflow.operators.landings import usable_landings
from gridflow.operators.travellers import visited_squares
from gridflow.plans import outputs
from gridflow.sources.tables import read_landings


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_daily_sets_merge_into_visited_squares(spark):
    # Made-up visits over four days, on squares of a grid with more than 64.
    visits = [(f"b{i % 5}", (i % 4) * 86400 + i, (i * i) % 90) for i in range(300)]
    usable = spark.createDataFrame(visits, "bee_id string, ts long, square_id int")
    daily = history.daily_squares(usable.where("ts % 2 = 0")).union(history.daily_squares(usable.where("ts % 2 = 1")))
    by_day = history.squares_to_date(daily)
    last = by_day.groupBy("bee_id").agg(F.max("squares_to_date").alias("n"), F.array_sort(
        F.array_distinct(F.flatten(F.collect_list("squares")))).alias("squares"), F.sum("new_squares").alias("new"))
    want = [(r.bee_id, r.squares, r.square_count) for r in visited_squares(usable).collect()]
    assert sorted((r.bee_id, r.squares, r.n) for r in last.collect()) == sorted(want)
    assert sorted((r.bee_id, r.squares, r.new) for r in last.collect()) == sorted(want)


def test_minutes_merge_into_hours(spark, sf01):
    usable = usable_landings(read_landings(spark, sf01), dedupe=False)
    visits = history.bee_visits(usable, 60).checkpoint()
    minutes = history.bee_bitmaps(visits, history.number_bees(visits).checkpoint())
    hours = history.roll_up(minutes, 3600).select("period_start", "square_id", "bees")
    assert rows(hours) == rows(bee_counts(usable, 3600).select("window_start", "square_id", "bees"))


def test_merging_a_feed_again_adds_nothing(spark, odd, scratch):
    merged = outputs.merge_feed_into_archive_job(spark, odd, work=scratch)
    before = merged.count()
    assert before > read_landings(spark, odd).distinct().count()
    assert outputs.merge_feed_into_archive_job(spark, odd, work=scratch).count() == before
    assert outputs.visited_squares_by_day_job(spark, odd, work=os.path.join(scratch, "v")).count() > 0


def test_large_grids(spark):
    landings = [("a", 1, 0), ("a", 1, 0), ("b", 2, 89_999), ("b", 2, 41), ("b", 9, 7)]
    dense = dense_counts(spark.createDataFrame(landings, "bee_id string, ts long, square_id int"), 3, GridSpec(300, 300))
    assert dense.count() == 2 * 90_000 and dense.select("window_start", "square_id").distinct().count() == 2 * 90_000
    assert rows(dense.where("landings > 0").select("window_start", "square_id", "landings")) == [
        (0, 0, 2), (0, 41, 1), (0, 89_999, 1), (9, 7, 1)]
