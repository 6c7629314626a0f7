"""Last places, flights and spellings of bees, on small cases worked out by hand."""

from gridflow.operators.landings import usable_points
from gridflow.operators.movements import flight_distances, flights_between_squares, locate_bees, respelled_bees

USABLE = "seq bigint, bee_id string, ts bigint, square_id int"
ACCEPTED = "record_id bigint, bee_id string, ts bigint, square_id int"


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_flights_cross_periods_and_pass_over_copies(spark):
    usable = spark.createDataFrame([
        (5, "a", 10, 3), (1, "a", 10, 1), (1, "a", 10, 1), (2, "a", 95, 3), (3, "a", 305, 3), (3, "a", 305, 3),
        (4, "a", -7, 9), (6, "b", 0, 1), (7, "b", 1, 3), (8, "c", 5, 5), (8, "c", 5, 5)], USABLE)
    want = [(1, 3, 2, 2), (3, 3, 2, 1), (9, 1, 1, 1)]
    for period in (1, 10, 100, 100_000):
        assert rows(flights_between_squares(usable, period)) == want


def test_last_place_prefers_the_feed_then_the_later_arrival(spark):
    archive = spark.createDataFrame([(1, "a", 5, 1), (9, "a", 5, 2), (3, "b", 7, 3), (4, "b", 7, 4), (5, "", 1, 6)], USABLE)
    feed = spark.createDataFrame([(1, "a", 5, 7), (2, "a", 5, 8), (3, "b", 6, 9), (4, "c", -1, 0)], ACCEPTED)
    assert rows(locate_bees(archive, feed)) == [("", 1, 6), ("a", 5, 8), ("b", 7, 4), ("c", -1, 0)]


def test_spellings_of_one_uuid_are_one_bee(spark):
    low, other = "0a000000-0000-4000-8000-00000000000b", "0c000000-0000-4000-8000-000000000001"
    visits = [(low, 1), (low, 2), (low, 3), (low, 3), (low.upper(), 3), (low.upper(), 4), (other, 1), ("A", 1), ("a", 2),
              (f" {other.upper()}", 1)]
    accepted = spark.createDataFrame([(n, bee, 0, square) for n, (bee, square) in enumerate(visits)], ACCEPTED)
    assert rows(respelled_bees(accepted, 2)) == [(low, 2, 4, 1)]


def test_distances_across_periods_and_copies(spark):
    # Made-up flights of lengths 5 and 1, the second into the next hour; the landing at (3, 4) comes twice.
    landings = [(1, "a", 100, 0.0, 0.0), (2, "a", 200, 3.0, 4.0), (2, "a", 200, 3.0, 4.0), (3, "a", 3700, 3.0, 5.0), (4, "b", 1, 1.0, 1.0)]
    points = usable_points(spark.createDataFrame(landings, "seq long, bee_id string, ts long, x double, y double"))
    assert sorted(tuple(r) for r in flight_distances(points).collect()) == [("a", 2, 6.0, 5.0), ("b", 0, 0.0, 0.0)]
