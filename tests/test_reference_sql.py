"""Every job with reference SQL returns exactly the rows DuckDB computes for it."""

import os

import pytest

from gridflow.plans import batch, outputs, streams
from gridflow.plans.sql import reference_sql, reference_sql_names
from tests.helpers import assert_same_rows

JOBS = {}
for module in (batch, outputs, streams):
    for attr in dir(module):
        if attr.endswith("_job"):
            JOBS[attr[: -len("_job")]] = getattr(module, attr)

# Jobs whose output is windows x 100 squares are checked on the smallest data.
LARGE_OUTPUT = {"window_square_summary", "gap_filled_counts", "publish_square_counts", "publish_bee_counts",
                "backfill_square_counts", "dense_counts", "stream_window_square_summary", "live_square_counts", "landing_heat_map", "revise_square_counts"}


def test_every_reference_sql_has_a_job():
    assert set(reference_sql_names()) <= set(JOBS)


@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, data_root, name):
    folder = os.path.join(data_root, "sf0.001")
    assert_same_rows(JOBS[name](spark, folder), folder, reference_sql(name))


@pytest.mark.parametrize("name", [n for n in reference_sql_names() if n not in LARGE_OUTPUT])
def test_job_matches_reference_sql_on_odd_rows(spark, data_root, name):
    folder = os.path.join(data_root, "odd")
    assert_same_rows(JOBS[name](spark, folder), folder, reference_sql(name))
