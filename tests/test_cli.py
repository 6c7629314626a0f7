import os

import pytest

from gridflow.__main__ import _value, main


def test_cli_runs_a_job_and_stores_its_result(spark, data_root, scratch):
    out = os.path.join(scratch, "out")
    assert main(["detect_travellers", os.path.join(data_root, "sf0.001"), "--out", out, "--param", "k=5"]) == 0
    stored = spark.read.parquet(out)
    assert stored.columns == ["bee_id", "square_count", "detected_seq", "detected_ts"]
    assert stored.where("square_count != 6").count() == 0 and stored.count() > 0
    with pytest.raises(Exception):
        main(["detect_travellers", os.path.join(data_root, "sf0.001"), "--out", out])


def test_parameters_keep_their_meaning():
    assert [_value(v) for v in ("true", "false", "12", "a12")] == [True, False, 12, "a12"]
