"""Warehouse builds, ids, per-play steps and rule reports against their DuckDB SQL."""

import pytest
from pyspark.errors import PySparkException

from playmart.plans import  checks, etl


def test_fact_fails_on_a_matched_play_without_user(spark, data_root):
    data_dir = f"{data_root}/odd"
    nulls = {r.column_name: r.n_violations for r in checks.run_check_not_null(spark, data_dir).collect()
             if r.table_name == "songplays"}
    if nulls["user_id"] == 0:
        pytest.skip("no matched play without a user in these rows")
    with pytest.raises(PySparkException):
        etl.run_fact_songplays(spark, data_dir).collect()
