"""Whole-table ranks equal a plain sort, whatever else the table holds."""

import numpy as np

from tests.compare import assert_same, duckdb_result
from tillroll.operators import customers
from tillroll.plans import jobs


def test_segments_of_many_companies(spark, data_root):
    folder = f"{data_root}/sf0.1"
    assert_same(jobs.customer_rfm_segments(spark, folder), duckdb_result(folder, customers.CUSTOMER_RFM_SEGMENTS_SQL), ["company"])
