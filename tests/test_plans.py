"""What the plans must not do: move the sale lines twice."""

import pytest

from tillroll.plans import jobs


@pytest.mark.parametrize("name", ["customer_rfm", "transaction_rates", "unit_rates", "monthly_mean_sale", "data_span_months"])
def test_lines_are_shuffled_once(spark, sf0001, name):
    plan = getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(line_id") <= (name != "data_span_months")
