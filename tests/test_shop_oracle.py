"""Shop reports against their DuckDB statements, on the sf0.01 tables and on
the small odd tables (NULLs, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from ledgerlens.plans import revenue_bridge as rb
from ledgerlens.plans import shop_reports as sr


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_causes_add_up_to_the_difference_of_the_totals(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    causes = rb.total_revenue_bridge(spark, folder).collect()
    by_category, by_customer = (sum(r.total_revenue or 0 for r in job(spark, folder).collect()) for job in (sr.revenue_by_category, sr.revenue_by_customer))
    assert len(causes) == 8 and sum(r.difference for r in causes) == by_category - by_customer
