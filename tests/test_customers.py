"""Reports on customers against brute-force versions."""

import os
from random import Random
from erpstar.plans import warehouse_jobs as W


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_periods_come_from_the_stored_months(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    lines = (W.fact_docrig(spark, folder).where("customer_key is not null and doc_date_key is not null")
             .select("customer_key", "doc_date_key").toPandas())
    month = lines.doc_date_key // 10000 * 12 + lines.doc_date_key // 100 % 100 - 1
    found = W.active_customers_by_period(spark, folder, (1, 12)).collect()
    assert len(found) == 2 * (month.max() - month.min() + 1)
    for r in found:
        last = int(r.year_month[:4]) * 12 + int(r.year_month[5:]) - 1
        mine = lines[(month <= last) & (month > last - r.months)]
        exact = mine.customer_key.nunique()
        assert r.lines == len(mine) and abs(r.customers - exact) <= 0.05 * exact
