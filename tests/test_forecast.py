"""The monthly forecast against held-out months and a brute-force
least-squares fit, on rows the test builds."""

from decimal import Decimal

import numpy as np
import pytest

from erpstar.operators.reports import monthly_amount_forecast


def months(first_year, n):
    out, y, m = [], first_year, 1
    for _ in range(n):
        out.append(y * 100 + m)
        m += 1
        if m == 13:
            y, m = y + 1, 1
    return out


def build(spark):
    keys = months(2023, 24)
    rows = []
    for t, ym in enumerate(keys):
        rows.append((1, ym * 100 + 15, 1000 + 50 * t, None))       # group GA: exact line
        if t != 10:                                                # group GB: one empty month
            rows.append((2, ym * 100 + 3, 500 + (t % 3) * 10, 0))
    rows.append((1, None, 999999, None))                           # undated: ignored
    fact = spark.createDataFrame(
        [(a, d, 1, Decimal(p), None if e is None else Decimal(e)) for a, d, p, e in rows],
        "article_key int, doc_date_key int, quantita int, prezzotot decimal(18,8), "
        "eurocambio decimal(18,6)")
    articles = spark.createDataFrame([(1, "ga", None), (2, "GB ", None)],
                                     "article_key int, gruppo string, classe string")
    groups = spark.createDataFrame([("GA", "Group A"), ("GB", "Group B")],
                                   "codice string, descrizion string")
    return keys, rows, fact, articles, groups


def test_forecast_recovers_a_linear_trend_on_held_out_months(spark):
    keys, rows, fact, articles, groups = build(spark)
    got = monthly_amount_forecast(fact, articles, groups, horizon_months=3,
                                  history_months=21, through_month=keys[20]).collect()
    ga = sorted((r.months_ahead, r.forecast_month, r.amount_eur_forecast)
                for r in got if r.art_group_code == "GA")
    assert [m for _, m, _ in ga] == ["2024-10", "2024-11", "2024-12"]
    for (h, _, value), t in zip(ga, (21, 22, 23)):
        assert value == pytest.approx(1000 + 50 * t)


def test_forecast_matches_a_brute_force_fit(spark):
    keys, rows, fact, articles, groups = build(spark)
    got = {r.months_ahead: r for r in monthly_amount_forecast(
        fact, articles, groups, horizon_months=2, history_months=12,
        through_month=keys[-1]).collect() if r.art_group_code == "GB"}
    window = keys[-12:]
    y = [sum(p for a, d, p, _ in rows if a == 2 and d is not None and d // 100 == ym)
         for ym in window]
    slope, intercept = np.polyfit(np.arange(12), np.array(y, dtype=float), 1)
    for h in (1, 2):
        assert got[h].amount_eur_forecast == pytest.approx(intercept + slope * (11 + h))
    assert got[1].history_months_with_sales == sum(1 for v in y if v)


def test_amount_quantiles_stay_within_their_rank_error(spark, data_root):
    import math
    import os
    from collections import defaultdict

    from erpstar.functions import amount_eur
    from erpstar.operators.reports import article_groups
    from erpstar.plans import warehouse as WH
    from erpstar.plans import warehouse_jobs as W
    root = os.path.join(data_root, "sf0.01")
    w = WH.Warehouse.from_source(spark, root)
    groups = article_groups(w["dim_article"], w["dim_art_group"], None)
    lines = (w["fact_docrig"].select("article_key", amount_eur().alias("amount"))
             .filter("amount is not null").join(groups, "article_key", "left"))
    amounts = defaultdict(list)
    for r in lines.select("art_group_code", "amount").collect():
        amounts[r.art_group_code].append(float(r.amount))
    got = W.approx_amount_quantiles_by_group(spark, root).collect()
    assert sorted((r.art_group_code or "", r.lines) for r in got) == \
        sorted((k or "", len(v)) for k, v in amounts.items())
    for r in got:
        values = sorted(amounts[r.art_group_code])
        n = len(values)
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact = math.ceil(q * n)
            lo = values[max(0, math.floor(exact - 0.01 * n) - 1)]
            hi = values[min(n - 1, math.ceil(exact + 0.01 * n) - 1)]
            assert lo - 1e-6 <= est <= hi + 1e-6


def test_groups_without_recent_sales_are_forecast_too(spark):
    keys, rows, fact, articles, groups = build(spark)
    late = fact.limit(1).selectExpr("2 as article_key", "20270615 as doc_date_key", "quantita", "prezzotot", "eurocambio")
    got = monthly_amount_forecast(fact.union(late), articles, groups, horizon_months=1).collect()
    assert {r.art_group_code: r.history_months_with_sales for r in got} == {"GA": 24, "GB": 24}
    assert {r.forecast_month for r in got} == {"2027-07"}
