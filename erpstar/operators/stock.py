"""Stock reports over the movement fact: balances, their value, and lots
about to expire.

Movements are summed per month first.  Months without movements are filled
in afterwards from those few rows, so the fact is read once and no task
holds more than one article's months.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erpstar.functions import code_key
from erpstar.functions.clock import DEFAULT_AS_OF, as_datetime
from erpstar.operators.facts import DEFAULT_BROADCAST_ROWS, maybe_broadcast

STOCK_TYPE = "decimal(38,6)"


def _moved(flag: str) -> Column:
    """Quantity of a movement times one of its flags; a null gives 0."""
    return F.coalesce(F.col("quantita") * F.col(flag), F.lit(0).cast("decimal(24,6)"))


def _month_number(date_key: Column) -> Column:
    """Months since year 0 of a yyyymmdd key."""
    return (F.floor(date_key / 10000) * 12 + F.pmod(F.floor(date_key / 100), F.lit(100)) - 1).cast("int")


def _every_month(rows: DataFrame, keys: list[str], last: int) -> DataFrame:
    """Each row once for every ``month`` from its own to the one before the
    next row of the same keys, or to ``last``; ``own`` marks the first."""
    following = F.lead("month").over(Window.partitionBy(*keys).orderBy("month"))
    return (rows.withColumn("_until", F.coalesce(following - 1, F.lit(last)))
            .withColumnRenamed("month", "_from")
            .withColumn("month", F.explode(F.sequence("_from", "_until")))
            .withColumn("own", F.col("month") == F.col("_from")).drop("_from", "_until"))


def _last_month(fact: DataFrame) -> int:
    return fact.agg(_month_number(F.max("mov_date_key")).alias("m")).first().m or 0


def monthly_stock(fact: DataFrame, last: int) -> DataFrame:
    """load_qty, unload_qty and closing_qty per warehouse_key, article_key and
    month number, from the pair's first movement to month ``last``."""
    keys = ["warehouse_key", "article_key"]
    moved = (fact.where("mov_date_key is not null")
             .groupBy(*keys, _month_number(F.col("mov_date_key")).alias("month"))
             .agg(F.sum(_moved("qtacar")).cast(STOCK_TYPE).alias("load_qty"),
                  F.sum(_moved("qtascar")).cast(STOCK_TYPE).alias("unload_qty")))
    so_far = Window.partitionBy(*keys).orderBy("month")
    closing = F.sum(F.col("load_qty") - F.col("unload_qty")).over(so_far).cast(STOCK_TYPE)
    qty = lambda c: F.when(F.col("own"), F.col(c)).otherwise(F.lit(0).cast(STOCK_TYPE)).alias(c)
    return (_every_month(moved.withColumn("closing_qty", closing), keys, last)
            .select(*keys, "month", qty("load_qty"), qty("unload_qty"), "closing_qty"))


def _year_month() -> Column:
    return F.format_string("%04d-%02d", F.floor(F.col("month") / 12), F.pmod("month", F.lit(12)) + 1).alias("year_month")


def _codes(dim: DataFrame, key: str, code: str, name: str, dim_rows: dict[str, int] | None,
           dim_name: str) -> DataFrame:
    return maybe_broadcast(dim.select(key, F.col(code).alias(name)), DEFAULT_BROADCAST_ROWS,
                           (dim_rows or {}).get(dim_name))


def stock_balance_by_warehouse_month(fact: DataFrame, dim_warehouse: DataFrame, dim_article: DataFrame,
                                     dim_rows: dict[str, int] | None = None) -> DataFrame:
    """Loads, unloads and running stock per warehouse, article and month.
    Movements outside the calendar are left out; unknown codes form groups
    of their own."""
    stock = monthly_stock(fact, _last_month(fact))
    return (stock.join(_codes(dim_warehouse, "warehouse_key", "codice", "warehouse_code", dim_rows, "dim_warehouse"),
                       "warehouse_key", "left")
            .join(_codes(dim_article, "article_key", "codicearti", "article_code", dim_rows, "dim_article"),
                  "article_key", "left")
            .select("warehouse_code", "article_code", _year_month(), "load_qty", "unload_qty", "closing_qty"))


def inventory_valuation_by_month(fact: DataFrame, dim_warehouse: DataFrame,
                                 dim_rows: dict[str, int] | None = None) -> DataFrame:
    """Stock value per warehouse and month end: each known article's balance
    at the cost of its latest movement so far that names one."""
    last = _last_month(fact)
    stock = monthly_stock(fact.where("article_key is not null"), last)
    latest = F.max(F.struct("mov_date_key", "mov_id", "ultcosto"))
    costs = (fact.where("mov_date_key is not null and article_key is not null and ultcosto is not null")
             .groupBy("article_key", _month_number(F.col("mov_date_key")).alias("month"))
             .agg(latest["ultcosto"].alias("unit_cost")))
    valued = stock.join(_every_month(costs, ["article_key"], last).drop("own"), ["article_key", "month"], "left")
    held = F.col("closing_qty") != 0
    value = F.col("closing_qty").cast("double") * F.col("unit_cost").cast("double")
    totals = valued.groupBy("warehouse_key", "month").agg(
        F.count(F.when(held, 1)).alias("articles"),
        F.count(F.when(held & F.col("unit_cost").isNull(), 1)).alias("unvalued_articles"),
        F.coalesce(F.sum(value), F.lit(0.0)).alias("stock_value"))
    return (totals.join(_codes(dim_warehouse, "warehouse_key", "codice", "warehouse_code", dim_rows, "dim_warehouse"),
                        "warehouse_key", "left")
            .select("warehouse_code", _year_month(), "articles", "unvalued_articles", "stock_value"))


def lot_expiry_exposure(fact: DataFrame, dim_lotto: DataFrame, dim_warehouse: DataFrame,
                        as_of=DEFAULT_AS_OF, days: int = 365,
                        dim_rows: dict[str, int] | None = None) -> DataFrame:
    """Movements per warehouse on lots that expire from ``as_of`` to ``days``
    days later, with the quantity left on those lots.

    A movement's lot is found by its code.  If several articles have a lot
    of that code, the one of the movement's article counts, else the one that
    expires first.
    """
    start = as_datetime(as_of).date()
    lots = dim_lotto.select(code_key("codice").alias("_lot"), code_key("codicearti").alias("_article"), "datascad")
    own = lots.withColumnRenamed("datascad", "_own").withColumn("_has_own", F.lit(True))
    first = lots.groupBy("_lot").agg(F.min("datascad").alias("_first"))
    rows = (dim_rows or {}).get("dim_lotto")
    expiry = F.when(F.col("_has_own"), F.col("_own")).otherwise(F.col("_first"))
    moved = (fact.where("lotto is not null")
             .select("warehouse_key", code_key("lotto").alias("_lot"), code_key("codicearti").alias("_article"),
                     (_moved("qtacar") - _moved("qtascar")).alias("_net"))
             .join(maybe_broadcast(first, DEFAULT_BROADCAST_ROWS, rows), "_lot")
             .join(maybe_broadcast(own, DEFAULT_BROADCAST_ROWS, rows), ["_lot", "_article"], "left")
             .withColumn("_expiry", expiry)
             .where(F.col("_expiry").between(F.lit(start), F.lit(start + dt.timedelta(days=days)))))
    per_lot = moved.groupBy("warehouse_key", "_lot").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_net").alias("_net"), F.min("_expiry").alias("_expiry"))
    totals = per_lot.groupBy("warehouse_key").agg(
        F.count(F.lit(1)).alias("lots"), F.sum("_n").alias("movements"),
        F.sum("_net").cast(STOCK_TYPE).alias("net_qty"), F.min("_expiry").alias("first_expiry"))
    names = dim_warehouse.select("warehouse_key", F.col("codice").alias("warehouse_code"),
                                 F.col("descrizion").alias("warehouse_descr"))
    return (totals.join(maybe_broadcast(names, DEFAULT_BROADCAST_ROWS, (dim_rows or {}).get("dim_warehouse")),
                        "warehouse_key", "left")
            .select("warehouse_code", "warehouse_descr", "lots", "movements", "net_qty", "first_expiry"))
