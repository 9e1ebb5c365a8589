"""Reports that follow single movements: age and cost of the stock, articles
that no longer move, and which orders the stock can serve.

Movements are summed per day before anything is put in order, so a window holds
at most one row for each day of the calendar, however busy an article is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erpstar.functions.clock import DEFAULT_AS_OF, as_datetime
from erpstar.operators.stock import STOCK_TYPE, _codes, _moved

PAIR = ["warehouse_key", "article_key"]


def _day(date_key: str) -> Column:
    return F.to_date(F.col(date_key).cast("string"), "yyyyMMdd")


def _until(fact: DataFrame, as_of) -> DataFrame:
    """Dated movements up to and including the day of ``as_of``."""
    return fact.where(F.col("mov_date_key") <= int(as_datetime(as_of).strftime("%Y%m%d")))


def _net() -> Column:
    return _moved("qtacar") - _moved("qtascar")


def _with_codes(df: DataFrame, dims, dim_rows: dict[str, int] | None) -> DataFrame:
    return (df.join(_codes(dims["dim_warehouse"], "warehouse_key", "codice", "warehouse_code", dim_rows, "dim_warehouse"), "warehouse_key", "left")
            .join(_codes(dims["dim_article"], "article_key", "codicearti", "article_code", dim_rows, "dim_article"), "article_key", "left"))


def stock_age_by_receipt(fact: DataFrame, dims, as_of="2026-12-31", dim_rows: dict[str, int] | None = None) -> DataFrame:
    """What is left of each day's receipts per warehouse and article when the
    oldest stock leaves first.

    Issues use up receipts from the oldest day on.  Where they exceed all
    receipts, one row without a date holds the shortfall as a negative quantity.
    """
    zero = F.lit(0).cast("decimal(24,6)")
    days = _until(fact, as_of).withColumn("_net", _net()).groupBy(*PAIR, "mov_date_key").agg(
        F.sum(F.greatest("_net", zero)).cast(STOCK_TYPE).alias("_in"), F.sum(F.greatest(-F.col("_net"), zero)).cast(STOCK_TYPE).alias("_out"))
    pair = Window.partitionBy(*PAIR)
    so_far = pair.orderBy("mov_date_key")
    left = (days.withColumn("_until", F.sum("_in").over(so_far)).withColumn("_issued", F.sum("_out").over(pair))
            .withColumn("_short", (F.lead("mov_date_key").over(so_far).isNull()) & (F.col("_issued") > F.col("_until")))
            .withColumn("remaining_qty", F.when(F.col("_short"), F.col("_until") - F.col("_issued"))
                        .otherwise(F.least("_in", F.col("_until") - F.col("_issued"))).cast(STOCK_TYPE))
            .where("_short or remaining_qty > 0")
            .withColumn("receipt_date", F.when(~F.col("_short"), _day("mov_date_key"))))
    return _with_codes(left, dims, dim_rows).select(
        "warehouse_code", "article_code", "receipt_date", "remaining_qty",
        F.date_diff(F.lit(as_datetime(as_of).date()), "receipt_date").alias("age_days"))


def unload_costs(fact: DataFrame) -> DataFrame:
    """Every movement that unloads or returns something, with ``unloaded`` and
    ``unit_cost``: the article's last cost in any warehouse up to that day.

    Costs are first reduced to one for each article and day.
    """
    dated = fact.where("mov_date_key is not null")
    latest = F.max(F.when(F.col("ultcosto").isNotNull(), F.struct("mov_id", "ultcosto")))["ultcosto"]
    days = dated.where("article_key is not null").groupBy("article_key", "mov_date_key").agg(latest.alias("_cost"))
    known = F.last("_cost", ignorenulls=True).over(Window.partitionBy("article_key").orderBy("mov_date_key"))
    costs = days.select("article_key", "mov_date_key", known.alias("unit_cost"))
    return (dated.withColumn("unloaded", _moved("qtascar")).where("unloaded <> 0")
            .join(costs, ["article_key", "mov_date_key"], "left"))


def unload_cost_by_month(valued: DataFrame, dims, dim_rows: dict[str, int] | None = None) -> DataFrame:
    """Unloads per warehouse and month, those without a known cost, and the cost of the others."""
    value = F.col("unloaded").cast("double") * F.col("unit_cost").cast("double")
    totals = valued.groupBy("warehouse_key", F.floor(F.col("mov_date_key") / 100).alias("_month")).agg(
        F.count(F.lit(1)).alias("unloads"), F.count(F.when(F.col("unit_cost").isNull(), 1)).alias("uncosted"),
        F.coalesce(F.sum(value), F.lit(0.0)).alias("unload_cost"))
    names = _codes(dims["dim_warehouse"], "warehouse_key", "codice", "warehouse_code", dim_rows, "dim_warehouse")
    month = F.format_string("%04d-%02d", F.floor(F.col("_month") / 100), F.col("_month") % 100)
    return totals.join(names, "warehouse_key", "left").select("warehouse_code", month.alias("year_month"), "unloads", "uncosted", "unload_cost")


def slow_moving_stock(fact: DataFrame, dims, as_of=DEFAULT_AS_OF, months: int = 6, dim_rows: dict[str, int] | None = None) -> DataFrame:
    """Known articles with stock but no unload for ``months`` months, per
    warehouse, with the value of that stock at the article's last cost."""
    moved = _until(fact, as_of).where("article_key is not null")
    stock = moved.groupBy(*PAIR).agg(F.sum(_net()).cast(STOCK_TYPE).alias("stock_qty"),
                                     F.max(F.when(_moved("qtascar") > 0, F.col("mov_date_key"))).alias("_last"))
    since = F.add_months(F.lit(as_datetime(as_of).date()), -months)
    idle = stock.withColumn("last_unload", _day("_last")).where((F.col("stock_qty") > 0) & (F.col("last_unload").isNull() | (F.col("last_unload") <= since)))
    costs = moved.where("ultcosto is not null").groupBy("article_key").agg(F.max(F.struct("mov_date_key", "mov_id", "ultcosto"))["ultcosto"].alias("unit_cost"))
    names = dims["dim_article"].select("article_key", F.col("descrizion").alias("article_descr"))
    return _with_codes(idle.join(costs, "article_key", "left").join(names, "article_key", "left"), dims, dim_rows).select(
        "warehouse_code", "article_code", "article_descr", "stock_qty", "last_unload", "unit_cost",
        (F.col("stock_qty").cast("double") * F.col("unit_cost").cast("double")).alias("stock_value"))


def open_order_allocation(lines: DataFrame, fact: DataFrame, dims, as_of=DEFAULT_AS_OF, dim_rows: dict[str, int] | None = None) -> DataFrame:
    """What the stock of each article can serve of its open order lines, oldest first.

    Open quantities are summed per article and day first, then in order within
    a day, so an article that is on many lines is spread over its days.
    """
    stock = (_until(fact, as_of).where("article_key is not null").groupBy("article_key")
             .agg(F.greatest(F.sum(_net()), F.lit(0)).cast(STOCK_TYPE).alias("_stock")))
    orders = dims["dim_tipodoc"].where("is_order = 1").select("tipodoc_key")
    waiting = lines.where("quantitare > 0").join(F.broadcast(orders), "tipodoc_key", "left_semi").withColumn("_day", F.coalesce("doc_date_key", F.lit(99999999)))
    known = waiting.where("article_key is not null")
    days = known.groupBy("article_key", "_day").agg(F.sum("quantitare").cast(STOCK_TYPE).alias("_asked"))
    earlier = Window.partitionBy("article_key").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("article_key", "_day", F.coalesce(F.sum("_asked").over(earlier), F.lit(0)).cast(STOCK_TYPE).alias("_earlier")).join(stock, "article_key", "left")
    within = (Window.partitionBy("article_key", "_day").orderBy("tipodoc", "esanno", "numerodoc", "numeroriga", "quantitare")
              .rowsBetween(Window.unboundedPreceding, -1))
    before = F.col("_earlier") + F.coalesce(F.sum("quantitare").over(within), F.lit(0))
    served = F.greatest(F.least("quantitare", F.coalesce("_stock", F.lit(0)) - before), F.lit(0)).cast(STOCK_TYPE)
    columns = ["tipodoc", "esanno", "numerodoc", "numeroriga", "article_key", "quantitare"]
    all_lines = (known.join(days, ["article_key", "_day"]).select(*columns, served.alias("served_qty"))
                 .union(waiting.where("article_key is null").select(*columns, F.lit(0).cast(STOCK_TYPE))))
    names = _codes(dims["dim_article"], "article_key", "codicearti", "article_code", dim_rows, "dim_article")
    return all_lines.join(names, "article_key", "left").select(
        *columns[:4], "article_code", F.col("quantitare").alias("open_qty"), "served_qty",
        (F.col("quantitare") - F.col("served_qty")).cast(STOCK_TYPE).alias("missing_qty"))
