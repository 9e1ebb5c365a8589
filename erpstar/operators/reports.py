"""Reporting views over the document-line fact.

The monthly reports aggregate in two steps: fact rows are first summed per
(month, dimension key), which Spark does with a map-side partial
aggregate, and only those small partial sums are joined to the dimension
attributes and summed again.  A large fact therefore never travels through
a dimension join, and no dimension is ever scanned more than once.
Calendar attributes are derived from the yyyymmdd key itself.

Amounts are exact decimals: a line's euro amount is decimal(37,14) and
its sums decimal(38,14); quantities sum to decimal(28,6).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erpstar.functions import amount_eur, code_key
from erpstar.operators.facts import DEFAULT_BROADCAST_ROWS, maybe_broadcast

QTY_TYPE = "decimal(28,6)"
AMOUNT_TYPE = "decimal(38,14)"


def _year(key: Column) -> Column:
    return F.floor(key / 10000).cast("smallint")


def _month(key_yyyymm: Column) -> Column:
    return F.pmod(key_yyyymm, F.lit(100)).cast("tinyint")


def month_columns(month_key: str = "_month_key") -> list[Column]:
    """year_num, month_num, doc_year_month from a yyyymm key."""
    mk = F.col(month_key)
    y = F.floor(mk / 100).cast("smallint")
    m = F.pmod(mk, F.lit(100)).cast("tinyint")
    return [y.alias("year_num"), m.alias("month_num"),
            F.format_string("%04d-%02d", y, m).alias("doc_year_month")]


def monthly_partials(fact: DataFrame, by: list[str]) -> DataFrame:
    """Dated fact rows summed per (yyyymm, *by): rows_count, qty_total,
    amount_eur; sums over only nulls stay null."""
    dated = fact.filter(F.col("doc_date_key").isNotNull())
    return (dated.groupBy(F.floor(F.col("doc_date_key") / 100).cast("int").alias("_month_key"),
                          *by)
            .agg(F.count(F.lit(1)).alias("rows_count"),
                 F.sum("quantita").cast(QTY_TYPE).alias("qty_total"),
                 F.sum(amount_eur()).cast(AMOUNT_TYPE).alias("amount_eur")))


def _resum(df: DataFrame, by: list[str]) -> DataFrame:
    return (df.groupBy("_month_key", *by)
            .agg(F.sum("rows_count").cast("bigint").alias("rows_count"),
                 F.sum("qty_total").cast(QTY_TYPE).alias("qty_total"),
                 F.sum("amount_eur").cast(AMOUNT_TYPE).alias("amount_eur")))


def _finish(df: DataFrame, by: list[str]) -> DataFrame:
    return df.select(*month_columns(), *by, "rows_count", "qty_total", "amount_eur")


def _code_attr(dim: DataFrame, prefix: str) -> DataFrame:
    return dim.select(code_key("codice").alias(f"_{prefix}_k"),
                      F.col("codice").alias(f"{prefix}_code"),
                      F.col("descrizion").alias(f"{prefix}_descr"))


def article_groups(dim_article: DataFrame, dim_art_group: DataFrame,
                   dim_art_class: DataFrame | None,
                   broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                   dim_rows: dict[str, int] | None = None,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """article_key with its group's and class's code and description,
    matched on the article's gruppo and classe ignoring case, accents and
    trailing spaces.  Article columns in ``keep`` come along."""
    a = dim_article.select("article_key", *keep, code_key("gruppo").alias("_g"),
                           code_key("classe").alias("_c"))
    g = _side(_code_attr(dim_art_group, "art_group"), "dim_art_group", broadcast_rows, dim_rows)
    out = a.join(g, a["_g"] == g["_art_group_k"], "left")
    cols = ["article_key", *keep, "art_group_code", "art_group_descr"]
    if dim_art_class is not None:
        c = _side(_code_attr(dim_art_class, "art_class"), "dim_art_class", broadcast_rows,
                  dim_rows)
        out = out.join(c, out["_c"] == c["_art_class_k"], "left")
        cols += ["art_class_code", "art_class_descr"]
    return out.select(cols)


def sales_by_month_group_class(fact: DataFrame, dim_article: DataFrame,
                               dim_art_group: DataFrame, dim_art_class: DataFrame,
                               broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                               dim_rows: dict[str, int] | None = None) -> DataFrame:
    """Lines, quantity and euro amount per month, article group and class."""
    by = ["art_group_code", "art_group_descr", "art_class_code", "art_class_descr"]
    partial = monthly_partials(fact, ["article_key"])
    attrs = article_groups(dim_article, dim_art_group, dim_art_class, broadcast_rows, dim_rows)
    joined = partial.join(_side(attrs, "dim_article", broadcast_rows, dim_rows),
                          "article_key", "left")
    return _finish(_resum(joined, by), by)


def sales_by_month_customer(fact: DataFrame, dim_customer: DataFrame,
                            broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                            dim_rows: dict[str, int] | None = None) -> DataFrame:
    """Lines, quantity and euro amount per month and customer; lines of
    unknown customers form one null-customer row per month."""
    partial = monthly_partials(fact, ["customer_key"])
    cust = dim_customer.select(
        "customer_key", F.col("codice").alias("customer_code"),
        F.col("descrizion").alias("customer_name"), "partita_iva", "codice_fiscale",
        "localita", "provincia")
    by = ["customer_code", "customer_name", "partita_iva", "codice_fiscale", "localita",
          "provincia"]
    # one partial row per (month, customer key) and customer keys are unique,
    # so the lookup needs no second aggregation
    joined = partial.join(_side(cust, "dim_customer", broadcast_rows, dim_rows),
                          "customer_key", "left")
    return _finish(joined, by)


def sales_by_month_tipodoc(fact: DataFrame, dim_tipodoc: DataFrame,
                           broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                           dim_rows: dict[str, int] | None = None) -> DataFrame:
    """Lines, quantity and euro amount per month, fiscal type and direction."""
    partial = monthly_partials(fact, ["tipodoc_key"])
    t = _side(dim_tipodoc.select("tipodoc_key", "tipo_fiscale", "direction"), "dim_tipodoc",
              broadcast_rows, dim_rows)
    by = ["tipo_fiscale", "direction"]
    return _finish(_resum(partial.join(t, "tipodoc_key", "left"), by), by)


def sales_by_month_warehouse(fact: DataFrame, dim_warehouse: DataFrame,
                             broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                             dim_rows: dict[str, int] | None = None) -> DataFrame:
    """Lines, quantity and euro amount per month and departure warehouse."""
    partial = monthly_partials(fact, ["warehouse_key"])
    w = _side(dim_warehouse.select(
        "warehouse_key", F.col("codice").alias("warehouse_code"),
        F.col("descrizion").alias("warehouse_descr")), "dim_warehouse", broadcast_rows, dim_rows)
    by = ["warehouse_code", "warehouse_descr"]
    return _finish(_resum(partial.join(w, "warehouse_key", "left"), by), by)


def _side(df: DataFrame, dim: str, broadcast_rows: int,
          dim_rows: dict[str, int] | None) -> DataFrame:
    """A dimension-sized join side, broadcast when the dimension's known
    (or counted) row count is at most ``broadcast_rows``."""
    return maybe_broadcast(df, broadcast_rows, (dim_rows or {}).get(dim))


def _date_of_key(key: Column) -> Column:
    return F.make_date(F.floor(key / 10000), F.pmod(F.floor(key / 100), F.lit(100)),
                       F.pmod(key, F.lit(100)))


def fact_docrig_detail(fact: DataFrame, dim_customer: DataFrame, dim_article: DataFrame,
                       dim_art_group: DataFrame, dim_art_class: DataFrame,
                       dim_warehouse: DataFrame, dim_tipodoc: DataFrame,
                       broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                       dim_rows: dict[str, int] | None = None) -> DataFrame:
    """One flat row per fact row with its dimension attributes and the euro
    amount; undated rows included."""
    cust = dim_customer.select(
        "customer_key", F.col("codice").alias("customer_code"),
        F.col("descrizion").alias("customer_name"), F.col("partita_iva").alias("customer_piva"),
        F.col("localita").alias("customer_city"), F.col("provincia").alias("customer_prov"))
    art = article_groups(dim_article, dim_art_group, dim_art_class, broadcast_rows, dim_rows,
                         keep=("codicearti", "descrizion", "unmisura", "gruppo", "classe")).select(
        "article_key", F.col("codicearti").alias("article_code"),
        F.col("descrizion").alias("article_descr"), F.col("unmisura").alias("article_um"),
        F.col("gruppo").alias("article_group_code"), F.col("classe").alias("article_class_code"),
        F.col("art_group_descr").alias("article_group_descr"),
        F.col("art_class_descr").alias("article_class_descr"))
    wh = dim_warehouse.select(
        "warehouse_key", F.col("codice").alias("warehouse_code"),
        F.col("descrizion").alias("warehouse_descr"))
    td = dim_tipodoc.select(
        "tipodoc_key", F.col("tipodoc").alias("tipodoc_code"),
        F.col("tipo_fiscale").alias("tipodoc_tipo_fiscale"),
        F.col("direction").alias("tipodoc_direction"))
    f = fact
    for dim, key, name in ((cust, "customer_key", "dim_customer"),
                           (art, "article_key", "dim_article"),
                           (wh, "warehouse_key", "dim_warehouse"),
                           (td, "tipodoc_key", "dim_tipodoc")):
        f = f.join(_side(dim, name, broadcast_rows, dim_rows), key, "left")
    dk, vk = F.col("doc_date_key"), F.col("deliv_date_key")
    return f.select(
        "tipodoc", "esanno", "numerodoc", "numeroriga",
        _date_of_key(dk).alias("doc_date"),
        _year(dk).alias("doc_year"),
        _month(F.floor(dk / 100)).alias("doc_month"),
        F.when(dk.isNotNull(), F.format_string(
            "%04d-%02d", F.floor(dk / 10000), F.pmod(F.floor(dk / 100), F.lit(100))))
        .alias("doc_year_month"),
        _date_of_key(vk).alias("deliv_date"),
        F.when(vk.isNotNull(), F.format_string(
            "%04d-%02d", F.floor(vk / 10000), F.pmod(F.floor(vk / 100), F.lit(100))))
        .alias("deliv_year_month"),
        "customer_code", "customer_name", "customer_piva", "customer_city", "customer_prov",
        "article_code", "article_descr", "article_um", "article_group_code",
        "article_class_code", "article_group_descr", "article_class_descr",
        "warehouse_code", "warehouse_descr", "tipodoc_code", "tipodoc_tipo_fiscale",
        "tipodoc_direction", "quantita", "quantitare", "prezzoun", "prezzotot", "scontiv",
        "aliiva", "valuta", "cambio", "eurocambio", amount_eur().alias("amount_eur"))


def top_customers_by_year(fact: DataFrame, dim_customer: DataFrame, top_n: int = 10,
                          buckets: int = 64,
                          broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                          dim_rows: dict[str, int] | None = None) -> DataFrame:
    """Per calendar year the ``top_n`` known customers by euro amount.

    Ranked in two rounds so no single task sorts a whole year: first
    within hash buckets of customers, keeping each bucket's top n, then
    over those survivors per year.  Ties go to the smaller customer code.
    """
    dated = fact.filter(F.col("doc_date_key").isNotNull() & F.col("customer_key").isNotNull())
    per = (dated.groupBy(_year(F.col("doc_date_key")).alias("year_num"), "customer_key")
           .agg(F.sum(amount_eur()).cast(AMOUNT_TYPE).alias("amount_eur"),
                F.count(F.lit(1)).alias("rows_count"))
           .filter(F.col("amount_eur").isNotNull()))
    cust = dim_customer.select("customer_key", F.col("codice").alias("customer_code"),
                               F.col("descrizion").alias("customer_name"))
    per = per.join(_side(cust, "dim_customer", broadcast_rows, dim_rows), "customer_key")
    order = [F.col("amount_eur").desc(), F.col("customer_code").asc()]
    bucket = F.pmod(F.xxhash64("customer_key"), F.lit(buckets))
    local = (per.withColumn("_b", bucket)
             .withColumn("_r", F.row_number().over(
                 Window.partitionBy("year_num", "_b").orderBy(*order)))
             .filter(F.col("_r") <= top_n))
    ranked = local.withColumn("rank", F.row_number().over(
        Window.partitionBy("year_num").orderBy(*order)))
    return (ranked.filter(F.col("rank") <= top_n)
            .select("year_num", F.col("rank").cast("int"), "customer_code", "customer_name",
                    "amount_eur", "rows_count"))


def delivery_lead_time_by_month(fact: DataFrame) -> DataFrame:
    """Per document month: lines with both dates inside the calendar and
    the least, average and greatest days from document to delivery."""
    both = fact.filter(F.col("doc_date_key").isNotNull() & F.col("deliv_date_key").isNotNull())
    lead = F.datediff(_date_of_key(F.col("deliv_date_key")), _date_of_key(F.col("doc_date_key")))
    return (both.groupBy(F.floor(F.col("doc_date_key") / 100).cast("int").alias("_month_key"))
            .agg(F.count(F.lit(1)).alias("lines"), F.min(lead).cast("int").alias("min_lead_days"),
                 F.max(lead).cast("int").alias("max_lead_days"),
                 F.avg(lead).cast("double").alias("avg_lead_days"))
            .select(month_columns()[2], "lines", "min_lead_days", "max_lead_days",
                    "avg_lead_days"))


def reconcile_sales_views(group_report: DataFrame, customer_report: DataFrame,
                          detail: DataFrame) -> DataFrame:
    """One row comparing the two monthly reports with the dated detail
    rows, in row counts and euro amounts."""
    def tagged(df: DataFrame, tag: str, rows: Column) -> DataFrame:
        return df.select(F.lit(tag).alias("_src"), rows.cast("bigint").alias("_rows"),
                         F.col("amount_eur").cast(AMOUNT_TYPE).alias("_amount"))

    parts = (tagged(detail.filter(F.col("doc_date").isNotNull()), "detail", F.lit(1))
             .unionByName(tagged(group_report, "group", F.col("rows_count")))
             .unionByName(tagged(customer_report, "customer", F.col("rows_count"))))
    measures = []
    for tag in ("detail", "group", "customer"):
        hit = F.col("_src") == tag
        measures += [F.coalesce(F.sum(F.when(hit, F.col("_rows"))), F.lit(0))
                     .cast("bigint").alias(f"{tag}_rows"),
                     F.sum(F.when(hit, F.col("_amount"))).cast(AMOUNT_TYPE)
                     .alias(f"{tag}_amount")]
    totals = parts.agg(*measures)
    balanced = ((F.col("detail_rows") == F.col("group_rows"))
                & (F.col("detail_rows") == F.col("customer_rows"))
                & F.col("detail_amount").eqNullSafe(F.col("group_amount"))
                & F.col("detail_amount").eqNullSafe(F.col("customer_amount")))
    return totals.select("detail_rows", "group_rows", "customer_rows", "detail_amount",
                         "group_amount", "customer_amount", balanced.alias("balanced"))


def approx_distinct_customers_by_month(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per document month: exact line count and a HyperLogLog estimate of
    the distinct customers (relative standard deviation ``rsd``)."""
    rows = fact.filter(F.col("doc_date_key").isNotNull() & F.col("customer_key").isNotNull())
    return (rows.groupBy(F.floor(F.col("doc_date_key") / 100).cast("int").alias("_month_key"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.approx_count_distinct("customer_key", rsd).cast("double").alias("customers"))
            .select(month_columns()[2], "lines", "customers"))


def approx_amount_quantiles_by_group(fact: DataFrame, dim_article: DataFrame,
                                     dim_art_group: DataFrame, accuracy: int = 10000,
                                     broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                                     dim_rows: dict[str, int] | None = None) -> DataFrame:
    """Per article group: line count and approximate 50th, 90th and 99th
    percentiles of the euro line amount.  The sketch merges map-side, so a
    hot group costs no more than any other; its rank error is at most
    n / accuracy."""
    groups = article_groups(dim_article, dim_art_group, None, broadcast_rows, dim_rows)
    amount = amount_eur()
    lines = (fact.select("article_key", amount.alias("amount"))
             .filter(F.col("amount").isNotNull())
             .join(_side(groups, "dim_article", broadcast_rows, dim_rows), "article_key", "left"))
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (lines.groupBy("art_group_code")
            .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
            .select("art_group_code", "lines",
                    F.col("_q")[0].cast("double").alias("p50"),
                    F.col("_q")[1].cast("double").alias("p90"),
                    F.col("_q")[2].cast("double").alias("p99")))


def monthly_group_amounts(fact: DataFrame, dim_article: DataFrame,
                          dim_art_group: DataFrame,
                          broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                          dim_rows: dict[str, int] | None = None) -> DataFrame:
    """Euro amount per (yyyymm, article group code) over dated lines."""
    partial = monthly_partials(fact, ["article_key"])
    groups = article_groups(dim_article, dim_art_group, None, broadcast_rows, dim_rows)
    joined = partial.join(_side(groups, "dim_article", broadcast_rows, dim_rows),
                          "article_key", "left")
    return _resum(joined, ["art_group_code"]).select("_month_key", "art_group_code",
                                                     "amount_eur")


def _month_index(month_key: Column) -> Column:
    """Months since year 0 of a yyyymm key, for arithmetic on months."""
    return F.floor(month_key / 100) * 12 + F.pmod(month_key, F.lit(100)) - 1


def monthly_amount_forecast(fact: DataFrame, dim_article: DataFrame, dim_art_group: DataFrame,
                            horizon_months: int = 3, history_months: int | None = None,
                            through_month: int | None = None,
                            dim_rows: dict[str, int] | None = None) -> DataFrame:
    """Forecast each article group's euro amount for the months after the
    history (see :func:`forecast_amounts`)."""
    # a row per month and group: kept, so that the fact is summed up once
    amounts = monthly_group_amounts(fact, dim_article, dim_art_group, dim_rows=dim_rows).persist()
    return forecast_amounts(amounts, horizon_months, history_months, through_month)


def forecast_amounts(amounts: DataFrame, horizon_months: int = 3, history_months: int | None = None,
                     through_month: int | None = None) -> DataFrame:
    """Forecast per group from ``amounts`` (_month_key, art_group_code,
    amount_eur).

    Model: a least-squares line through the group's monthly amounts over
    all dated months up to ``through_month`` (yyyymm, default the latest
    dated month), or over the last ``history_months`` of them, with months
    without sales counted as zero.  The fit uses only sums per group, so it is one aggregation; the
    forecast for month h after the history is intercept + slope * t.
    """
    idx = _month_index(F.col("_month_key"))
    if through_month is None or history_months is None:
        first, latest = amounts.agg(F.min("_month_key"), F.max("_month_key")).first()
        through_month = through_month or latest or 0
        if history_months is None:
            since = first or through_month
            history_months = max(12 * (through_month // 100 - since // 100)
                                 + through_month % 100 - since % 100 + 1, 1)
    last = _month_index(F.lit(through_month))
    hist = amounts.withColumn("_t", idx).withColumn("_last", last)
    hist = hist.filter((F.col("_t") > F.col("_last") - history_months)
                       & (F.col("_t") <= F.col("_last")))
    # x runs 0..n-1 over the window; absent months contribute y = 0
    x = F.col("_t") - (F.col("_last") - history_months + 1)
    y = F.coalesce(F.col("amount_eur").cast("double"), F.lit(0.0))
    n = float(history_months)
    sx = n * (n - 1) / 2
    sxx = (n - 1) * n * (2 * n - 1) / 6
    fit = (hist.groupBy("art_group_code", "_last")
           .agg(F.sum(y).alias("_sy"), F.sum(x * y).alias("_sxy"),
                F.count(F.lit(1)).alias("_months_with_sales")))
    slope = (n * F.col("_sxy") - sx * F.col("_sy")) / max(n * sxx - sx * sx, 1.0)
    intercept = (F.col("_sy") - slope * sx) / n
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon_months))).alias("_h")
    out = fit.select("*", slope.alias("_b"), intercept.alias("_a"), steps)
    target = F.col("_last") + F.col("_h")
    month = F.format_string("%04d-%02d", F.floor(target / 12), F.pmod(target, F.lit(12)) + 1)
    return out.select(
        "art_group_code", month.alias("forecast_month"),
        F.col("_h").cast("int").alias("months_ahead"),
        (F.col("_a") + F.col("_b") * (n - 1 + F.col("_h"))).alias("amount_eur_forecast"),
        F.col("_months_with_sales").cast("int").alias("history_months_with_sales"))


def _key_of_month(month: int) -> int:
    """yyyymm of a month number."""
    return month // 12 * 100 + month % 12 + 1


def monthly_amount_forecast_backtest(fact: DataFrame, dim_article: DataFrame, dim_art_group: DataFrame,
                                     months: int = 6, dim_rows: dict[str, int] | None = None) -> DataFrame:
    """Actual and forecast amount per article group for the last ``months``
    months, forecast from the months before them alone.

    ``baseline_eur`` is the amount twelve months earlier and ``group_error``
    the group's absolute error over its absolute amount.  Groups without
    earlier sales are forecast to sell nothing.
    """
    amounts = monthly_group_amounts(fact, dim_article, dim_art_group, dim_rows=dim_rows).persist()
    latest = amounts.agg(_month_index(F.max("_month_key")).alias("m")).first().m
    last = int(latest or 0)
    held_out = F.col("_t").between(last - months + 1, last)
    through = _key_of_month(last - months)
    sold = amounts.select("art_group_code", _month_index(F.col("_month_key")).cast("int").alias("_t"),
                          F.coalesce(F.col("amount_eur").cast("double"), F.lit(0.0)).alias("_eur"))
    forecast = forecast_amounts(amounts.where(F.col("_month_key") <= through), months, through_month=through)

    def part(df: DataFrame, month: Column, **values: Column) -> DataFrame:
        return df.select("art_group_code", month.cast("int").alias("_t"), *[
            values.get(c, F.lit(0.0)).alias(c) for c in ("actual_eur", "forecast_eur", "baseline_eur")])

    grid = sold.select("art_group_code").distinct().withColumn(
        "_t", F.explode(F.sequence(F.lit(last - months + 1), F.lit(last))))
    rows = (part(grid, F.col("_t")).union(part(sold, F.col("_t"), actual_eur=F.col("_eur")))
            .union(part(sold, F.col("_t") + 12, baseline_eur=F.col("_eur")))
            .union(part(forecast, F.lit(last - months) + F.col("months_ahead"),
                        forecast_eur=F.col("amount_eur_forecast"))))
    rows = (rows.where(held_out).groupBy("art_group_code", "_t")
            .agg(*[F.sum(c).alias(c) for c in ("actual_eur", "forecast_eur", "baseline_eur")]))
    group = Window.partitionBy("art_group_code")
    size = F.sum(F.abs("actual_eur")).over(group)
    error = F.sum(F.abs(F.col("actual_eur") - F.col("forecast_eur"))).over(group)
    month = F.format_string("%04d-%02d", F.floor(F.col("_t") / 12), F.pmod("_t", F.lit(12)) + 1)
    return rows.select("art_group_code", month.alias("doc_year_month"), "actual_eur", "forecast_eur",
                       "baseline_eur", F.when(size != 0, error / size).alias("group_error"))


def open_order_quantity_by_customer(fact: DataFrame, dim_tipodoc: DataFrame, dim_customer: DataFrame,
                                    dim_rows: dict[str, int] | None = None) -> DataFrame:
    """Open order lines and their open quantity per document month and
    customer.  Unknown customers form one row per month."""
    orders = dim_tipodoc.where("is_order = 1").select("tipodoc_key")
    lines = (fact.where("doc_date_key is not null and quantitare != 0")
             .join(_side(orders, "dim_tipodoc", DEFAULT_BROADCAST_ROWS, dim_rows), "tipodoc_key", "left_semi"))
    partial = (lines.groupBy(F.floor(F.col("doc_date_key") / 100).cast("int").alias("_month_key"), "customer_key")
               .agg(F.count(F.lit(1)).alias("open_lines"), F.sum("quantitare").cast(QTY_TYPE).alias("open_qty")))
    names = dim_customer.select("customer_key", F.col("codice").alias("customer_code"),
                                F.col("descrizion").alias("customer_name"))
    return (partial.join(_side(names, "dim_customer", DEFAULT_BROADCAST_ROWS, dim_rows), "customer_key", "left")
            .select(month_columns()[2], "customer_code", "customer_name", "open_lines", "open_qty"))


# An article is in the class while the articles before it have less than this
# share of the year's amount.
ABC_SHARES = (("A", "0.80"), ("B", "0.95"))


def article_abc_by_year(fact: DataFrame, dim_article: DataFrame,
                        dim_rows: dict[str, int] | None = None) -> DataFrame:
    """Each year's articles in classes A, B and C by euro amount, beside the
    class stored in the master.

    The running total over a year comes in two steps: over steps of similar
    amounts, of which there are few, and inside each step.  No task sorts a
    whole year.
    """
    sold = (fact.where("doc_date_key is not null and article_key is not null")
            .groupBy(_year(F.col("doc_date_key")).alias("year_num"), "article_key")
            .agg(F.sum(amount_eur()).cast(AMOUNT_TYPE).alias("amount_eur")))
    articles = dim_article.select("article_key", F.col("codicearti").alias("article_code"),
                                  F.col("classeabc").alias("stored_class"))
    sold = (sold.join(_side(articles, "dim_article", DEFAULT_BROADCAST_ROWS, dim_rows), "article_key")
            .withColumn("_step", F.when(F.col("amount_eur") > 0,
                                        F.floor(16 * F.log2(F.col("amount_eur").cast("double"))))))
    steps = (sold.where("_step is not null").groupBy("year_num", "_step").agg(F.sum("amount_eur").alias("_sum"))
             .select(F.col("year_num").alias("_year"), F.col("_step").alias("_s"),
                     F.sum("_sum").over(Window.partitionBy("year_num")).alias("_total"),
                     F.coalesce(F.sum("_sum").over(Window.partitionBy("year_num").orderBy(F.desc("_step"))
                                                   .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_above")))
    inside = (Window.partitionBy("year_num", "_step").orderBy(F.desc("amount_eur"), "article_code")
              .rowsBetween(Window.unboundedPreceding, -1))
    before = F.col("_above") + F.coalesce(F.sum("amount_eur").over(inside), F.lit(0))
    placed = (sold.join(F.broadcast(steps), (F.col("year_num") == F.col("_year")) & (F.col("_step") == F.col("_s")), "left")
              .withColumn("_before", before))
    classes = F.lit("C")
    for name, share in reversed(ABC_SHARES):
        classes = F.when(F.col("_before") < F.col("_total") * F.lit(share).cast("decimal(2,2)"), name).otherwise(classes)
    return placed.select("year_num", "article_code", "amount_eur", classes.alias("abc_class"), "stored_class")


def is_mistyped_total() -> Column:
    """True where a line total is over ten times quantity times unit price."""
    product = F.abs(F.col("quantita") * F.col("prezzoun"))
    return F.coalesce((product != 0) & (F.abs("prezzotot") > product * 10), F.lit(False))


def mistyped_totals_by_month(detail: DataFrame) -> DataFrame:
    """Rows and euro amount per month, with and without mistyped totals."""
    bad = is_mistyped_total()
    return (detail.where("doc_date is not null").groupBy("doc_year_month")
            .agg(F.count(F.lit(1)).alias("rows_count"), F.count(F.when(bad, 1)).alias("suspect_rows"),
                 F.sum("amount_eur").cast(AMOUNT_TYPE).alias("amount_eur"),
                 F.sum(F.when(~bad, F.col("amount_eur"))).cast(AMOUNT_TYPE).alias("clean_amount_eur")))
