"""Warehouse jobs over a folder of staging tables.

Each function takes a session and the folder holding the staging Parquet
tables and returns the result as a DataFrame, building only the warehouse
objects it needs.  Dimensions, facts and the three reporting views are written
as a snapshot below the session's checkpoint folder and returned from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpstar.operators import baskets as BA
from erpstar.operators import customers as CU
from erpstar.operators import diagnostics as DG
from erpstar.operators import reports as R
from erpstar.operators import stock as ST
from erpstar.operators import stock_flow as SF
from erpstar.operators.dimensions import DIMENSIONS
from erpstar.operators.facts import DEFAULT_BROADCAST_ROWS, DOCRIG_LOOKUPS, maybe_broadcast
from erpstar.operators.keys import surrogate_keys
from erpstar.plans import warehouse as WH
from erpstar.functions.clock import DEFAULT_AS_OF
from erpstar.session import new_work_dir
from erpstar.sources.store import SnapshotStore, TableStore
from erpstar.sources.tables import scan_table


def _wh(spark: SparkSession, root: str) -> WH.Warehouse:
    return WH.Warehouse.from_source(spark, root)


def _written(spark: SparkSession, root: str, names: list[str]) -> WH.Snapshot:
    """A new snapshot of the named objects and what they are built from."""
    store = SnapshotStore(spark, new_work_dir(spark, "warehouse"))
    return WH.write_snapshot(store, WH.read_staging(spark, root), names, count_views=False)


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, root, ["dim_date"]).tables["dim_date"]


def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, root, ["dim_customer"]).tables["dim_customer"]


def dim_article(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, root, ["dim_article"]).tables["dim_article"]


def dim_warehouse(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, root, ["dim_warehouse"]).tables["dim_warehouse"]


def dim_causale_mag(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, root, ["dim_causale_mag"]).tables["dim_causale_mag"]


def dim_lotto(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, root, ["dim_lotto"]).tables["dim_lotto"]


def dim_art_group(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, root, ["dim_art_group"]).tables["dim_art_group"]


def dim_art_class(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, root, ["dim_art_class"]).tables["dim_art_class"]


def dim_tipodoc(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, root, ["dim_tipodoc"]).tables["dim_tipodoc"]


def article_surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """The article master with a surrogate key per row."""
    spec = DIMENSIONS["dim_article"]
    return surrogate_keys(scan_table(spark, root, "magart"), list(spec.natural_key),
                          spec.key)


def fact_docrig(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, root, ["fact_docrig"]).tables["fact_docrig"].drop("year_num")


def fact_magmov(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, root, ["fact_magmov"]).tables["fact_magmov"].drop("year_num")


def sales_by_month_group_class(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, root, ["sales_by_month_group_class"]).tables["sales_by_month_group_class"]


def sales_by_month_customer(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, root, ["sales_by_month_customer"]).tables["sales_by_month_customer"]


def fact_docrig_detail(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, root, ["fact_docrig_detail"]).tables["fact_docrig_detail"]


def sales_by_month_tipodoc(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return R.sales_by_month_tipodoc(w.lines(["tipodoc_key"]), w["dim_tipodoc"], dim_rows=w.rows)


def sales_by_month_warehouse(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return R.sales_by_month_warehouse(w.lines(["warehouse_key"]), w["dim_warehouse"], dim_rows=w.rows)


def top_customers_by_year(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return R.top_customers_by_year(w.lines(["customer_key"]), w["dim_customer"], dim_rows=w.rows)


def delivery_lead_time_by_month(spark: SparkSession, root: str) -> DataFrame:
    return R.delivery_lead_time_by_month(_wh(spark, root).lines([]))


def reconcile_sales_views(spark: SparkSession, root: str) -> DataFrame:
    """The three views compared within one snapshot."""
    views = _written(spark, root, WH.VIEWS).tables
    return R.reconcile_sales_views(*[views[name] for name in WH.VIEWS])


def approx_distinct_customers_by_month(spark: SparkSession, root: str) -> DataFrame:
    return R.approx_distinct_customers_by_month(_wh(spark, root).lines(["customer_key"]))


def approx_amount_quantiles_by_group(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    w.prepare(["dim_article", "dim_art_group"])
    return R.approx_amount_quantiles_by_group(w.lines(["article_key"]), w["dim_article"],
                                              w["dim_art_group"], dim_rows=w.rows)


def monthly_amount_forecast(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    w.prepare(["dim_article", "dim_art_group"])
    return R.monthly_amount_forecast(w.lines(["article_key"]), w["dim_article"],
                                     w["dim_art_group"],
                                     dim_rows=w.rows)


def refresh_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Refresh a warehouse kept below the session's checkpoint folder."""
    counts, _ = WH.refresh_warehouse(spark, root, new_work_dir(spark, "warehouse"))
    return counts


def refresh_warehouse_plan(spark: SparkSession, root: str) -> DataFrame:
    return WH.refresh_plan(spark)


def scan_docrig(spark: SparkSession, root: str) -> DataFrame:
    """The document lines with their declared schema."""
    return scan_table(spark, root, "docrig")


def orphan_lines(spark: SparkSession, root: str) -> DataFrame:
    return DG.orphan_lines(scan_table(spark, root, "docrig"), scan_table(spark, root, "doctes"))


def duplicate_headers(spark: SparkSession, root: str) -> DataFrame:
    return DG.duplicate_headers(scan_table(spark, root, "doctes"),
                                scan_table(spark, root, "docrig"))


def unmatched_codes(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    w.prepare(["dim_customer", "dim_article", "dim_warehouse", "dim_art_group",
               "dim_art_class"])
    articles = R.article_groups(w["dim_article"], w["dim_art_group"], w["dim_art_class"],
                                dim_rows=w.rows, keep=("gruppo", "classe"))
    return DG.unmatched_codes(w.lines(list(DOCRIG_LOOKUPS)), articles)


def code_collisions(spark: SparkSession, root: str) -> DataFrame:
    tables = {spec.source: scan_table(spark, root, spec.source)
              for spec in DIMENSIONS.values()}
    return DG.code_collisions(tables)


def customers_without_documents(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return DG.customers_without_documents(w["dim_customer"], w.lines(["customer_key"]))


def undated_documents(spark: SparkSession, root: str) -> DataFrame:
    return DG.undated_documents(scan_table(spark, root, "doctes"),
                                scan_table(spark, root, "docrig"))


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    from erpstar.operators.constraints import check_constraints as run, CHECKED_TABLES
    return run({t: scan_table(spark, root, t) for t in CHECKED_TABLES})


def monthly_amount_forecast_backtest(spark: SparkSession, root: str, months: int = 6) -> DataFrame:
    w = _wh(spark, root)
    w.prepare(["dim_article", "dim_art_group"])
    return R.monthly_amount_forecast_backtest(w.lines(["article_key"]), w["dim_article"],
                                              w["dim_art_group"], months, dim_rows=w.rows)


def open_order_quantity_by_customer(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return R.open_order_quantity_by_customer(w.lines(["customer_key", "tipodoc_key"]), w["dim_tipodoc"],
                                             w["dim_customer"], dim_rows=w.rows)


def article_abc_by_year(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return R.article_abc_by_year(w.lines(["article_key"]), w["dim_article"], dim_rows=w.rows)


def quarantine_line_totals(spark: SparkSession, root: str) -> DataFrame:
    """Write the lines with a mistyped total to a quarantine table and return
    what they do to each month's amount."""
    detail = fact_docrig_detail(spark, root)
    detail.where(R.is_mistyped_total()).write.parquet(new_work_dir(spark, "quarantine"))
    return R.mistyped_totals_by_month(detail)


def stock_balance_by_warehouse_month(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return ST.stock_balance_by_warehouse_month(w.movements(["warehouse_key", "article_key"]), w["dim_warehouse"],
                                               w["dim_article"], dim_rows=w.rows)


def inventory_valuation_by_month(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return ST.inventory_valuation_by_month(w.movements(["warehouse_key", "article_key"]), w["dim_warehouse"],
                                           dim_rows=w.rows)


def lot_expiry_exposure(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 365) -> DataFrame:
    w = _wh(spark, root)
    w.prepare(["dim_lotto", "dim_warehouse"])
    return ST.lot_expiry_exposure(w.movements(["warehouse_key"]), w["dim_lotto"], w["dim_warehouse"],
                                  as_of, days, dim_rows=w.rows)


def _stock(spark: SparkSession, root: str, more: tuple[str, ...] = ()) -> tuple[WH.Warehouse, DataFrame]:
    w = _wh(spark, root)
    w.prepare(["dim_warehouse", "dim_article", *more])
    return w, w.movements(["warehouse_key", "article_key"])


def stock_age_by_receipt(spark: SparkSession, root: str, as_of="2026-12-31") -> DataFrame:
    w, movements = _stock(spark, root)
    return SF.stock_age_by_receipt(movements, w, as_of, w.rows)


def unload_cost_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Write every unload with its unit cost to a table and sum it up by month."""
    w, movements = _stock(spark, root)
    store = SnapshotStore(spark, new_work_dir(spark, "unload-costs"))
    snapshot = store.begin()
    store.write(snapshot, "unload_costs", SF.unload_costs(movements))
    store.publish(snapshot)
    return SF.unload_cost_by_month(store.read("unload_costs"), w, w.rows)


def slow_moving_stock(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, months: int = 6) -> DataFrame:
    w, movements = _stock(spark, root)
    return SF.slow_moving_stock(movements, w, as_of, months, w.rows)


def open_order_allocation(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    w, movements = _stock(spark, root, ("dim_tipodoc",))
    return SF.open_order_allocation(w.lines(["article_key", "tipodoc_key"]), movements, w, as_of, w.rows)


def customer_reorder_interval(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    w = _wh(spark, root)
    lines = w.lines(["customer_key", "article_key", "tipodoc_key"])
    return CU.customer_reorder_interval(lines, w, as_of, w.rows)


def active_customers_by_period(spark: SparkSession, root: str, months: tuple[int, ...] = (3, 12, 36)) -> DataFrame:
    """Store a summary for each month, then answer all periods from the summaries."""
    w = _wh(spark, root)
    codes = w["dim_customer"].select("customer_key", F.col("codice").alias("customer_code"))
    lines = w.lines(["customer_key"]).join(maybe_broadcast(codes, DEFAULT_BROADCAST_ROWS, w.rows["dim_customer"]), "customer_key")
    store = TableStore(spark, new_work_dir(spark, "monthly-customers"))
    CU.keep_months(store, "monthly_customers", CU.monthly_customers(lines))
    return CU.active_customers_by_period(store.read("monthly_customers"), months)


def articles_bought_together(spark: SparkSession, root: str, one_in: int = 200) -> DataFrame:
    w = _wh(spark, root)
    store = SnapshotStore(spark, new_work_dir(spark, "document-articles"))
    snapshot = store.begin()
    store.write(snapshot, "items", BA.document_articles(w.lines(["article_key"])))
    return BA.articles_bought_together(store.read("items", snapshot), w["dim_article"], one_in)


def likely_duplicate_customers(spark: SparkSession, root: str) -> DataFrame:
    return CU.likely_duplicate_customers(scan_table(spark, root, "anagrafe"))
