"""Lines and headers that arrive in any order give the batch fact."""

import os
import shutil

from compare import spark_rows
from erpstar.operators.facts import FACT_DOCRIG_COLUMNS
from erpstar.plans import warehouse_jobs as W
from erpstar.sources.tables import scan_table
from erpstar.streaming.fact_lines import fact_docrig_stream


def test_any_order_of_arrival_gives_the_batch_fact(spark, data_root, tmp_path):
    source, live, work = os.path.join(data_root, "sf0.001"), str(tmp_path / "live"), str(tmp_path / "work")
    os.makedirs(live)
    for name in ("anagrafe", "magart", "magana"):
        shutil.copy(f"{source}/{name}.parquet", live)
    lines, headers = (scan_table(spark, source, t) for t in ("docrig", "doctes"))
    later = "crc32(numerodoc) % 2 = 1"

    def arrive(table, rows):
        rows.coalesce(1).write.mode("append").parquet(f"{live}/{table}.parquet")

    def follow():
        return fact_docrig_stream(spark, live, work, max_files_per_trigger=1)

    arrive("docrig", lines.where(later))
    arrive("doctes", headers.limit(0))
    assert follow().count() == 0
    # These headers meet waiting lines; the next lines meet waiting headers.
    arrive("doctes", headers)
    first = follow()
    assert 0 < first.count() < W.fact_docrig(spark, source).count()
    arrive("docrig", lines.where(f"not ({later})"))
    follow()
    fact = follow()  # with nothing new
    columns = [c for c in FACT_DOCRIG_COLUMNS if not c.endswith("_key") or c.endswith("date_key")]
    expected = W.fact_docrig(spark, source)
    assert spark_rows(fact, columns[1:]) == spark_rows(expected, columns[1:])
    # The dimensions, document types among them, are those of the first call.
    known = ["customer_key is null", "article_key is null", "warehouse_key is null"]
    assert spark_rows(fact.selectExpr("numerodoc", *known)) == spark_rows(expected.selectExpr("numerodoc", *known))
    assert fact.select("fact_id").distinct().count() == fact.count()
