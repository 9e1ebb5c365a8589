"""erpstar: a Spark-native ERP warehouse and maintenance-reminder engine.

Two daily batch jobs, written as DataFrame functions:

* the warehouse refresh turns ERP staging tables (customers, articles,
  warehouses, document headers and lines, stock movements, ...) into a
  star schema: a calendar, nine dimensions, two facts and monthly reports
  in euros (:mod:`erpstar.plans.warehouse`);
* the reminder run turns recurring maintenance rules and completion
  history into next-due dates, throttled per-recipient digests and a
  notification log (:mod:`erpstar.plans.reminders`).

Operators live in :mod:`erpstar.operators`, column expressions in
:mod:`erpstar.functions`, reading and writing in :mod:`erpstar.sources`,
incremental variants in :mod:`erpstar.streaming`.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
