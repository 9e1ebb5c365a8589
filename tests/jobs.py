"""Name -> library job taking (spark, folder), for the tests."""

from erpstar.plans import maintenance_jobs as M
from erpstar.plans import warehouse_jobs as W
from erpstar.streaming import jobs as SJ

ALIASES = {"scan_table": W.scan_docrig, "surrogate_keys": W.article_surrogate_keys}


def job(name):
    if name in ALIASES:
        return ALIASES[name]
    for module in (W, M, SJ):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)
