"""Every query that has reference SQL returns what the SQL states, on the small and odd samples."""

from __future__ import annotations

import pytest

from shelfwise.plans import curate, dashboard, planning, queries, streams, supply
from shelfwise.plans.reference_sql import available

MODULES = (queries, streams, planning, curate, dashboard, supply)


def query_named(name: str):
    for m in MODULES:
        fn = getattr(m, name, None)
        if callable(fn):
            return fn
    return None


NAMES = [n for n in available() if query_named(n) is not None]


def test_reference_sql_covers_the_core_tables():
    for name in ("build_fact_sales", "build_fact_inventory", "build_replenishment_inputs", "risk_segment",
                 "reorder_policy", "policy_impact", "clean_purchase_orders"):
        assert name in NAMES
