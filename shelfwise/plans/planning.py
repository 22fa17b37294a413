"""The planning job: risk-segment stock, build the reorder policy, project its impact.

Steps: build the risk-segmented inventory positions and the reorder policy
table, write both to the shared folder (they are the planners' working
tables), and report the eight-line impact summary computed from the policy
as written, so the policy is computed once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import policy
from shelfwise.plans.model import CuratedData
from shelfwise.sources.sinks import read_table, tables_folder, write_table


def plan_replenishment(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write segmented positions and the reorder policy; return the impact summary (metric, value)."""
    r = CuratedData(spark, data_dir)
    base = out_dir if out_dir is not None else tables_folder(spark, data_dir)
    seg_path = os.path.join(base, "risk_segment")
    policy_path = os.path.join(base, "reorder_policy")
    write_table(r.segments, seg_path)
    write_table(r.policy, policy_path)
    written = read_table(spark, policy_path)
    return policy.impact_summary(policy.policy_impact(written))
