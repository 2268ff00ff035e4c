"""Jobs that check the system's own output against what happened later."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumbre.operators import audit
from cumbre.plans import base
from cumbre.plans.dispatch import rule_alerts
from cumbre.plans.labels import ramp_labels
from cumbre.sources.tables import read_table


@base.fills_gaps_once
def alert_hit_rate(spark: SparkSession, root: str) -> DataFrame:
    """How often a sharp solar drop followed at the summit, per alert rule, beside the rule's stated confidence."""
    labels = base.stored(ramp_labels(spark, root).where(F.col("is_target")), "summit-labels")
    return audit.alert_outcomes(rule_alerts(spark, root), labels)


def late_line_impact(spark: SparkSession, root: str, run_hour: int = 6) -> DataFrame:
    """How far each station's daily figures of the nightly run were off once late and corrected lines had arrived."""
    return audit.late_line_impact(read_table(spark, root, "logger_rows"), base.stations(spark, root), run_hour)
