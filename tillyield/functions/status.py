"""Threshold status for KPI alerts: the data behind conditional colours."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class AlertRule:
    """A KPI threshold pair; bounds are inclusive.

    ``higher_is_worse`` True means a value at or above ``critical`` is
    critical (discount rate); False means at or below (price realization).
    """

    kpi: str
    warning: float
    critical: float
    higher_is_worse: bool = True


# Discount rate: warning from 7.5%, critical from 8%.
DISCOUNT_RATE_RULE = AlertRule("discount_rate", 0.075, 0.08, True)
# Price realization: warning at or below 92.5%, critical at or below 92%.
REALIZATION_RATE_RULE = AlertRule("realization_rate", 0.925, 0.92, False)
DEFAULT_RULES = (DISCOUNT_RATE_RULE, REALIZATION_RATE_RULE)


def alert_status(value, rule: AlertRule) -> Column:
    """'critical', 'warning' or 'ok'; NULL for a NULL value."""
    value = F.col(value) if isinstance(value, str) else value
    if rule.higher_is_worse:
        crit, warn = value >= F.lit(rule.critical), value >= F.lit(rule.warning)
    else:
        crit, warn = value <= F.lit(rule.critical), value <= F.lit(rule.warning)
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(crit, F.lit("critical"))
        .when(warn, F.lit("warning"))
        .otherwise(F.lit("ok"))
    )


def classify(value, bounds, labels, null_label=None) -> Column:
    """Label a value by ascending upper bounds, as a CASE WHEN chain.

    ``labels[i]`` applies when ``value < bounds[i]`` and no earlier bound
    matched; the last label (one more than bounds) takes the rest.  A NULL
    value gets ``null_label``.
    """
    value = F.col(value) if isinstance(value, str) else value
    if len(labels) != len(bounds) + 1:
        raise ValueError("need one label more than bounds")
    expr = F.when(value.isNull(), F.lit(null_label).cast("string"))
    for bound, label in zip(bounds, labels):
        expr = expr.when(value < F.lit(bound), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))
