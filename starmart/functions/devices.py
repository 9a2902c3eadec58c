"""Rule-based device classes from a user-agent string."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Device classes, tested in this order with case-sensitive substrings: an iPad's
# agent also says "Mobile", so the tablet rule must win over the mobile rule.
TABLET, MOBILE, DESKTOP = "Tablet", "Mobile", "Desktop"
TABLET_MARKERS = ("iPad",)
MOBILE_MARKERS = ("iPhone", "iPod", "Mobile")


def _contains_any(agent: Column, markers) -> Column:
    cond = F.lit(False)
    for marker in markers:
        cond = cond | agent.contains(marker)
    return cond


def device_class(agent) -> Column:
    """Tablet, Mobile or Desktop for a user agent; empty and null agents are Desktop.

    A plain ``CASE WHEN`` keeps the test inside whole-stage code generation
    instead of calling a per-row user-agent parser.
    """
    agent = F.col(agent) if isinstance(agent, str) else agent
    android_tablet = agent.contains("Android") & ~agent.contains("Mobile")
    return (F.when(_contains_any(agent, TABLET_MARKERS) | android_tablet, F.lit(TABLET))
             .when(_contains_any(agent, MOBILE_MARKERS), F.lit(MOBILE))
             .otherwise(F.lit(DESKTOP)))
