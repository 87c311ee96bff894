"""Multiple testing corrections across experiments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftframe.design import DEFAULT_DESIGN


def adjust_p_values(tests: DataFrame, alpha: float = DEFAULT_DESIGN.alpha) -> DataFrame:
    """Add the Benjamini-Hochberg ``q_value`` and the ``holm_p_value`` to a family of p-values.

    The windows are unpartitioned, which is safe because the input has one row per experiment
    regardless of the number of users.
    """
    asc_window = Window.orderBy("p_value")
    desc_window = Window.orderBy(F.desc("p_value"))
    p_value = F.col("p_value")
    max_p_value = F.lit(1.0)
    scaled = tests.withColumns(
        {
            "q_value": p_value / F.cume_dist().over(asc_window),
            "holm_p_value": p_value * F.count("*").over(desc_window),
        }
    )
    adjusted = scaled.withColumns(
        {
            "q_value": F.least(F.min("q_value").over(desc_window), max_p_value),
            "holm_p_value": F.least(
                F.max("holm_p_value").over(asc_window), max_p_value
            ),
        }
    )
    return adjusted.withColumn("discovery", F.col("q_value") < alpha)
