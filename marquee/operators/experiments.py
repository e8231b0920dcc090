"""A/B tests: deterministic assignment of users to variants and comparison of their outcomes."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    conv,
    count,
    lit,
    md5,
    sqrt,
    struct,
    substring,
    try_divide,
    var_samp,
    when,
)

from marquee.functions.scores import lift_percent
from marquee.runtime import checkpoint

BUCKETS = 10_000


@dataclass(frozen=True)
class Experiment:
    """An A/B test definition. Users are split across variants in proportion to ``weights``, in the order given."""

    name: str
    weights: Mapping[str, float]
    control: str

    def __post_init__(self) -> None:
        if self.control not in self.weights:
            raise ValueError(f"the control {self.control!r} is not among the variants")
        if min(self.weights.values()) <= 0:
            raise ValueError("every variant needs a positive weight")


def ab_assign(users: DataFrame, experiment: Experiment) -> DataFrame:
    """Assign a ``bucket`` and ``variant`` to each distinct user.

    The bucket is the first 32 bits of ``md5("NAME:USER_ID")`` modulo 10000, so other systems can reproduce it.
    """
    digest = md5(concat(lit(f"{experiment.name}:"), col("user_id").cast("string")))
    bucket = (conv(substring(digest, 1, 8), 16, 10).cast("bigint") % BUCKETS).cast(
        "int"
    )
    total_weight = sum(experiment.weights.values())
    bounds = [
        round(BUCKETS * cum_weight / total_weight)
        for cum_weight in accumulate(experiment.weights.values())
    ]
    variant = coalesce(
        *[
            when(col("bucket") < bound, name)
            for name, bound in zip(experiment.weights, bounds)
        ]
    )
    return (
        users.select("user_id")
        .distinct()
        .withColumn("bucket", bucket)
        .withColumn("variant", variant)
    )


def ab_report(
    assignments: DataFrame, outcomes: DataFrame, metric: str, control: str
) -> DataFrame:
    """Report each variant's user count, ``metric`` mean and variance, and lift and Welch's t against the control."""
    mean_col = f"mean_{metric}"
    variant_stats = checkpoint(
        assignments.join(outcomes, "user_id")
        .groupBy("variant")
        .agg(
            count("*").alias("users"),
            avg(metric).alias(mean_col),
            var_samp(metric).alias("variance"),
        )
    )
    is_control = col("variant") == control
    se_sq = col("variance") / col("users")
    control_stats = (
        variant_stats.where(is_control)
        .select(struct(mean_col, se_sq.alias("squared_error")))
        .scalar()
    )
    base = col("base")
    return variant_stats.withColumn("base", when(~is_control, control_stats)).select(
        *variant_stats.columns,
        lift_percent(col(mean_col), base[mean_col]).alias("lift_pct"),
        try_divide(
            col(mean_col) - base[mean_col], sqrt(se_sq + base["squared_error"])
        ).alias("t_statistic"),
    )
