"""Run metrics gathered while a job runs, in place of counters and accumulators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation


def with_metrics(df: DataFrame, name: str = "metrics", **aggregates: Column) -> tuple[DataFrame, Observation]:
    """Attach named aggregate metrics to ``df``; they are filled by the first action on the result.

    ``aggregates`` maps metric names to aggregate expressions, for example
    ``rows=F.count(F.lit(1))``. Read them with ``observation.get`` after the action.
    """
    obs = Observation(name)
    return df.observe(obs, *[agg.alias(k) for k, agg in aggregates.items()]), obs
