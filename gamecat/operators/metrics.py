"""Side metrics computed in the same pass as a job's output rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation


def observed(df: DataFrame, name: str, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach named aggregate metrics that Spark fills in while the rows are written.

    Attach this as the last step before the action: a later sort or limit
    can make Spark evaluate the observed plan more or less than once (a
    range sort samples its input first), which would skew the metrics.
    Read ``observation.get`` after the action has run.
    """
    observation = Observation(name)
    return df.observe(observation, *[c.alias(k) for k, c in metrics.items()]), observation
