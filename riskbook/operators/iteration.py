"""Support for iterative jobs: cut the lineage of each round's result.

Graph walks run one join per level. Each round's frontier is checkpointed
to the session's shared checkpoint folder, so the plan stays one level deep
and a lost executor recomputes one round, not the whole walk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskbook.session import ensure_checkpoint_dir


def materialize(df: DataFrame) -> DataFrame:
    """Reliable, eager checkpoint of ``df``."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


class GraphCycleError(ValueError):
    """The graph holds a directed cycle, so weights along paths are unbounded."""
