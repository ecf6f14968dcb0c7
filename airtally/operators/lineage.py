"""Reliable checkpointing: materialise a DataFrame once so that it survives executor loss."""

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from airtally.functions.sql import quoted
from airtally.session import broadcast_limit, get_shared_dir


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to the shared checkpoint directory, truncating its lineage."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, /, **metric_exprs: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint the DataFrame and compute the named aggregate metrics in the same pass."""
    observed_df, observation = observe_metrics(df, **metric_exprs)
    return checkpoint(observed_df), observation.get


def checkpoint_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint the DataFrame and count its rows in the same pass."""
    checkpointed_df, metrics = checkpoint_with_metrics(df, n_rows="count(*)")
    return checkpointed_df, metrics["n_rows"]


def observe_metrics(
    df: DataFrame, /, **metric_exprs: str
) -> tuple[DataFrame, Observation]:
    """Attach an ``Observation`` whose named aggregate metrics are populated by the next action."""
    observation = Observation()
    columns = [F.expr(f"{sql} AS {quoted(name)}") for name, sql in metric_exprs.items()]
    return df.observe(observation, *columns), observation


@dataclass(frozen=True)
class Measured:
    """A checkpointed DataFrame with measured size statistics rather than optimizer estimates."""

    rows: DataFrame
    n_rows: int
    n_bytes: int

    @classmethod
    def of(cls, df: DataFrame, row_bytes: str = "16") -> "Measured":
        """Checkpoint and measure a DataFrame. ``row_bytes`` is a SQL expression for a row's size in bytes."""
        checkpointed_df, metrics = checkpoint_with_metrics(
            df, n_rows="count(*)", n_bytes=f"coalesce(sum({row_bytes}), 0)"
        )
        return cls(checkpointed_df, **metrics)

    @property
    def is_small(self) -> bool:
        """Whether the DataFrame fits within the session's broadcast threshold."""
        return self.n_bytes <= broadcast_limit(self.rows.sparkSession)

    @property
    def join_side(self) -> DataFrame:
        """The DataFrame hinted as the build side of a hash join, to avoid sorting the wide probe side."""
        return self.rows.hint("broadcast" if self.is_small else "shuffle_hash")
