"""Linear interpolation error, measured by simulating gaps where the actual values are known."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from airtally.functions.sql import aggregate, derive
from airtally.operators.periods import hourly_means
from airtally.operators.ranges import nullify_out_of_range
from airtally.schema import MEASURES

GAP_HOURS = (1, 3, 6, 12, 24)
BLOCK_HOURS = 512

_MAX_SPAN_HOURS = max(GAP_HOURS) + 1
_ERROR_TOTALS_SCHEMA = "measure_name STRING, gap_hours BIGINT, n BIGINT, total DOUBLE, squares DOUBLE, largest DOUBLE"


def compute_interpolation_error_by_gap(deduped_df: DataFrame) -> DataFrame:
    """Compute interpolation error per measure and gap length by simulating a gap in every complete span.

    Hourly means are partitioned by city and time block, with enough overlap to cover gaps that extend
    into the next block. Errors are aggregated per Arrow batch, so individual trials are never
    materialised as rows.
    """
    first_block, own_block = (
        f"floor((hour - {lookback}) / {BLOCK_HOURS})"
        for lookback in (_MAX_SPAN_HOURS, 0)
    )
    hourly_df = hourly_means(nullify_out_of_range(deduped_df), *MEASURES)
    blocks_df = derive(
        hourly_df, block=f"explode(sequence({first_block}, {own_block}))"
    )
    sorted_df = blocks_df.repartition("city", "block").sortWithinPartitions(
        "city", "block", "hour"
    )
    return aggregate(
        sorted_df.mapInArrow(_aggregate_batch_errors, _ERROR_TOTALS_SCHEMA),
        "measure_name",
        "int(gap_hours) AS gap_hours",
        n_trials="sum(n)",
        mean_abs_error="sum(total) / sum(n * gap_hours)",
        rmse="sqrt(sum(squares) / sum(n * gap_hours))",
        max_abs_error="max(largest)",
    )


def _aggregate_batch_errors(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield error totals for the trials that end in each batch of sorted hourly rows.

    Trailing rows are carried over because a trial may start in an earlier batch.
    """
    carryover = []
    for batch in batches:
        combined_batch = pa.concat_batches([*carryover, batch])
        if totals := list(
            _evaluate_simulated_gaps(
                combined_batch, first_end=len(combined_batch) - len(batch)
            )
        ):
            yield pa.RecordBatch.from_pylist(totals)
        carryover = [
            combined_batch.slice(max(len(combined_batch) - _MAX_SPAN_HOURS, 0))
        ]


def _evaluate_simulated_gaps(batch: pa.RecordBatch, first_end: int) -> Iterator[dict]:
    """Yield error totals for trials starting outside the block overlap and ending at or after row ``first_end``."""
    city_codes = (
        batch["city"].dictionary_encode(null_encoding="encode").indices.to_numpy()
    )
    hours = batch["hour"].to_numpy()
    blocks = batch["block"].to_numpy()
    is_consecutive = (
        (np.diff(city_codes) == 0) & (np.diff(blocks) == 0) & (np.diff(hours) == 1)
    )
    in_own_block = hours // BLOCK_HOURS == blocks
    for name in MEASURES:
        means = batch[name].to_numpy(zero_copy_only=False)
        is_valid = batch[name].is_valid().to_numpy(zero_copy_only=False)
        run_ids = np.append(
            0, np.cumsum(~(is_consecutive & is_valid[:-1] & is_valid[1:]))
        )
        for gap_hours in GAP_HOURS:
            span = gap_hours + 1
            starts = np.flatnonzero(
                (run_ids[span:] == run_ids[:-span]) & in_own_block[:-span]
            )
            starts = starts[starts + span >= first_end]
            if not len(starts):
                continue
            offsets = np.arange(1, span)[:, None]
            start_values = means[starts]
            end_values = means[starts + span]
            errors = np.abs(
                start_values
                + (end_values - start_values) * offsets / span
                - means[starts + offsets]
            )
            yield {
                "measure_name": name,
                "gap_hours": gap_hours,
                "n": len(starts),
                "total": errors.sum(),
                "squares": np.square(errors).sum(),
                "largest": errors.max(),
            }
