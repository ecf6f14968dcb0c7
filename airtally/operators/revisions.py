"""Version history (SCD Type 2) of each reading, including the versions that deduplication drops."""

from pyspark.sql import DataFrame

from airtally.functions.clock import epoch_micros
from airtally.functions.sql import derive, project
from airtally.operators.dedup import dedup_readings
from airtally.operators.series import (
    POSITION,
    Series,
    first_after,
    last_before,
    total_overall,
)
from airtally.schema import KEY, MEASURES, READING_COLUMNS

REVISIONS_TABLE = "reading_revisions"


def revision_history(valid_readings: DataFrame) -> DataFrame:
    """Collapse consecutive duplicates per city and timestamp into versions, so A, A, B, A yields three.

    A version is valid from ``from_seq`` until ``to_seq``, which is null for the latest. ``is_kept`` flags
    the version that deduplication keeps. Even a single reading's deliveries are sliced if skewed.
    """
    keyed = derive(
        valid_readings, reading=f"concat({epoch_micros('timestamp')}, ' ', city)"
    )
    deliveries = Series.of(keyed, key="reading", order="ingest_seq")
    with_previous = deliveries.scan(
        previous=last_before(f"struct({', '.join(MEASURES)})"),
        position=POSITION,
        n_all=total_overall("1"),
    )
    change_exprs = ", ".join(
        f"IF(position > 0 AND NOT {m} <=> previous.{m}, '{m}', NULL)" for m in MEASURES
    )
    versions = (
        with_previous.derive(changed_measures=f"concat_ws(',', {change_exprs})")
        .transform(lambda df: df.filter("position = 0 OR changed_measures <> ''"))
        .scan(
            n_earlier=POSITION,
            to_seq=first_after("ingest_seq"),
            next_position=first_after("position"),
        )
    )
    deduplicated = project(
        dedup_readings(deliveries.rows), "ingest_seq", survives="true"
    )
    return project(
        versions.rows.join(deduplicated, "ingest_seq", "left"),
        *KEY,
        version_no="n_earlier + 1",
        from_seq="ingest_seq",
        to_seq="to_seq",
        n_deliveries="coalesce(next_position, n_all) - position",
        **{name: name for name in (*MEASURES, "changed_measures")},
        is_kept="survives IS NOT NULL",
    )


def readings_as_of(history: DataFrame, ingest_seq: int) -> DataFrame:
    """Return the latest version of each reading as of ``ingest_seq``, inclusive."""
    is_effective = (
        f"from_seq <= {ingest_seq:d} AND (to_seq IS NULL OR to_seq > {ingest_seq:d})"
    )
    return history.filter(is_effective).select(*READING_COLUMNS)
