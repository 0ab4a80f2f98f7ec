"""Rebuild a streaming job's tables by replaying archived logs."""

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.scratch import create_scratch_dir
from hirelens.sources.inputs import Inputs
from hirelens.streaming.micro_batches import read_landing_stream

# The column that defines arrival order for each log.
_ARRIVAL_ORDER_COLUMNS = {
    "raw_postings": "arrival_id",
    "search_pages": "fetch_id",
    "detail_pages": "fetch_id",
}


def replay(
    inputs: Inputs, logs: Sequence[str], job: Callable[..., None], num_batches: int = 2
) -> None:
    """Replay complete logs through a job in arrival order, simulating scheduled runs.

    The job is called with one stream per log. It is restarted after each batch lands and resumes
    from its checkpoint.
    """
    batches = {
        log: _split_into_ranges(
            inputs.read(log), _ARRIVAL_ORDER_COLUMNS[log], num_batches
        )
        for log in logs
    }
    with create_scratch_dir(inputs.spark, "landing") as landing:
        for batch_index in range(num_batches):
            for log in logs:
                batches[log][batch_index].write.mode("append").parquet(
                    f"{landing.path}/{log}"
                )
            job(
                *(
                    read_landing_stream(inputs.spark, log, f"{landing.path}/{log}")
                    for log in logs
                )
            )


def _split_into_ranges(
    df: DataFrame, order_column: str, num_ranges: int
) -> list[DataFrame]:
    """Split a log into contiguous ranges of ``order_column`` that together cover every row."""
    min_id, max_id = (
        bound or 0 for bound in df.agg(F.min(order_column), F.max(order_column)).first()
    )
    boundaries = [
        min_id + (max_id + 1 - min_id) * i // num_ranges for i in range(num_ranges + 1)
    ]
    return [
        df.filter(F.col(order_column).between(start, end - 1))
        for start, end in pairwise(boundaries)
    ]
