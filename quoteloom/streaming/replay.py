"""Replay an archived log through a streaming job in chunks, as in a backfill.

Each chunk is copied unchanged into an input directory, then the job starts, processes it and stops. Every chunk
after the first therefore restarts the job from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from quoteloom.folders import new_temp_path
from quoteloom.sources.parquet import append_text_rows

StartJob = Callable[[str, str], StreamingQuery]


class Replay:
    """Replays a log through `start_job(input_dir, checkpoint)`, using a fresh input directory and checkpoint."""

    def __init__(self, log_df: DataFrame, start_job: StartJob):
        self._log = log_df
        self._start_job = start_job
        self._inbox = new_temp_path(log_df.sparkSession, "inbox")
        self._checkpoint = new_temp_path(log_df.sparkSession, "checkpoint")

    def run(self, condition: Column) -> None:
        """Append the rows matching `condition` to the input directory and run the job until it terminates."""
        append_text_rows(self._log.filter(condition), self._inbox)
        self._start_job(self._inbox, self._checkpoint).awaitTermination()
