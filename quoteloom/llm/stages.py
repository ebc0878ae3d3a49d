"""Run pipeline stages with checkpointing, so a failed job can resume after its last completed stage."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from quoteloom.folders import create_marker, glob_names
from quoteloom.llm.tables import read_table

log = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    work_dir: str,
) -> DataFrame:
    """Run the named stages on the documents in `data_dir`, checkpointing each output as Parquet under `work_dir`.

    Each stage attempt writes to its own directory and is committed by an empty marker file keyed by the stage's input.
    Later runs reuse committed outputs, so use a new `work_dir` if the tables or stage settings have changed.
    Output from failed attempts is neither read nor cleaned up.
    """
    docs = read_table(spark, data_dir, "documents")
    input_id = hashlib.sha256(str(data_dir).encode()).hexdigest()[:32]
    for name, stage in stages:
        stage_dir = f"{work_dir}/{name}"
        if committed_attempts := glob_names(
            spark, f"{stage_dir}/finished/{input_id}/*"
        ):
            attempt_id = committed_attempts[0]
            log.info("Reusing the result of %s", name)
        else:
            attempt_id = uuid4().hex
            stage(spark, docs, data_dir).write.parquet(f"{stage_dir}/{attempt_id}")
            create_marker(spark, f"{stage_dir}/finished/{input_id}/{attempt_id}")
        docs = spark.read.parquet(f"{stage_dir}/{attempt_id}")
        input_id = attempt_id
    return docs
