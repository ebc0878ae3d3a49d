"""From raw documents to packed training sequences: filter, deduplicate, decontaminate, mask and pack.

Run with `spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER`. Each stage is checkpointed as Parquet on the
cluster's shared storage and read back by the next stage, so losing an executor only requires rerunning its own tasks.
With `--work FOLDER`, checkpoints are kept there and rerunning the command resumes after the last completed stage.

Every stage except the last preserves its input columns, including any extra ones. Empty input produces empty output,
long texts are not truncated, and rows with null or duplicate ids are each evaluated on their own text.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from quoteloom.folders import new_temp_path
from quoteloom.llm.decontamination import drop_contaminated
from quoteloom.llm.packing import pack
from quoteloom.llm.personal_data import mask_personal_data
from quoteloom.llm.quality import drop_low_quality
from quoteloom.llm.simhash import drop_near_duplicates
from quoteloom.llm.stages import run_stages
from quoteloom.llm.tables import train_quality_model, read_table, build_training_chunks
from quoteloom.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on the labels in `sf_dir`. Null text is scored as empty."""
    return drop_low_quality(docs, train_quality_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute `n_chars`. Null text stays null and has a null length."""
    return mask_personal_data(docs).withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids and sequence position. Null text yields only the EOS token."""
    return pack(build_training_chunks(docs)).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii_masking", mask),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the result."""
    return run_stages(spark, STAGES, sf_dir, new_temp_path(spark, "stages"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    parser.add_argument(
        "--work",
        help="a shared folder that keeps the stages' results, so that a run can be resumed",
    )
    arguments = parser.parse_args()
    session = build_session()
    work_dir = arguments.work or new_temp_path(session, "stages")
    run_stages(session, STAGES, arguments.data, work_dir).write.parquet(
        arguments.output
    )
