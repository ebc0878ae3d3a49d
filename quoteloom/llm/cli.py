"""Run one corpus operator on a Parquet table.

Every command reads the table INPUT. OUTPUT is a directory that must not exist yet; LEDGER is created or updated.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from quoteloom.llm import (
    decontamination,
    neighbours,
    packing,
    quality,
    simhash,
    substrings,
    warc,
)
from quoteloom.llm.arrays import configure_arrow_batch_size
from quoteloom.llm.personal_data import mask_personal_data
from quoteloom.llm.secret_ledger import SecretLedger
from quoteloom.llm.token_ledger import TokenLedger, count_tokens
from quoteloom.llm.tokens import TOKENIZER_DIR_ENV_VAR, Tokenizer
from quoteloom.session import build_session

Arguments = argparse.Namespace
Command = Callable[[DataFrame, Arguments], DataFrame | None]


def _remove_repeats(docs: DataFrame, args: Arguments) -> DataFrame:
    """Remove passages that also occur in a document with a lower id."""
    return substrings.remove_repeated_passages(docs, args.window_words)


def _drop_near_duplicates(docs: DataFrame, args: Arguments) -> DataFrame:
    """Drop near-duplicates, keeping one document per cluster of similar SimHash fingerprints."""
    return simhash.drop_near_duplicates(docs, args.shingle_words, args.max_distance)


def _archive(pages: DataFrame, args: Arguments) -> None:
    """Write pages as seekable WARC files with a record index."""
    warc.write_archive(pages, args.output)


def _fetch_records(wanted: DataFrame, args: Arguments) -> DataFrame:
    """Read the archived records whose `record_id` is in the input."""
    return warc.read_records(wanted.sparkSession, args.archive, wanted)


def _filter_quality(docs: DataFrame, args: Arguments) -> DataFrame:
    """Train a quality classifier on the labelled documents, and drop all low-scoring documents."""
    model = quality.fit_quality_model(
        docs, docs.sparkSession.read.parquet(args.labels), args.max_training_rows
    )
    return quality.drop_low_quality(docs, model, args.threshold)


def _decontaminate(docs: DataFrame, args: Arguments) -> DataFrame:
    """Drop documents that share an n-gram with any benchmark item."""
    benchmark = docs.sparkSession.read.parquet(args.benchmark)
    return decontamination.drop_contaminated(
        docs, benchmark, args.window_words, args.slop
    )


def _mask(docs: DataFrame, _args: Arguments) -> DataFrame:
    """Replace PII, including obfuscated forms, with placeholder tags."""
    return mask_personal_data(docs)


def _scan_secrets(versions: DataFrame, args: Arguments) -> DataFrame:
    """Scan content not yet in the ledger for secrets, and report the findings for every version."""
    ledger = SecretLedger(versions.sparkSession, args.ledger)
    ledger.scan(versions, args.keys)
    return ledger.findings(versions, args.keys)


def _pack(docs: DataFrame, args: Arguments) -> DataFrame:
    """Tokenize the documents and pack them into padded training sequences."""
    tokenizer = Tokenizer(docs.sparkSession, args.tokenizer, args.tokenizer_folder)
    chunks = packing.tokenize_and_split(docs, tokenizer, args.end_id, args.capacity)
    return packing.assemble_sequences(
        packing.pack(chunks, args.capacity), args.pad_id, args.capacity
    )


def _find_neighbours(vectors: DataFrame, args: Arguments) -> DataFrame:
    """Index the vectors and find each query's nearest neighbours."""
    queries = vectors.sparkSession.read.parquet(args.queries)
    return neighbours.nearest_neighbours(
        neighbours.build_index(vectors), queries, args.count
    )


def _count_tokens(docs: DataFrame, args: Arguments) -> DataFrame:
    """Commit new, updated and deleted documents to the ledger as one batch, and report its token totals."""
    spark = docs.sparkSession
    ledger = TokenLedger(spark, args.ledger)
    counts = (
        count_tokens(docs, Tokenizer(spark, name, args.tokenizer_folder))
        for name in set(args.tokenizers)
    )
    ledger.commit(
        args.batch,
        reduce(DataFrame.union, counts),
        args.deleted and spark.read.parquet(args.deleted),
    )
    return ledger.totals()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m quoteloom.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Command, *required: str, **defaults: float
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument("input", metavar="INPUT")
        subparser.add_argument("output", metavar="OUTPUT")
        for option in required:
            subparser.add_argument(f"--{option}", required=True)
        for option, value in defaults.items():
            flag = f"--{option.replace('_', '-')}"
            subparser.add_argument(
                flag, type=type(value), default=value, help=f"default: {value}"
            )
        return subparser

    add_command("remove-repeats", _remove_repeats, window_words=substrings.WINDOW_WORDS)
    add_command(
        "dedup",
        _drop_near_duplicates,
        shingle_words=simhash.SHINGLE_WORDS,
        max_distance=simhash.MAX_DISTANCE,
    )
    add_command("archive", _archive)
    add_command("fetch-records", _fetch_records, "archive")
    add_command(
        "filter",
        _filter_quality,
        "labels",
        max_training_rows=quality.MAX_TRAINING_ROWS,
        threshold=quality.THRESHOLD,
    )
    add_command(
        "decontaminate",
        _decontaminate,
        "benchmark",
        window_words=decontamination.WINDOW_WORDS,
        slop=0,
    )
    add_command("mask", _mask)
    scan_parser = add_command("scan-secrets", _scan_secrets, "ledger")
    scan_parser.add_argument(
        "--keys", nargs="+", default=["doc_id"], help="the columns that name a version"
    )
    add_command("find-neighbours", _find_neighbours, "queries", count=5)
    pack_parser = add_command(
        "pack", _pack, "tokenizer", capacity=packing.SEQUENCE_TOKENS, pad_id=0
    )
    pack_parser.add_argument(
        "--end-id", type=int, required=True, help="the token that ends a document"
    )
    count_parser = add_command("count-tokens", _count_tokens, "ledger", "batch")
    count_parser.add_argument("--tokenizers", nargs="+", required=True)
    count_parser.add_argument("--deleted", help="Parquet table with a column `doc_id`")
    for subparser in (pack_parser, count_parser):
        subparser.add_argument(
            "--tokenizer-folder", help=f"default: ${TOKENIZER_DIR_ENV_VAR}"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    configure_arrow_batch_size(spark)
    result = args.run(spark.read.parquet(args.input), args)
    if result is not None:
        result.write.parquet(args.output)
