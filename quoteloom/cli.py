"""Run the quote jobs and the predefined queries.

A TOPIC is kafka://SERVERS/NAME or a folder. A TABLE is cassandra://KEYSPACE/NAME, a JDBC URL followed by #NAME, or
a folder. JDBC credentials are read from QUOTELOOM_JDBC_USER and QUOTELOOM_JDBC_PASSWORD.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from quoteloom.jobs import publish, refresh, warehouse
from quoteloom.operators.pages import PAGE_LIMIT
from quoteloom.operators.strict import VALID_ROW_SCHEMA
from quoteloom.plans.catalog import all_queries
from quoteloom.schema import CLEAN_SCHEMA, WAREHOUSE_SCHEMA
from quoteloom.session import build_session
from quoteloom.sources.databases import CassandraTable, JdbcTable
from quoteloom.sources.endpoint import HttpEndpoint
from quoteloom.sources.history import CsvHistory, open_history, read_whole_files
from quoteloom.sources.parquet import append_text_rows
from quoteloom.sources.quarantine import Quarantine
from quoteloom.sources.stores import (
    AppendTable,
    KeyedTable,
    ParquetAppendTable,
    ParquetKeyedTable,
)
from quoteloom.sources.topics import KafkaTopic, ParquetTopic, Topic
from quoteloom.streaming import loaders

Arguments = argparse.Namespace


def topic_at(address: str) -> Topic:
    if address.startswith("kafka://"):
        return KafkaTopic(*address.removeprefix("kafka://").split("/"))
    return ParquetTopic(address)


def keyed_table_at(address: str, schema: str = CLEAN_SCHEMA) -> KeyedTable:
    if address.startswith("cassandra://"):
        return CassandraTable(*address.removeprefix("cassandra://").split("/"), schema)
    return (
        _jdbc_table(address, schema)
        if address.startswith("jdbc:")
        else ParquetKeyedTable(address, schema)
    )


def warehouse_at(address: str) -> AppendTable:
    if address.startswith("jdbc:"):
        return _jdbc_table(address, WAREHOUSE_SCHEMA)
    return ParquetAppendTable(address, VALID_ROW_SCHEMA)


def _jdbc_table(address: str, schema: str) -> JdbcTable:
    url, table = address.rsplit("#", 1)
    env_vars = {"user": "QUOTELOOM_JDBC_USER", "password": "QUOTELOOM_JDBC_PASSWORD"}
    credentials = {
        option: os.environ[name]
        for option, name in env_vars.items()
        if name in os.environ
    }
    return JdbcTable(url, table, schema, options=credentials)


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Fetch each symbol's pages and add new dates to its history, then publish the histories if a topic is given.

    Prints the folders of superseded files, which can be deleted.
    """
    if args.listings:
        symbols = spark.read.parquet(args.listings)
    else:
        symbols = spark.createDataFrame(
            [(code,) for code in args.symbols], "code string"
        )
    options = {"page_limit": args.page_limit, "keep_extras": args.keep_extras}
    if args.from_log:
        attempts = spark.read.parquet(args.from_log).join(symbols, "code", "left_semi")
        refresh.report_scans(attempts, args.page_limit)
        refresh.refresh_history(attempts, args.history, **options)
    else:
        endpoint = HttpEndpoint(args.endpoint, connections=args.connections)
        attempts = refresh.fetch_and_refresh(symbols, endpoint, args.history, **options)
    if args.request_log:
        append_text_rows(attempts, args.request_log)
    if args.topic:
        publish.publish_history(
            spark, args.history, args.topic, keep_extras=args.keep_extras
        )
    print(*CsvHistory(args.history).superseded_folders(spark), sep="\n")


def _import_files(spark: SparkSession, args: Arguments) -> None:
    """Merge standalone SYMBOL.csv files into the histories by column name."""
    existing_history = CsvHistory(args.history).read(spark)
    refresh.import_files(
        read_whole_files(spark, args.files), existing_history, args.history, args.report
    )


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Publish the stored histories to a topic."""
    if args.unsent_only:
        history = open_history(args.history, args.keep_extras).read(spark)
        publish.publish_unsent(history, args.topic, args.topic, args.key)
    else:
        publish.publish_history(
            spark, args.history, args.topic, args.key, args.keep_extras
        )


def _publish_files(spark: SparkSession, args: Arguments) -> None:
    """Publish records from standalone CSV files to a topic, parsing each file with its own header."""
    publish.publish_files(read_whole_files(spark, args.files), args.topic, args.report)


def _load_store(spark: SparkSession, args: Arguments) -> None:
    """Stream a topic into the keyed store with lenient validation."""
    loaders.load_store(
        spark, args.topic, args.store, args.checkpoint, args.every
    ).awaitTermination()


def _compact_store(spark: SparkSession, args: Arguments) -> None:
    """Compact a Parquet keyed store's upserts into a single write and print the superseded folders."""
    store = ParquetKeyedTable(args.folder, CLEAN_SCHEMA)
    store.compact(spark)
    print(*store.superseded_folders(spark), sep="\n")


def _load_warehouse(spark: SparkSession, args: Arguments) -> None:
    """Replay a topic into the warehouse with strict validation."""
    if args.on_error == "quarantine":
        warehouse.replay(spark, args.topic, args.warehouse, args.quarantine)
    elif args.on_error == "refuse":
        warehouse.replay_all_or_nothing(
            spark, args.topic, args.warehouse, args.quarantine
        )
    elif first_error := warehouse.replay_until_error(spark, args.topic, args.warehouse):
        raise warehouse.BadMessageError(str(first_error))


def _stream_warehouse(spark: SparkSession, args: Arguments) -> None:
    """Stream a topic into the warehouse with strict validation, resuming from a checkpoint.

    Without a quarantine, the stream fails on the first invalid message.
    """
    if args.quarantine:
        query = loaders.load_warehouse(
            spark,
            args.topic,
            args.warehouse,
            args.quarantine,
            args.checkpoint,
            args.every,
        )
        query.awaitTermination()
    else:
        loaders.consume_until_error(
            spark, args.topic, args.warehouse, args.checkpoint, args.every
        )


def _redrive(spark: SparkSession, args: Arguments) -> None:
    """Reprocess quarantined messages that were rejected only for their date or number formats."""
    warehouse.redrive(spark, args.quarantine, args.warehouse)


def _merge_warehouse(spark: SparkSession, args: Arguments) -> None:
    """Upsert the latest valid messages into a warehouse table keyed by symbol and date."""
    table = keyed_table_at(args.table, WAREHOUSE_SCHEMA)
    warehouse.merge(spark, args.topic, table, args.quarantine)


def _tap(spark: SparkSession, args: Arguments) -> None:
    """Write every message of a topic as a line of readable JSON."""
    loaders.tap(spark, args.topic, args.output, args.every).awaitTermination()


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query on a data folder, and write its result or show the first rows."""
    result = all_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


_OPTIONS = {
    "checkpoint": {"help": "folder that keeps the stream's progress and state"},
    "connections": {"type": int, "default": 8, "help": "symbols fetched at a time"},
    "data": {"help": "folder of Parquet tables"},
    "every": {
        "help": "keep running, with a batch at this interval, such as '30 seconds'"
    },
    "files": {"help": "folder of loose CSV files"},
    "folder": {"help": "folder of the table"},
    "history": {"help": "root folder of the per-symbol histories"},
    "keep-extras": {
        "action": "store_true",
        "help": "carry further response fields through history and messages",
    },
    "key": {
        "choices": ["ngay", "code"],
        "default": "ngay",
        "help": "key messages by date text or by symbol",
    },
    "on-error": {
        "choices": ["quarantine", "stop", "refuse"],
        "default": "quarantine",
        "help": "set bad messages aside, load only what precedes the first, or load nothing if there is one",
    },
    "output": {"help": "folder to write to"},
    "page-limit": {
        "type": int,
        "default": PAGE_LIMIT,
        "help": "most pages read per symbol",
    },
    "quarantine": {"type": Quarantine, "help": "folder for rejected messages"},
    "report": {"help": "new folder for the list of unusable and cut-short files"},
    "request-log": {"help": "folder to append the log of requests to"},
    "store": {"type": keyed_table_at, "metavar": "TABLE"},
    "table": {"metavar": "TABLE"},
    "topic": {"type": topic_at},
    "warehouse": {"type": warehouse_at, "metavar": "TABLE"},
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quoteloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, func: Callable, required: str, optional: str = "", **kwargs
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=func.__doc__, description=func.__doc__, **kwargs
        )
        subparser.set_defaults(run=func)
        for option in f"{required} {optional}".split():
            subparser.add_argument(
                f"--{option}", required=option in required.split(), **_OPTIONS[option]
            )
        return subparser

    refresh_parser = add_command(
        "refresh",
        _refresh,
        "history",
        "page-limit connections request-log topic keep-extras",
    )
    source = refresh_parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--endpoint", help="address of the paged price history")
    source.add_argument(
        "--from-log",
        help="an earlier --request-log, whose runs are applied instead of a new fetch",
    )
    symbols = refresh_parser.add_mutually_exclusive_group(required=True)
    symbols.add_argument("--symbols", nargs="+")
    symbols.add_argument("--listings", help="Parquet table with a column `code`")
    add_command("import-files", _import_files, "files history report")
    add_command("publish", _publish, "history topic", "key keep-extras").add_argument(
        "--unsent-only", action="store_true", help="send only what the topic lacks"
    )
    add_command("publish-files", _publish_files, "files topic report")
    add_command("load-store", _load_store, "topic store checkpoint", "every")
    add_command("compact-store", _compact_store, "folder")
    add_command(
        "load-warehouse", _load_warehouse, "topic warehouse quarantine", "on-error"
    )
    add_command(
        "stream-warehouse",
        _stream_warehouse,
        "topic warehouse checkpoint",
        "quarantine every",
    )
    add_command("redrive", _redrive, "quarantine warehouse")
    add_command("merge-warehouse", _merge_warehouse, "topic table quarantine")
    add_command("tap", _tap, "topic output", "every")

    queries = all_queries()
    epilog = "\n".join(
        f"{name}: {inspect.getdoc(query).splitlines()[0]}"
        for name, query in queries.items()
    )
    query_parser = add_command(
        "query",
        _query,
        "data",
        "output",
        epilog=epilog,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query_parser.add_argument("name", choices=queries, metavar="NAME")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log = logging.getLogger("quoteloom")
    log.setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except warehouse.BadMessageError as error:
        log.error("The load met a bad message: %s", error)
        return 1
    return 0
