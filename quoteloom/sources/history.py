"""Per-symbol CSV histories on a shared file system."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from functools import partial
from itertools import chain
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    lit,
    map_from_arrays,
    raise_error,
    regexp_extract,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from quoteloom.folders import (
    create_marker,
    list_entries,
    is_mounted,
    glob_paths,
    move_entries,
    qualify_path,
)
from quoteloom.functions.cells import empty_as_null
from quoteloom.functions.csv_text import join_cells, quote_cell
from quoteloom.functions.json_text import decode_utf8, null_as_empty
from quoteloom.operators.csv_files import parse_files
from quoteloom.operators.history import (
    collect_extra_column_names,
    pack,
    unpack_measures,
    with_extra_column_names,
)
from quoteloom.operators.joins import broadcast_if_small
from quoteloom.operators.ordering import block_index
from quoteloom.schema import CELL_FIELDS, CELL_COLUMNS, PACKED_COLUMN
from quoteloom.sources.history_format import FILE_COLUMNS, decode, get_decoded_schema
from quoteloom.sources.parquet import create_empty_df
from quoteloom.sources.small_files import (
    read_mounted_files,
    read_text_files,
    write_text_files,
    build_task_partitioned_writer,
)

_FILE_SCHEMA = ", ".join(map(" ".join, FILE_COLUMNS.items()))
_HEADER = ",".join(FILE_COLUMNS)
_LINES_PER_FILE = 4096

# Escape quotes by doubling, treat backslashes literally and disable trimming, so every cell round-trips unchanged.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_STRICT_READ_OPTIONS = {"multiLine": True, "enforceSchema": False, "mode": "FAILFAST"}


@dataclass(frozen=True)
class CsvHistory:
    """CSV history partitioned by symbol under one root folder. Concurrent writers are not supported.

    Each record contains `line_no`, which orders a symbol's rows across its files, the wire fields as strings, and the
    `run_id` of the refresh that added the row.

    A rewrite is staged under `_rewrites` and is committed as soon as staging completes. Its folders are then moved into
    place, by the next writer if this one fails. Replaced folders are retained; see `superseded_folders`.
    """

    root: str

    def read(
        self,
        spark: SparkSession,
        symbols: DataFrame | None = None,
        packed: bool = False,
    ) -> DataFrame:
        """Read all symbols, or only those whose `code` is in `symbols`, without opening other symbols' files.

        Empty cells become null, and a missing history reads as empty. An unexpected header raises an error, so that the
        file is not overwritten unread. Use `packed` for speed when the rows will only be merged and written back.
        """
        folders_by_name = _list_symbol_folders(spark, self.root)
        for rewrite_dir in self._unfinished_rewrites(spark):
            is_cleared = rewrite_dir in self._rewrites_with(spark, "cleared")
            for name, staged_folders in _list_symbol_folders(
                spark, f"{rewrite_dir}/staged/task=*"
            ).items():
                folders_by_name[name] = staged_folders + (
                    folders_by_name[name] if is_cleared else []
                )
        folder_names = set(folders_by_name)
        if symbols is not None:
            requested_symbols = (
                symbols.select("code")
                .distinct()
                .select(_symbol_folder_name())
                .toArrow()
            )
            folder_names &= {
                f"symbol={name}" for name in requested_symbols[0].to_pylist()
            }

        df = self._read_files(
            spark,
            [
                folder
                for name in sorted(folder_names)
                for folder in folders_by_name[name]
            ],
            packed,
        )
        df, cell_columns = (
            (pack(df), ("ngay", PACKED_COLUMN)) if packed else (df, CELL_COLUMNS)
        )
        extra_columns = ["extras"] if "extras" in df.columns else []
        return df.select(
            null_as_empty(col("code")).alias("code"),
            "line_no",
            *cell_columns,
            "run_id",
            *extra_columns,
        )

    def rewrite(self, df: DataFrame, headers_df: DataFrame | None = None) -> None:
        """Overwrite the history of only the symbols in `df`. `headers_df` is used by `SchemaEvolvingHistory`."""
        self.finish_rewrite(df.sparkSession)
        self._stage(df, headers_df, f"{self.root}/_rewrites/{uuid4().hex}/staged")
        self.finish_rewrite(df.sparkSession)

    def append(self, df: DataFrame) -> None:
        """Atomically append rows whose `line_no` continues from their symbol's stored rows."""
        spark = df.sparkSession
        rewrite_dir = f"{self.root}/_rewrites/{uuid4().hex}"
        self.finish_rewrite(spark)
        # An append is a rewrite with no existing folders to clear.
        create_marker(spark, f"{rewrite_dir}/cleared")
        _stage_fixed_schema(df, f"{rewrite_dir}/staged")
        self.finish_rewrite(spark)

    def finish_rewrite(self, spark: SparkSession) -> None:
        """Move pending staged folders into place. Read-modify-write jobs must call this before reading."""
        for rewrite_dir in self._unfinished_rewrites(spark):
            root, task_glob = (
                qualify_path(spark, self.root),
                f"{rewrite_dir}/staged/task=*",
            )
            staged_folders = _list_symbol_folders(spark, task_glob)
            if rewrite_dir not in self._rewrites_with(spark, "cleared"):
                replaced_names = (
                    staged_folders.keys() & _list_symbol_folders(spark, root).keys()
                )
                move_entries(
                    spark,
                    {
                        f"{root}/{name}": f"{rewrite_dir}/replaced/{name}"
                        for name in replaced_names
                    },
                )
                create_marker(spark, f"{rewrite_dir}/cleared")
            missing_names = (
                staged_folders.keys() - _list_symbol_folders(spark, root).keys()
            )
            move_entries(
                spark,
                {staged_folders[name][0]: f"{root}/{name}" for name in missing_names},
            )
            # The remaining files come from appends, or from large symbols written by multiple tasks.
            files = list_entries(
                spark,
                chain.from_iterable(_list_symbol_folders(spark, task_glob).values()),
            )
            move_entries(
                spark, {file: "/".join([root, *file.split("/")[-2:]]) for file in files}
            )
            create_marker(spark, f"{rewrite_dir}/finished")

    def superseded_folders(self, spark: SparkSession) -> list[str]:
        """List finished rewrite folders, which hold the replaced files. They can be kept as backups or deleted."""
        return sorted(self._rewrites_with(spark, "finished"))

    def _read_files(
        self, spark: SparkSession, folders: list[str], allow_packed: bool
    ) -> DataFrame:
        if not folders:
            return create_empty_df(spark, get_decoded_schema(allow_packed))
        if is_mounted(folders[0]):
            return read_mounted_files(
                spark,
                folders,
                partial(decode, packed=allow_packed),
                get_decoded_schema(allow_packed),
            )
        reader = spark.read.schema(_FILE_SCHEMA).options(
            **_CSV_OPTIONS, **_STRICT_READ_OPTIONS, recursiveFileLookup=True
        )
        cell_columns = (
            empty_as_null(col(field)).alias(field.lower()) for field in CELL_FIELDS
        )
        return reader.csv(folders).select("line_no", *cell_columns, "code", "run_id")

    def _stage(self, df: DataFrame, headers_df: DataFrame | None, folder: str) -> None:
        _stage_fixed_schema(df, folder)

    def _unfinished_rewrites(self, spark: SparkSession) -> set[str]:
        return self._rewrites_with(spark, "staged/_SUCCESS") - self._rewrites_with(
            spark, "finished"
        )

    def _rewrites_with(self, spark: SparkSession, marker: str) -> set[str]:
        return {
            path.removesuffix(f"/{marker}")
            for path in glob_paths(spark, f"{self.root}/_rewrites/*/{marker}")
        }


class SchemaEvolvingHistory(CsvHistory):
    """A history whose rows have an `extras` map. Each symbol's files gain a column for every key in its rows' maps.

    Each file is parsed using its own header, so fixed-schema histories can be read too. Once its schema has evolved,
    a history must always be opened with this class.

    A rewrite evaluates its input twice, first to collect the extra column names, unless it is given `headers_df`:
    the result of `collect_extra_column_names` on all the data that the rows were selected from.
    """

    def _read_files(
        self, spark: SparkSession, folders: list[str], allow_packed: bool
    ) -> DataFrame:
        n_fixed = len(FILE_COLUMNS)
        records_df = _parse_records(
            read_text_files(spark, folders),
            F.slice("header", 1, n_fixed) == lit(list(FILE_COLUMNS)),
        )
        extras = map_from_arrays("names", F.slice("cells", n_fixed + 1, size("names")))
        return records_df.select(*_cast_fixed_columns(), extras.alias("extras"))

    def _stage(self, df: DataFrame, headers_df: DataFrame | None, folder: str) -> None:
        headers_df = broadcast_if_small(
            collect_extra_column_names(df) if headers_df is None else headers_df
        )
        extra_names = col("names")
        extra_cells = when(
            size(extra_names) > 0,
            join_cells(transform(extra_names, lambda name: col("extras")[name])),
        )
        blocks_df = _group_into_blocks(
            with_extra_column_names(pack(df), headers_df),
            concat_ws(",", _format_fixed_columns(), extra_cells),
        )
        header = join_cells(concat(lit(list(FILE_COLUMNS)), extra_names))
        _stage_blocks(with_extra_column_names(blocks_df, headers_df), header, folder)


def open_history(root: str, keep_extras: bool = False) -> CsvHistory:
    return SchemaEvolvingHistory(root) if keep_extras else CsvHistory(root)


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Read standalone `<symbol>.csv` files, such as backups, as rows of `file_id`, `code`, `saved_at` and `csv_text`."""
    files_df = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.csv", recursiveFileLookup=True)
        .load(path)
    )
    return files_df.select(
        xxhash64("path").alias("file_id"),
        regexp_extract("path", r"([^/]*)\.csv$", 1).alias("code"),
        col("modificationTime").alias("saved_at"),
        decode_utf8(col("content")).alias("csv_text"),
    )


def _stage_fixed_schema(df: DataFrame, folder: str) -> None:
    if "run_id" not in df.columns:
        df = df.withColumn("run_id", lit(None).cast("bigint"))
    if is_mounted(qualify_path(df.sparkSession, folder)):
        _stage_blocks(
            _group_into_blocks(pack(df), _format_fixed_columns()), lit(_HEADER), folder
        )
    else:
        columns = (col(name.lower()).alias(name) for name in FILE_COLUMNS)
        output_df = unpack_measures(df).select(
            *columns, _symbol_folder_name().alias("symbol")
        )
        build_task_partitioned_writer(output_df, "symbol", "line_no").options(
            **_CSV_OPTIONS
        ).csv(folder)


def _format_fixed_columns() -> Column:
    """Format the fixed columns of a packed row as CSV text."""
    line_no, trade_date, code, run_id = (
        null_as_empty(col(name)) for name in ("line_no", "ngay", "code", "run_id")
    )
    return concat_ws(
        ",", line_no, quote_cell(trade_date), PACKED_COLUMN, quote_cell(code), run_id
    )


def _group_into_blocks(df: DataFrame, record: Column) -> DataFrame:
    """Group each `code` into one row of ordered `records` per output file, which bounds row size for large symbols."""
    block = block_index("line_no", _LINES_PER_FILE).alias("block")
    lines_df = df.select(
        "code", block, struct("line_no", record.alias("record")).alias("line")
    )
    records = array_join(sort_array(collect_list("line"))["record"], "\n")
    return lines_df.groupBy("code", "block").agg(records.alias("records"))


def _stage_blocks(blocks_df: DataFrame, header: Column, folder: str) -> None:
    files_df = blocks_df.select(
        _symbol_folder_name().alias("symbol"),
        concat_ws("\n", header, "records").alias("text"),
    )
    write_text_files(files_df, folder, "symbol", ".csv")


def _parse_records(files_df: DataFrame, is_valid: Column) -> DataFrame:
    """Parse files into the `cells` of each record, with the extra column `names` from its file's header."""
    parsed_df = parse_files(files_df.withColumnRenamed("text", "csv_text"))
    with_names_df = parsed_df.withColumn(
        "names", F.slice("header", len(FILE_COLUMNS) + 1, size("header"))
    )
    invalid_file_error = raise_error(concat(lit("Not a sound history file: "), "path"))
    records = when(col("fault").isNull() & is_valid, col("records")).otherwise(
        invalid_file_error
    )
    return with_names_df.select("names", explode(records).alias("cells"))


def _cast_fixed_columns() -> list[Column]:
    # Failed casts are slow, so convert empty cells to null first.
    cells = (empty_as_null(col("cells")[i]) for i in range(len(FILE_COLUMNS)))
    return [
        cell.try_cast(data_type).alias(name.lower())
        for cell, (name, data_type) in zip(cells, FILE_COLUMNS.items())
    ]


def _list_symbol_folders(
    spark: SparkSession, parent_glob: str
) -> defaultdict[str, list[str]]:
    """Return the symbol partition paths under `parent_glob`, grouped by folder name."""
    folders_by_name = defaultdict(list)
    for path in list_entries(spark, glob_paths(spark, parent_glob)):
        if (name := path.rpartition("/")[2]).startswith("symbol="):
            folders_by_name[name].append(path)
    return folders_by_name


def _symbol_folder_name() -> Column:
    """Return the symbol if it is safe on every file system, else its hash. A symbol can be any string, even empty."""
    code = col("code")
    return when(code.rlike(r"\A[A-Z0-9]{1,64}\z"), code).otherwise(
        concat(lit("sha-"), sha2(code, 256))
    )
