"""SQL fragments shared by the DuckDB queries. Each upper-case constant below the helpers is a list of CTEs."""

from __future__ import annotations

from collections.abc import Iterable

from quoteloom.schema import (
    CELL_FIELDS,
    CELL_COLUMNS,
    CLEAN_COLUMNS,
    MEASURE_COLUMNS,
    NUMERIC_FIELDS,
    VOLUME_COLUMNS,
    WAREHOUSE_COLUMNS,
    WAREHOUSE_NAMES,
    WAREHOUSE_NUMERIC_COLUMNS,
    WIRE_FIELDS,
)

# Matches the longest hex-encoded byte sequence that is a valid prefix of a single UTF-8 character.
_UTF8_SEQUENCE = (
    "(?:C[2-9A-F]|D.)(?:[89AB].)?|E0(?:[AB].(?:[89AB].)?)?|ED(?:[89].(?:[89AB].)?)?|E.(?:[89AB].){0,2}"
    "|F0(?:[9AB].(?:[89AB].){0,2})?|F4(?:8.(?:[89AB].){0,2})?|F[1-3](?:[89AB].){0,3}|.."
)
DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
CHANGE_PATTERN = r"^([0-9.-]+)\(([0-9.-]+)\s*%"


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Render the template once per name, replacing `@` with the name, and join the results."""
    return separator.join(template.replace("@", name) for name in names)


def decode_utf8(blob: str) -> str:
    repaired = f"""list_transform(regexp_extract_all(hex({blob}), '{_UTF8_SEQUENCE}'),
        lambda piece: if(try(decode(unhex(piece))) IS NULL, 'EFBFBD', piece))"""
    return (
        f"coalesce(try(decode({blob})), decode(unhex(array_to_string({repaired}, ''))))"
    )


def json_object_or_null(text: str) -> str:
    return f"CASE WHEN try(json_type({text})) = 'OBJECT' THEN {text} END"


def number(text: str, non_finite_pattern: str = "NaN|[+-]?Infinity") -> str:
    pattern = rf"\s*({DECIMAL_PATTERN}|{non_finite_pattern})\s*"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({text} AS DOUBLE) END"


def lenient_number(text: str) -> str:
    return number(text, "(?i:nan|[+-]?inf(?:inity)?)")


def volume(text: str) -> str:
    int_part = rf"regexp_replace({text}, '^\s*([+-]?)(\d*)(?s:.*)', '\10\2')"
    return rf"CASE WHEN regexp_full_match({text}, '\s*[+-]?(\d+\.?\d*|\.\d+)\s*') THEN try_cast({int_part} AS BIGINT) END"


def day(text: str, digits: str = "2") -> str:
    format_check = rf"regexp_full_match({text}, '\d{{{digits}}}/\d{{{digits}}}/\d{{4}}') AND {text} NOT LIKE '%/0000'"
    return f"CASE WHEN {format_check} THEN try_strptime({text}, '%d/%m/%Y')::DATE END"


def extract_change_part(text: str, group_index: int) -> str:
    return (
        f"try_cast(regexp_extract({text}, '{CHANGE_PATTERN}', {group_index}) AS DOUBLE)"
    )


def clean_value(column: str) -> str:
    if column == "thaydoi":
        return "try_cast(regexp_extract(thaydoi, '[0-9.]+') AS DOUBLE)"
    return (
        day(column)
        if column == "ngay"
        else volume(column) if column in VOLUME_COLUMNS else lenient_number(column)
    )


def finite_or_null(column: str) -> str:
    return f"CASE WHEN isfinite({column}) THEN {column} END"


def is_positive(column: str) -> str:
    return f"(isfinite({column}) AND {column} > 0)"


def utc_day(timestamp: str) -> str:
    return f"({timestamp} AT TIME ZONE 'UTC')::DATE"


cells = ", ".join(CELL_COLUMNS)
measures = ", ".join(MEASURE_COLUMNS)
clean_columns = ", ".join(CLEAN_COLUMNS)
clean_cells = ", ".join(f"{clean_value(column)} AS {column}" for column in CELL_COLUMNS)
warehouse_columns = ", ".join(WAREHOUSE_COLUMNS)
warehouse_numbers = ", ".join(WAREHOUSE_NUMERIC_COLUMNS)
candle_aggregates = f"""count(*) AS n_days,
  arg_min(giamocua, ngay) FILTER ({is_positive("giamocua")}) AS open_price,
  max(giacaonhat) FILTER ({is_positive("giacaonhat")}) AS high_price,
  min(giathapnhat) FILTER ({is_positive("giathapnhat")}) AS low_price,
  arg_max(giadongcua, ngay) FILTER ({is_positive("giadongcua")}) AS close_price,
  try_cast(sum(khoiluongkhoplenh) FILTER (khoiluongkhoplenh >= 0) AS BIGINT) AS matched_volume"""

PAYLOADS = f"""
texts AS (SELECT *, {decode_utf8("msg_value")} AS value_text FROM quote_messages),
objects AS (SELECT *, {json_object_or_null("value_text")} AS payload FROM texts),
payloads AS (
  SELECT *, {", ".join(f"payload ->> '$.{field}' AS {field.lower()}" for field in WIRE_FIELDS)} FROM objects)"""

USABLE = f"""{PAYLOADS},
typed AS (SELECT * REPLACE ({clean_cells}) FROM payloads),
usable AS (SELECT * FROM typed WHERE code IS NOT NULL AND ngay IS NOT NULL),
first_seen AS (
  SELECT * FROM usable QUALIFY row_number() OVER (PARTITION BY code, ngay ORDER BY msg_offset, partition_no) = 1)"""

_first_absent = f"""CASE {expand_template("WHEN NOT json_exists(payload, '$.@') THEN '@'", WIRE_FIELDS, " ")} END"""
_first_bad_number = " ".join(
    f"WHEN {WAREHOUSE_NAMES[field]} IS NULL THEN ['bad_number', '{field}']"
    for field in NUMERIC_FIELDS
)

VALIDATION_RESULTS = f"""
strictly_typed AS (
  SELECT * REPLACE ({day("ngay", "1,2")} AS ngay), {_first_absent} AS absent,
    {extract_change_part("thaydoi", 1)} AS thay_doi_gia, {extract_change_part("thaydoi", 2)} AS thay_doi_phan_tram,
    {", ".join(f"{number(field.lower())} AS {WAREHOUSE_NAMES[field]}" for field in NUMERIC_FIELDS)}
  FROM payloads),
verdicts AS (
  SELECT *, CASE
    WHEN msg_value IS NULL THEN ['null_value']
    WHEN try(decode(msg_value)) IS NULL THEN ['bad_utf8']
    WHEN payload IS NULL THEN ['not_object']
    WHEN absent IS NOT NULL THEN ['missing_field', absent]
    WHEN ngay IS NULL THEN ['bad_date', 'Ngay']
    WHEN thaydoi IS NULL OR regexp_matches(thaydoi, '{CHANGE_PATTERN}') AND thay_doi_gia + thay_doi_phan_tram IS NULL
      THEN ['bad_change', 'ThayDoi']
    {_first_bad_number} END AS fault
  FROM strictly_typed),
valid AS (SELECT {warehouse_columns}, partition_no, msg_offset FROM verdicts WHERE fault IS NULL)"""

VALID = f"{PAYLOADS}, {VALIDATION_RESULTS}"

COMPACTED = f"""
compacted AS (
  SELECT {warehouse_columns} FROM warehouse_prices WHERE code IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY code, ngay
    ORDER BY khoi_luong_khop_lenh DESC, {expand_template("@ DESC NULLS LAST", WAREHOUSE_NUMERIC_COLUMNS)}) = 1)"""

PAGES = f"""
responses AS (SELECT *, CASE WHEN http_status < 400 THEN {json_object_or_null("body")} END AS response FROM fetch_attempts),
tries AS (
  SELECT *, CASE
    WHEN response IS NULL OR attempt_no NOT BETWEEN 1 AND 5 THEN NULL
    WHEN (response -> '$.Success')::VARCHAR IS DISTINCT FROM 'true' THEN 'refused'
    WHEN json_type(response, '$.Data') <> 'OBJECT' THEN NULL
    WHEN json_array_length(response, '$.Data.Data') > 0 THEN 'ok'
    ELSE 'empty' END AS verdict,
    min(attempt_no) FILTER (verdict IS NOT NULL) OVER (PARTITION BY run_id, code, page_index) AS deciding
  FROM responses),
settled AS (
  SELECT run_id, code, page_index, coalesce(min(verdict) FILTER (attempt_no = deciding), 'failed') AS status,
    count(*) FILTER (attempt_no BETWEEN 1 AND coalesce(deciding, 5))::INT AS attempts,
    min(response) FILTER (attempt_no = deciding AND verdict = 'ok') AS answer,
    coalesce(json_array_length(answer, '$.Data.Data'), 0)::INT AS n_rows
  FROM tries GROUP BY run_id, code, page_index),
stops AS (
  SELECT run_id, code, coalesce(min(page_index) FILTER (status IS DISTINCT FROM 'ok'), 61)::INT AS stop_page
  FROM (SELECT run_id, code, unnest(range(1, 61)) AS page_index FROM (SELECT DISTINCT run_id, code FROM settled))
  LEFT JOIN settled USING (run_id, code, page_index) GROUP BY ALL),
elements AS (
  SELECT run_id, code, page_index, unnest(range(1, n_rows + 1))::INT AS pos,
    unnest(answer -> '$.Data.Data[*]') AS element
  FROM settled WHERE status = 'ok'),
page_rows AS (
  SELECT * EXCLUDE (element),
    {", ".join(f"nullif(element ->> '$.{field}', '') AS {field.lower()}" for field in CELL_FIELDS)}
  FROM elements),
fetched AS (
  SELECT page_rows.* FROM page_rows JOIN stops USING (run_id, code) WHERE page_index BETWEEN 1 AND stop_page - 1)"""

STORED = f"""
stored AS (SELECT code, line_no, {expand_template("nullif(@, '') AS @", CELL_COLUMNS)} FROM quote_history)"""


def build_refreshed_cte(incoming_cte: str) -> str:
    """Build the `refreshed` CTE, which merges the rows of `incoming_cte` with those of `stored`."""
    order_by = "line_no NULLS LAST, run_id, page_index, pos"
    return f"""
refreshed AS (
  SELECT code, row_number() OVER (PARTITION BY code ORDER BY {order_by}) AS line_no, {cells} FROM (
    SELECT * FROM (FROM stored UNION ALL BY NAME FROM {incoming_cte})
    QUALIFY row_number() OVER (PARTITION BY code, ngay ORDER BY {order_by}) = 1
      OR count(run_id) OVER (PARTITION BY code) = 0))"""


# Split each CSV file into fields with their trailing delimiters, then group the fields into records.
RECORDS = r"""
pieces AS (
  SELECT file_id, unnest(found) AS piece, generate_subscripts(found, 1) AS piece_no FROM (
    SELECT file_id, regexp_extract_all(csv_text || e'\r\n', '"(?:[^"]|"")*(?:"[^,\n]*[,\n]|$)|[^,\n]*[,\n]') AS found
    FROM history_files)),
placed AS (
  SELECT *, regexp_replace(piece, '(,|\r?\n)$', '') AS raw, count(*) FILTER (piece NOT LIKE '%,') OVER (
    PARTITION BY file_id ORDER BY piece_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line
  FROM pieces),
lines AS (
  SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line) - 1 AS record_no,
    list(if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw) ORDER BY piece_no) AS record,
    bool_or(raw LIKE '"%' AND NOT regexp_full_match(raw, '"([^"]|"")*"')) AS is_broken
  FROM placed GROUP BY file_id, line HAVING count(*) > 1 OR min(raw) <> ''),
headed AS (SELECT *, first(record) OVER (PARTITION BY file_id ORDER BY record_no) AS header FROM lines),
records AS (
  SELECT file_id, record_no, header, record[1:len(header)] AS record FROM headed
  QUALIFY NOT bool_or(is_broken OR len(headed.record) < len(header)) OVER (PARTITION BY file_id ORDER BY record_no)
    AND record_no > 0 AND 'Ngay' IN header)"""


def record_cell(field: str) -> str:
    return f"record[-list_position(list_reverse(header), {field})]"


RETURNS = f"""
prices AS (SELECT *, giadieuchinh AS price FROM quote_store WHERE {is_positive("giadieuchinh")}),
returns AS (
  SELECT *, price / lag(price) OVER (PARTITION BY code ORDER BY ngay) - 1 AS ret FROM prices QUALIFY ret IS NOT NULL)"""
