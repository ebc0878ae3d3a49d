"""Generate a small test dataset dominated by edge cases. All data, including the corrupted text, is synthetic."""

from __future__ import annotations

import json
import math
from datetime import date, timedelta
from random import Random

from quoteloom.schema import (
    MEASURE_COLUMNS,
    NUMERIC_FIELDS,
    VOLUME_COLUMNS,
    WAREHOUSE_NUMERIC_COLUMNS,
    WIRE_FIELDS,
)
from tests.builders import NOON, attempt, make_message, make_page_body, make_wire_quote

CODES = [
    "AAA",
    "aaa",
    "AAA ",
    "",
    "007",
    "7",
    "a/b=c%20",
    'Đ"x,\ny',
    "null",
    "\U0001f4c8",
    "Ａ",
]
DAYS = [f"{day:02}/10/2024" for day in (1, 2, 3, 4, 5, 6, 7, 14, 31)] + [
    "29/02/2024",
    "30/12/2022",
]
BAD_DAYS = [
    "1/10/2024",
    "31/02/2024",
    "2024-10-01",
    "01/10/24",
    "01/10/2024\n",
    " 01/10/2024",
    "01/01/0000",
    "",
    None,
]
NUMBERS = [
    "0",
    "-0.0",
    "12",
    "12.0",
    " 12 ",
    "12.9",
    "-12.9",
    ".5",
    "7.",
    "+3",
    "1e3",
    "NaN",
    "-Infinity",
    12,
    12345678.0,
]
BAD_NUMBERS = [
    "",
    "-",
    ".",
    "1,200",
    "1.5d",
    "0x10",
    "1_000",
    "inf",
    "9" * 20,
    'a"b\\',
    "#",
    "x\r\ny",
    "\r",
    None,
]
CHANGES = ["0.5(6.50 %)", "-0.7(-6.9%)", "0(0.00 %)", "-0.0(-0.00 %)", "2(14.6 %) x"]
BAD_CHANGES = [
    "--",
    "+0.5(+1.20 %)",
    "0.5 (1.20 %)",
    "0,5(1,20 %)",
    "0.5.5(1.20 %)",
    "1(- %)",
    "",
    None,
]
EDGE_CASE_DOUBLES = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -3.5]

FIRST_DAY = date(2024, 4, 1)
SPAN_DAYS = 230


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    random = Random(seed)
    generators = {
        "quote_messages": _generate_messages,
        "fetch_attempts": _generate_attempts,
        "quote_history": _generate_history,
        "history_files": _generate_files,
        "quote_store": _generate_store,
        "warehouse_prices": _generate_warehouse,
        "listings": _generate_listings,
        "market_calendar": _generate_calendar,
    }
    tables = {table: list(generate(random)) for table, generate in generators.items()}
    for rows in tables.values():
        random.shuffle(rows)
    return tables


def _generate_quote(random: Random) -> dict:
    quote = make_wire_quote(
        random.choice(CODES),
        random.choice(BAD_DAYS if random.random() < 0.15 else DAYS),
    )
    if random.random() < 0.3:
        quote |= {"code": "AAA", "Ngay": DAYS[0]}
    if random.random() < 0.3:
        quote["ThayDoi"] = random.choice(CHANGES * 2 + BAD_CHANGES)
    while random.random() < 0.4:
        quote[random.choice(NUMERIC_FIELDS)] = random.choice(NUMBERS * 2 + BAD_NUMBERS)
    return quote


def _stringify_values(quote: dict) -> dict:
    return {
        field: None if value is None else str(value) for field, value in quote.items()
    }


def _generate_payload(random: Random) -> dict | str | bytes | None:
    quote = _generate_quote(random)
    text = json.dumps(quote, ensure_ascii=False)
    dropped_fields = random.sample(WIRE_FIELDS, 2)
    edge_case_payloads = [
        *(None, "", "null", "{}", "12"),
        *(f"[{text}]", text[:-9], f"{text} x", f"{text},{text}"),
        json.dumps(quote, indent=1),
        text.encode().replace(b" %", b"\xa0%"),
        text.encode().replace(b'"code": "', b'"code": "\xe1\x80'),
        {field: value for field, value in quote.items() if field not in dropped_fields},
        {field.lower(): value for field, value in quote.items()},
        quote | {"code": None},
        quote
        | {
            "Note": random.choice(
                [True, "true", [1], "[1]", {"code": "ZZZ"}, 'say "9": 9', ""]
            ),
            "": 1.5,
        },
    ]
    return random.choice(edge_case_payloads) if random.random() < 0.2 else text


def _generate_messages(random: Random):
    for partition in range(3):
        offset = 4000
        for i in range(400):
            offset += random.choice([1] * 30 + [2, 95, 9000]) if i > 5 else 1
            delay = timedelta(
                days=random.choice([0, 0, 3, 13, 14, 25]),
                hours=random.choice([0, 1, 11, 12]),
            )
            sent_at = (
                NOON
                + delay
                + timedelta(
                    minutes=random.randrange(4), microseconds=random.choice([0, 0, 1])
                )
            )
            row = make_message(
                offset,
                _generate_payload(random) if i > 3 else make_wire_quote(),
                partition,
                sent_at,
            )
            yield row | {"msg_key": random.choice([None, b"", b"\xff", b"01/10/2024"])}


def _generate_attempts(random: Random):
    edge_case_bodies = [
        *(
            None,
            "",
            "<html>",
            "[]",
            '{"Data":{"Data":[{',
            '{"Success":true}',
            '{"Success":true,"Data":null}',
        ),
        *(
            '{"Success":true,"Data":[]}',
            '{"Success":true,"Data":{"Data":{"a":1}}}',
            '{"Success":false,"Data":null}',
        ),
        make_page_body([]),
        make_page_body([None, 1, [], {}]),
        make_page_body([{}]).replace("true", '"true"'),
        make_page_body([{}]).lower(),
    ]
    for run_id in (1, 2, 3, 900):
        for code in random.sample(CODES[:-2], 6):
            is_long_run = run_id == 2 and code < "A"
            for page in range(63 if is_long_run else 6):
                for attempt_no in (
                    [2]
                    if is_long_run
                    else random.sample(range(7), random.choice([0, 2, 3, 4, 5, 7, 7]))
                ):
                    body = make_page_body(
                        _generate_quote(random) for _ in range(random.randint(1, 3))
                    )
                    status = 200
                    if not is_long_run and random.random() < 0.3:
                        body, status = random.choice(
                            [
                                (random.choice(edge_case_bodies), 200),
                                (body, 400),
                                (body, None),
                            ]
                        )
                    requested_at = NOON + timedelta(
                        minutes=random.choice([-61, -60, -1, 0, 2, 5, 61, 300])
                    )
                    elapsed_ms = random.choice(
                        [None, 0, 50, 50, random.randrange(20000)]
                    )
                    yield attempt(page, body, attempt_no, status, code, run_id) | {
                        "requested_at": requested_at,
                        "elapsed_ms": elapsed_ms,
                    }


def _generate_history(random: Random):
    for code in CODES[1:]:
        for line_no in random.sample(range(1, 20000), 14):
            row = {
                field.lower(): value
                for field, value in _stringify_values(_generate_quote(random)).items()
            }
            yield row | {"code": code, "line_no": line_no}


def _generate_files(random: Random):
    def format_csv_field(text: str | None) -> str:
        text = text or ""
        return (
            '"' + text.replace('"', '""') + '"'
            if set(text) & set('",\r\n') or random.random() < 0.05
            else text
        )

    for file_id in range(40):
        header = random.sample(
            [*WIRE_FIELDS, "Ngay", "Note", "ngay", "", "a,b"],
            random.choice([1, 5, 13, 15, 17]),
        )
        lines = [",".join(map(format_csv_field, header))]
        for _ in range(random.randrange(9)):
            line = ",".join(
                format_csv_field(
                    _stringify_values(_generate_quote(random)).get(name, 'x "y",\n\nz')
                )
                for name in header
            )
            malformed_lines = [
                "",
                f"{line},surplus",
                line.rpartition(",")[0],
                f'{line},"open',
                f'"a"b{line}',
                f'x"{line}',
                f"\r{line}",
            ]
            lines.append(
                random.choice(malformed_lines) if random.random() < 0.2 else line
            )
        newline = random.choice(["\n", "\r\n"])
        text = (
            random.choice(["", newline])
            + newline.join(lines)
            + random.choice(["", newline, newline * 2])
        )
        saved_at = NOON + timedelta(days=random.randrange(3))
        yield {
            "file_id": file_id,
            "code": random.choice(CODES),
            "saved_at": saved_at,
            "csv_text": text if file_id else "",
        }


def _generate_store(random: Random):
    market_returns = [random.gauss(0, 0.02) for _ in range(SPAN_DAYS)]
    for i, code in enumerate([*CODES, "FLAT", "ONE", "UNLISTED"]):
        price = 20.0
        for day in (
            range(1)
            if code == "ONE"
            else range(random.randrange(40), SPAN_DAYS - random.randrange(40))
        ):
            price = (
                price
                if code == "FLAT"
                else round(
                    price * (1 + market_returns[day] + random.gauss(0, 0.003 * i)), 1
                )
            )
            row = dict.fromkeys(MEASURE_COLUMNS, price) | {
                name: random.choice([0, 100, 100, 500, 900]) for name in VOLUME_COLUMNS
            }
            row["giadongcua"] *= random.choice([1] * 30 + [1.01, 10])
            while random.random() < 0.3:
                name = random.choice(MEASURE_COLUMNS)
                row[name] = random.choice(
                    [None, -5] if name in VOLUME_COLUMNS else EDGE_CASE_DOUBLES
                )
            if random.random() < 0.9 or code == "ONE":
                yield row | {"code": code, "ngay": FIRST_DAY + timedelta(day)}


def _generate_warehouse(random: Random):
    for _ in range(500):
        row = {
            name: random.choice(
                [12.0, 12.0, 12.0, 12.9, 100.0, -1.5, *EDGE_CASE_DOUBLES[1:]]
            )
            for name in WAREHOUSE_NUMERIC_COLUMNS
        }
        if random.random() < 0.1:
            row |= {"thay_doi_gia": None, "thay_doi_phan_tram": None}
        row |= {
            "code": random.choice([*CODES, "UNLISTED", None]),
            "ngay": date(2024, 9, 25) + timedelta(random.randrange(20)),
        }
        yield from [row] * random.choice([1, 1, 3])


def _generate_listings(random: Random):
    for code in [*CODES, "FLAT", "ONE", "UNQUOTED"]:
        yield {
            "code": code,
            "venue": random.choice(["main", "entry", "unknown", None]),
            "sector": random.choice(["banks", "mining", None]),
            "industry_id": random.choice([1, 1, 1, 1, 2, 2, None]),
            "band_pct": random.choice([7.0, 7.0, 15.0, 0.2, math.nan, -math.inf, None]),
            "delisted_on": random.choice(
                [None, None, date(2020, 1, 1), date(2024, 10, 27), date(2030, 1, 1)]
            ),
        }


def _generate_calendar(random: Random):
    for day_offset in range(20, SPAN_DAYS - 15):
        if random.random() < 0.95:
            day = FIRST_DAY + timedelta(day_offset)
            yield {"cal_date": day, "is_open": day.weekday() < 5}
