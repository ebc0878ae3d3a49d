"""Tests for the flat JSON fast path in page parsing. The malformed responses are synthetic."""

from __future__ import annotations

import json

from pyspark.sql.functions import lit

from quoteloom.functions.flat_json import cut_fields, split_off_objects
from quoteloom.operators import pages
from tests.builders import attempt, generate_mutated_texts, frame


def test_page_fast_path_matches_full_parse(spark, monkeypatch):
    rows_json = (
        '[{"a":1.50,"b":"x"}, {"a": "2,5", "b": null, "c": 1E2},{"a":"","b":-0}]'
    )
    seed_bodies = [
        f'{{"Data":{{"Data":{rows_json}}},"Success":true}}',
        f'{{"Success":true,"Data":{rows_json}}}',
    ]
    seed_bodies.append(
        f'{{"Other":{rows_json},"Success":true,"Data":{{"Data":{json.dumps([{"a": "own"}])}}}}}'
    )
    bodies = [*seed_bodies, *generate_mutated_texts(seed_bodies, 4000)]
    attempts_df = frame(
        spark,
        "fetch_attempts",
        [attempt(1, body, run=i) for i, body in enumerate(bodies)],
    )

    def collect_results():
        statuses_df = pages.classify_attempts(attempts_df).select("run_id", "status")
        quotes_df = pages.explode_page_rows(
            pages.pages_read(attempts_df), {"a": "a", "b": "b"}, keep_extras=True
        )
        return sorted(statuses_df.collect()), sorted(
            quotes_df.select("run_id", "pos", "a", "b", "extras").collect()
        )

    statuses, quotes = collect_results()
    assert quotes[:3] == [
        (0, 1, "1.50", "x", {"a": "1.50", "b": "x"}),
        (0, 2, "2,5", None, {"a": "2,5", "b": None, "c": "1E2"}),
        (0, 3, None, "-0", {"a": "", "b": "-0"}),
    ]
    monkeypatch.setattr(
        pages,
        "split_off_objects",
        lambda _, placeholder: split_off_objects(lit(""), placeholder),
    )
    monkeypatch.setattr(
        pages, "cut_fields", lambda _, fields: cut_fields(lit(""), fields)
    )
    assert collect_results() == (statuses, quotes)
