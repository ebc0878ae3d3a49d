"""Physical plan tests: columns scanned, JSON parse counts, and shuffles."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest

from quoteloom.folders import new_temp_path
from quoteloom.operators import lenient, strict
from quoteloom.operators.history import renumber
from quoteloom.operators.pages import fetched_rows
from quoteloom.plans import fetching, indicators, market, payloads, topic_audits
from quoteloom.schema import MESSAGE_SCHEMA
from quoteloom.sources.tables import read_table, table_path


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def messages(spark, sample_dir):
    return spark.read.schema(MESSAGE_SCHEMA).parquet(
        table_path(sample_dir, "quote_messages")
    )


def steps(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_first_seen_quotes_applies_group_limit_before_single_shuffle(plan_of, messages):
    operators = steps(plan_of(lenient.first_seen_quotes(messages)))
    assert operators.count("Exchange") == 1
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


@pytest.mark.parametrize(
    "rule",
    [
        lenient.usable_quotes,
        lambda messages: strict.select_valid_rows(strict.validate(messages)),
    ],
)
def test_payload_is_parsed_once_in_jvm(plan_of, messages, rule):
    plan = plan_of(rule(messages))
    assert plan.count("from_json(") == 1
    assert not re.search("Python|Arrow|Exchange|msg_key", plan)


@pytest.mark.parametrize(
    "query",
    [
        indicators.daily_returns,
        indicators.moving_average_signals,
        indicators.backtest_crossover_trades,
        indicators.rolling_volatility,
        indicators.yearly_highs_lows,
        indicators.max_drawdown,
        indicators.ema_macd,
        indicators.relative_strength,
    ],
)
def test_price_indicator_reads_three_columns_and_shuffles_once(
    spark, sample_dir, plan_of, query
):
    plan = plan_of(query(spark, sample_dir))
    assert steps(plan).count("Exchange") == 1
    assert "ReadSchema: struct<ngay:date,giadieuchinh:double,code:string>" in plan
    assert "GreaterThan(giadieuchinh,0.0)" in plan


@pytest.mark.parametrize(
    "query, costly_step, times",
    [
        (fetching.fetch_page_outcomes, "from_json(", 2),
        (payloads.payload_entries, "from_json(", 1),
        (topic_audits.sample_messages_per_symbol, "from_json(", 0),
        (market.approx_lookalike_pairs, "hashes(", 0),
        (market.symbol_beta, "Window", 0),
    ],
)
def test_expensive_operations_are_not_recomputed(
    spark, sample_dir, plan_of, query, costly_step, times
):
    assert plan_of(query(spark, sample_dir)).count(costly_step) == times


def test_fetched_pages_are_shuffled_once(spark, sample_dir, plan_of):
    attempts = spark.read.parquet(table_path(sample_dir, "fetch_attempts"))
    assert steps(plan_of(fetched_rows(attempts))).count("Exchange") == 1


def test_renumbering_history_shuffles_once(spark, sample_dir, plan_of):
    assert (
        steps(plan_of(renumber(read_table(spark, sample_dir, "quote_history")))).count(
            "Exchange"
        )
        == 1
    )


def test_temp_path_is_under_checkpoint_dir(spark):
    assert new_temp_path(spark, "any").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_temp_path_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(
        conf={"spark.master": "yarn"}, sparkContext=spark_context
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_temp_path(cluster_session, "any")
