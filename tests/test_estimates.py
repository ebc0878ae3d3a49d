"""Tests that validate sketch estimates and samples against exact counts."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import rand

from quoteloom.analytics.market import TURNOVER_PERCENTILES, turnover_quantiles
from quoteloom.audits.topic import sample_per_symbol
from quoteloom.plans import shared_sql as sql
from quoteloom.plans.market import approx_turnover_quantiles
from quoteloom.plans.topic_audits import (
    approx_distinct_quotes,
    sample_messages_per_symbol,
)
from quoteloom.sources.tables import read_table
from tests.builders import frame
from tests.compare import run_sql


def read_usable_messages(data_dir) -> pd.DataFrame:
    columns = f"code, ngay, {sql.utc_day('sent_at')} AS sent_on, partition_no, msg_offset, value_text"
    return run_sql(
        f"WITH {sql.USABLE} SELECT {columns} FROM usable ORDER BY msg_offset, partition_no",
        data_dir,
    ).to_pandas()


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    usable_pdf = read_usable_messages(data_dir)
    daily_estimates = approx_distinct_quotes(spark, data_dir).collect()
    assert {
        row.sent_on: row.n_messages for row in daily_estimates
    } == usable_pdf.sent_on.value_counts().to_dict()
    for row in daily_estimates:
        daily_pdf, cumulative_pdf = (
            usable_pdf[usable_pdf.sent_on == row.sent_on],
            usable_pdf[usable_pdf.sent_on <= row.sent_on],
        )
        exact_counts = [
            daily_pdf.code.nunique(),
            *(
                len(pdf.drop_duplicates(["code", "ngay"]))
                for pdf in (daily_pdf, cumulative_pdf)
            ),
        ]
        assert [row.n_codes, row.n_quotes, row.n_quotes_to_date] == pytest.approx(
            exact_counts, rel=0.05, abs=2
        )


def test_turnover_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    query = """
        SELECT coalesce(venue, 'unknown'), year(ngay), list(giatrikhoplenh)
        FROM quote_store LEFT JOIN listings USING (code)
        WHERE isfinite(giatrikhoplenh) AND giatrikhoplenh >= 0 GROUP BY ALL
    """
    groups = {
        (venue, year): np.array(values)
        for venue, year, values in map(
            dict.values, run_sql(query, data_dir).to_pylist()
        )
    }
    estimates = approx_turnover_quantiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in estimates) == sorted(
        (*group_key, pct) for group_key in groups for pct in TURNOVER_PERCENTILES
    )
    for row in estimates:
        values = groups[row.venue, row.trade_year]
        assert row.n_values == len(values) and row.estimate in values
        assert (
            100 * (values < row.estimate).mean() - 0.5
            <= row.pct
            <= 100 * (values <= row.estimate).mean() + 0.5
        )


def test_turnover_quantiles_stay_accurate_when_input_exceeds_sketch_capacity(spark):
    store_df = spark.range(400_000).selectExpr(
        "'A' AS code", "date '2024-01-02' AS ngay", "double(id) AS giatrikhoplenh"
    )
    for row in turnover_quantiles(store_df, frame(spark, "listings", [])).collect():
        assert row.estimate / 4000 == pytest.approx(row.pct, abs=0.05)


def join_sampled_messages(sample_df, usable_pdf):
    by_code = usable_pdf.groupby("code")
    counts_pdf = usable_pdf.assign(
        n_messages=by_code.code.transform("size"), n_earlier=by_code.cumcount()
    )
    return sample_df.toPandas().merge(counts_pdf, on=sample_df.columns, validate="1:1")


def test_sample_has_expected_size_and_is_independent_of_row_order(spark, data_dir):
    usable_pdf = read_usable_messages(data_dir)
    sample_df = sample_messages_per_symbol(spark, data_dir)
    expected_sizes = usable_pdf.code.value_counts().clip(upper=20).to_dict()
    assert (
        join_sampled_messages(sample_df, usable_pdf).code.value_counts().to_dict()
        == expected_sizes
    )
    shuffled_df = read_table(spark, data_dir, "quote_messages").orderBy(rand(0))
    assert sorted(sample_per_symbol(shuffled_df).collect()) == sorted(
        sample_df.collect()
    )


def test_sample_is_not_biased_toward_early_or_late_offsets(spark, sample_dir):
    sample_pdf = join_sampled_messages(
        sample_messages_per_symbol(spark, sample_dir), read_usable_messages(sample_dir)
    )
    frequent_symbols_pdf = sample_pdf[sample_pdf.n_messages > 40]
    assert (
        0.4
        <= (frequent_symbols_pdf.n_earlier < frequent_symbols_pdf.n_messages / 2).mean()
        <= 0.6
    )
