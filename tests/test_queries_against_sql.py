"""Compare every query that has a SQL equivalent with its reference SQL on the test tables."""

from __future__ import annotations

import importlib
import inspect

import pytest

from postveil.queries import audits, audits_sql
from tests.builders import row_multiset


def _iter_sql_queries():
    for name in ("text", "shape", "identities", "jobs", "releases", "audits"):
        sql_module = importlib.import_module(f"postveil.queries.{name}_sql")
        for _, query in inspect.getmembers(
            importlib.import_module(f"postveil.queries.{name}"), inspect.isfunction
        ):
            if sql := getattr(sql_module, f"{query.__name__.upper()}_SQL", None):
                yield pytest.param(query, sql, id=query.__name__)


@pytest.mark.parametrize(("query", "sql"), list(_iter_sql_queries()))
def test_query_matches_reference_sql(spark, duck, data_dir, query, sql):
    result_df = query(spark, data_dir)
    expected = duck.sql(sql)
    assert result_df.columns == expected.columns
    assert (
        row_multiset(result_df) == row_multiset(expected.fetchall()) != row_multiset([])
    )


def test_identity_estimates_are_within_five_percent(spark, duck, data_dir):
    exact = {
        day: counts
        for day, *counts in duck.sql(audits_sql.EXACT_IDENTITY_COUNTS_SQL).fetchall()
    }
    estimated = {
        day: counts
        for day, *counts in audits.approx_identity_counts(spark, data_dir).collect()
    }
    assert estimated.keys() == exact.keys()
    for day, (n_identities, *distinct_counts) in estimated.items():
        assert n_identities == exact[day][0]
        assert distinct_counts == pytest.approx(exact[day][1:], rel=0.05, abs=3)


def test_masked_share_quantiles_are_within_one_percent_rank_error(
    spark, duck, data_dir
):
    shares_by_lang = dict(duck.sql(audits_sql.MASKED_SHARES_SQL).fetchall())
    rows = audits.masked_share_quantiles(spark, data_dir).collect()
    assert {row.lang: row.n_records for row in rows} == {
        lang: len(values) for lang, values in shares_by_lang.items()
    }
    for row in rows:
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert value in shares_by_lang[row.lang]
            assert (
                sum(share <= value for share in shares_by_lang[row.lang])
                >= (quantile - 0.01) * row.n_records
            )
            assert (
                sum(share < value for share in shares_by_lang[row.lang])
                <= (quantile + 0.01) * row.n_records
            )
