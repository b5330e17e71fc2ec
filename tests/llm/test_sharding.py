"""Tests for Hilbert curve indexing and sharding."""

from __future__ import annotations

import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from postveil.llm import queries
from postveil.llm.sharding import (
    assign_shards,
    hilbert_index,
    shard_bounds,
    write_shards,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    bag,
    conflicting_columns_preserved,
    with_conflicting_columns,
)

METADATA_SCHEMA = "doc_id bigint, source string, size double"


def assert_balanced_shards(rows, n_shards):
    counts = Counter(row.shard for row in rows)
    sizes = [counts[shard] for shard in range(n_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert bag(rows, "shard", "slot") == bag(
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    )


@pytest.mark.parametrize(("n_axes", "bits"), [(1, 4), (2, 1), (2, 5), (3, 4), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(n_axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=n_axes)))
    index = hilbert_index(cells.T, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[index.argsort()], axis=0)).sum(axis=1) == 1).all()


def test_grid_is_written_as_square_shards(spark, tmp_path):
    axes = "exp(id % 32) AS x", "date_add('2024-01-01', int(id / 32)) AS y"
    grid_df = spark.range(1024).selectExpr("id AS doc_id", *axes)
    sharded_df = assign_shards(grid_df, ["x", "y"], 16)
    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard, x, y in shard_bounds(sharded_df, ["x", "y"]).collect():
        written = pq.read_table(tmp_path / "shards" / f"shard={shard}").to_pydict()
        assert written["slot"] == list(range(64))
        assert len(set(written["x"])) == len(set(written["y"])) == 8
        assert (x.min, x.max, y.min, y.max) == tuple(
            agg(written[name]) for name in "xy" for agg in (min, max)
        )


def test_shards_are_balanced_and_independent_of_partitioning_on_edge_cases(
    spark, as_if_large
):
    rng = random.Random(0)
    sizes = [None, float("nan"), -1.0, 7.0, 7.0, 1e300]
    docs = [
        (doc_id, rng.choice(["hot", "hot", "é", "", None]), rng.choice(sizes))
        for doc_id in range(150)
    ]
    docs += [(5, "hot", 7.0)] * 80 + [(None, None, None)] * 3
    input_df = with_conflicting_columns(spark.createDataFrame(docs, METADATA_SCHEMA))
    rows, repartitioned_rows = (
        assign_shards(df, ["source", "size"], 7).collect()
        for df in (input_df, input_df.repartition(3))
    )
    assert_balanced_shards(rows, 7)
    assert bag(map(str, row[:3]) for row in rows) == bag(
        map(str, doc) for doc in docs
    ) and conflicting_columns_preserved(rows)
    assert bag(rows, "doc_id", "shard", "slot") == bag(
        repartitioned_rows, "doc_id", "shard", "slot"
    )
    curve_indices = [
        row.curve_index for row in sorted(rows, key=lambda row: (row.shard, row.slot))
    ]
    assert curve_indices == sorted(curve_indices)


@pytest.mark.parametrize("n_rows", [0, 3])
def test_handles_fewer_rows_than_shards(spark, n_rows):
    docs_df = spark.createDataFrame(
        [(doc_id, None, 1.0) for doc_id in range(n_rows)], METADATA_SCHEMA
    )
    assert_balanced_shards(assign_shards(docs_df, ["source", "size"], 16).collect(), 16)


def test_query_shards_all_documents(spark, data_dir, table_rows):
    texts = [
        (row["doc_id"], brute_force.utf8(row["text"]))
        for row in table_rows("documents")
    ]
    rows = queries.hilbert_shards(spark, data_dir).collect()
    assert_balanced_shards(rows, 16)
    assert bag(row[:3] for row in rows) == bag(
        (doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in texts
    )
