"""Best-fit packing of documents into training sequences of several allowed lengths.

A document is split only if it exceeds the maximum sequence length (Ding et al., "Fewer Truncations
Improve Language Modeling", 2024). Pieces are placed longest first, each into the open sequence, of any
length, with the tightest fit. If none has room, a sequence with the lowest cost per token is opened.
Finally, every sequence is shrunk to the cheapest length that holds its contents.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postveil.llm.documents import checkpoint_and_release
from postveil.llm.ordering import with_offsets
from postveil.llm.tokens import count_tokens, encode_tokens
from postveil.operators.joins import lookup_join

# In units of per-token compute: fixed overhead per sequence, linear token cost and quadratic attention cost.
DEFAULT_COSTS = {
    length: 64 + length + length**2 / 65_536
    for length in (256, 512, 1024, 2048, 4096, 8192)
}

_PLAN_SCHEMA = (
    "doc_id bigint, text_key bigint, token_start bigint, n_tokens bigint, "
    "sequence_id bigint, offset bigint, capacity bigint"
)


def pack_documents(
    docs: DataFrame,
    costs: Mapping[int, float] = DEFAULT_COSTS,
    vocabulary: str | None = None,
) -> DataFrame:
    """Count the tokens in each document's full text and build a packing plan with ``pack_lengths``.

    A null or empty text counts as one end-of-text token. Other columns are ignored; empty input gives an empty plan.
    """
    return pack_lengths(count_tokens(docs, vocabulary), costs)


def pack_lengths(
    lengths: DataFrame, costs: Mapping[int, float], lane_pieces: int = 10_000
) -> DataFrame:
    """Build a packing plan from (doc_id, text_key, n_tokens); ``costs`` maps each allowed length to its cost.

    The plan has one row per piece: its document, its ``token_start`` and ``n_tokens`` in that document, and
    its assigned ``sequence_id``, ``offset`` and ``capacity``. Every token is placed exactly once, including
    those of duplicate rows and rows with a null ID. Rows without tokens produce no pieces.

    Pieces are bucketed by hash into lanes of up to ``lane_pieces``, which are packed independently. This
    wastes about one sequence per lane, and the result does not depend on the input partitioning.
    """
    if not costs or min(costs) < 1 or lane_pieces < 1:
        raise ValueError(
            "give at least one sequence length; lengths and lane_pieces must be positive"
        )
    costs, max_length = dict(costs), max(costs)
    starts = F.sequence(
        F.lit(0), F.col("n_tokens").cast("bigint") - 1, F.lit(max_length)
    )
    pieces = (
        checkpoint_and_release(lengths.select("doc_id", "text_key", "n_tokens"))
        .filter("n_tokens > 0")
        .select(
            "doc_id", "text_key", F.explode(starts).alias("token_start"), "n_tokens"
        )
        .withColumn(
            "n_tokens",
            F.least(F.col("n_tokens") - F.col("token_start"), F.lit(max_length)),
        )
    )
    indexed_df, n_pieces = with_offsets(
        pieces, [F.xxhash64(*pieces.columns), *pieces.columns], "position"
    )
    lane = F.expr(
        f"position * {math.ceil(n_pieces / lane_pieces)} DIV {max(n_pieces, 1)}"
    )

    def pack_lane(table: pa.Table) -> pa.Table:
        table = table.sort_by("position")
        local_ids, offsets, capacities = np.array(
            best_fit(table["n_tokens"].to_pylist(), costs)
        ).T
        placement = {
            "sequence_id": table["position"][0].as_py() + local_ids,
            "offset": offsets,
            "capacity": capacities,
        }
        return pa.table(
            {
                name: table[name]
                for name in ("doc_id", "text_key", "token_start", "n_tokens")
            }
            | placement
        )

    return (
        indexed_df.withColumn("lane", lane)
        .groupBy("lane")
        .applyInArrow(pack_lane, _PLAN_SCHEMA)
    )


def best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> list[tuple[int, int, int]]:
    """Return (sequence, offset, capacity) for each size, using best-fit decreasing. Ties go to the lowest index."""
    open_sequences: list[tuple[int, int]] = []
    used_tokens: list[int] = []
    placements, remaining_tokens = {}, sum(sizes)
    for piece, size in sorted(enumerate(sizes), key=lambda entry: -entry[1]):
        if (best_index := bisect_left(open_sequences, (size, 0))) < len(open_sequences):
            free_space, sequence = open_sequences.pop(best_index)
        else:
            free_space, sequence = _cheapest_capacity(
                costs, size, remaining_tokens
            ), len(used_tokens)
            used_tokens.append(0)
        placements[piece] = sequence, used_tokens[sequence]
        used_tokens[sequence] += size
        remaining_tokens -= size
        if free_space > size:
            insort(open_sequences, (free_space - size, sequence))
    capacities = [_cheapest_capacity(costs, size, size) for size in used_tokens]
    return [
        (sequence, offset, capacities[sequence])
        for _, (sequence, offset) in sorted(placements.items())
    ]


def packed_sequences(
    docs: DataFrame, plan: DataFrame, vocabulary: str | None = None
) -> DataFrame:
    """Build unpadded (sequence_id, capacity, doc_ids, offsets, tokens) rows from a ``pack_documents`` plan."""
    key_cols = ["doc_id", "text_key"]
    piece_key = F.struct("doc_id", "text_key", "token_start").alias("piece")
    pieces = plan.select(
        F.struct(*key_cols).alias("document"), piece_key, "token_start", "n_tokens"
    ).distinct()
    encoded_df = encode_tokens(
        docs.select("doc_id", "text").fillna({"text": ""}).distinct(), vocabulary
    )
    encoded_df = encoded_df.select(
        F.struct(*key_cols).alias("document"), "tokens"
    ).hint("merge")
    tokens = F.slice(
        "tokens", F.col("token_start").cast("int") + 1, F.col("n_tokens").cast("int")
    )
    piece_tokens = checkpoint_and_release(
        pieces.join(encoded_df, "document").select("piece", tokens.alias("tokens"))
    )
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "tokens")))
    sequences = lookup_join(plan.select("*", piece_key), piece_tokens, "piece").groupBy(
        "sequence_id", "capacity"
    )
    return sequences.agg(parts.alias("parts")).select(
        "sequence_id",
        "capacity",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
        F.flatten("parts.tokens").alias("tokens"),
    )


def _cheapest_capacity(
    costs: Mapping[int, float], size: int, available_tokens: int
) -> int:
    """Return the length that fits ``size`` at the lowest cost per token, counting at most ``available_tokens``."""
    return min(
        (cost / min(length, available_tokens), length)
        for length, cost in costs.items()
        if length >= size
    )[1]
