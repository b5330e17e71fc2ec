"""Exact Jaccard similarity self-join on word shingles, with documents grouped into connected components.

1. Prefix filtering: order shingles by document frequency. The rarest shingle shared by two similar sets
   falls in a short prefix of both, so a set is pruned if no other text contains any of its prefix shingles.
2. Collapse identical texts into one set. The same applies to similar texts of equal size that differ only in
   unique shingles (``twins``), such as a template with a serial number. Neither case is expanded into pairs.
3. Label each shared shingle by one of the texts containing it. Assign each set to the bucket (``pool``) of every
   label in its prefix, which co-locates it with all its matches. A pair is counted only in its first common bucket.
4. Split large buckets into blocks, and join each *tile* (pair of blocks) independently with ``overlap_join``.
   A tile emits one row per linked set rather than one per pair.
5. Positional filtering: the later a label appears in a prefix, the fewer shingles remain to overlap. This gives an
   upper bound (``reach``) on the size of a matching set, which prunes most tiles when only components are needed.

Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postveil.functions.arrays import empty_array
from postveil.llm.census import Features, SharedFeatures, map_shards_with_feature_counts
from postveil.llm.documents import (
    attach,
    document_key_columns,
    apply_preserving_columns,
    checkpoint_and_release,
    text_bytes,
)
from postveil.llm.overlap_join import (
    component_roots,
    min_overlap,
    count_overlaps,
    similar_pairs,
)
from postveil.llm.vectors import (
    combine_hashes,
    flatten_binary_column,
    flatten_list_column,
    hash_words,
    to_list_array,
    mix64,
    parent_indices,
    ranges,
    runs,
    iter_sorted_groups,
)
from postveil.operators.graph import connected_components
from postveil.operators.joins import lookup_join
from postveil.session import get_shuffle_partitions

_DIGEST_BYTES = 16
# A set is replicated once per leading block in its bucket, so use larger blocks when all blocks are leading.
_BLOCK_SETS, _PIVOT_BLOCK_SETS = 160, 64
_BLOCK_SHINGLES = 500_000
_TILE = ("pool", "low", "high")
_TILES_PER_BATCH = 256
_SETS = "digest binary, n_shingles bigint, shingles array<bigint>, pools array<int>, reaches array<bigint>"


def similarity_groups(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    count_links: bool = True,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id``, ``is_representative`` and, if ``count_links`` is set, ``n_links``.

    Text is split on ASCII whitespace, and only ASCII letters are lowercased. A text shorter than one shingle
    becomes a single shingle. Two rows are linked if the Jaccard similarity of their shingle sets is at least
    ``threshold``, which includes duplicate rows. Rows with null text or no words are never linked.

    ``component_id`` is the smallest ``doc_id`` in the row's connected component, and is null only if all ids
    in the component are null. The row with that id and its exact duplicates are marked as representatives.
    If the id has several texts, ties are broken by digest.

    ``n_links`` is the number of other rows linked to a row. It requires an all-pairs comparison within each
    near-duplicate group, distributed across many tasks. Without it, each set is compared with a few pivots, and
    only sets that remain disconnected but could still match are compared with the rest.
    Texts are never truncated, other columns are preserved, and empty input returns an empty DataFrame.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must lie in (0, 1], and shingle_words be at least 1"
        )
    ratio = Fraction(threshold).limit_denominator()
    doc_id = F.col("doc_id").cast("bigint")
    texts = _distinct_texts(docs, ratio, shingle_words)
    linked = lookup_join(
        texts.select("digest", "twins"),
        _link_sets(_distinct_sets(texts), ratio, count_links),
        "twins",
    )
    has_words = F.col("n_shingles") > 0
    n_links = F.when(
        has_words, F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1
    ).otherwise(0)
    results = linked.select(
        "digest",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        (F.col("first.digest") == F.col("digest")).alias("is_representative"),
        *([n_links.alias("n_links")] if count_links else []),
    )
    return (
        attach(docs, results, _digest(text_bytes()))
        .withColumn(
            "component_id", F.when(has_words, F.col("component_id")).otherwise(doc_id)
        )
        .withColumn(
            "is_representative",
            F.col("is_representative") & doc_id.eqNullSafe(F.col("component_id")),
        )
    )


def deduplicate_similar(
    docs: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Return one representative row per ``similarity_groups`` component, with the columns of ``docs``.

    Ties between rows with the same id and text are broken by sorting on the other columns cast to a string.
    """

    def select_representatives(texts: DataFrame) -> DataFrame:
        representatives = similarity_groups(
            texts, threshold, shingle_words, count_links=False
        ).filter("is_representative")
        if texts.groupBy(*document_key_columns()).count().filter("count > 1").isEmpty():
            return representatives
        dedup_window = Window.partitionBy(*document_key_columns()).orderBy(
            F.col("others").cast("string")
        )
        return representatives.withColumn(
            "number", F.row_number().over(dedup_window)
        ).filter("number = 1")

    return apply_preserving_columns(docs, select_representatives)


def _digest(content: Column) -> Column:
    return F.unhex(F.substring(F.sha2(content, 256), 1, 2 * _DIGEST_BYTES))


def _distinct_texts(
    docs: DataFrame, threshold: Fraction, shingle_words: int
) -> DataFrame:
    """Return each distinct text's shingle set, row count (``copies``), ``first`` row and grouping key (``twins``)."""
    digest = _digest(text_bytes()).alias("digest")
    extract = partial(_extract_shingles, width=shingle_words)
    describe = partial(_describe_sets, threshold=threshold)
    sets = map_shards_with_feature_counts(
        docs.select(digest, text_bytes().alias("data")),
        ["digest"],
        extract,
        describe,
        _SETS,
    )
    text_stats = docs.groupBy(digest).agg(
        F.min(F.col("doc_id").cast("bigint")).alias("doc_id"),
        F.count("*").alias("copies"),
    )

    size = F.col("n_shingles")
    n_shared = F.size("shingles").cast("bigint")
    is_collapsible = (
        n_shared * threshold.denominator >= (2 * size - n_shared) * threshold.numerator
    )
    group_key = F.concat(
        F.lit(b"twins"), _digest(F.to_json(F.struct("n_shingles", "shingles")))
    )
    new_columns = {
        "twins": F.when((size > 0) & is_collapsible, group_key).otherwise(
            F.col("digest")
        ),
        "first": F.struct(F.isnull("doc_id"), "doc_id", "digest"),
    }
    return checkpoint_and_release(
        sets.hint("merge").join(text_stats, "digest").withColumns(new_columns)
    )


def _distinct_sets(texts: DataFrame) -> DataFrame:
    """Collapse texts with the same ``twins`` key into one row with a unique ``node`` id."""
    set_columns = [
        F.any_value(name).alias(name)
        for name in ("n_shingles", "shingles", "pools", "reaches")
    ]
    sets = texts.groupBy("twins").agg(
        F.min("first").alias("first"), F.sum("copies").alias("copies"), *set_columns
    )
    return checkpoint_and_release(
        sets.withColumn("node", F.monotonically_increasing_id())
    )


def _link_sets(sets: DataFrame, threshold: Fraction, count_links: bool) -> DataFrame:
    """Annotate each set with its component's ``first`` row and, optionally, its ``n_links`` to rows of other sets."""
    assignments = _assign_pools(sets, threshold)
    linked = sets.drop("shingles", "pools", "reaches")
    if count_links:
        links = _join_tiles(sets, assignments, F.lit(True), _BLOCK_SETS, threshold)
        components = connected_components(links.select("node", "root"))
        linked = linked.join(
            links.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left"
        )
    else:
        components = _components_by_pivots(sets, assignments, threshold)
    linked = _with_component(linked, components)
    representatives = linked.groupBy("component").agg(F.min("first").alias("first"))
    return checkpoint_and_release(
        lookup_join(linked.drop("first"), representatives, "component")
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return checkpoint_and_release(
        df.join(components, "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
    )


def _extract_shingles(shard: pa.Table, width: int) -> Features:
    """Extract the distinct shingles of each text, labelled with a prefix of the text's digest."""
    texts = (
        shard["data"].cast(pa.large_binary()).combine_chunks().view(pa.large_string())
    )
    word_hashes, n_words = hash_words(pc.ascii_split_whitespace(pc.ascii_lower(texts)))
    padded_lengths = np.maximum(n_words, width)
    starts = padded_lengths.cumsum() - padded_lengths
    padded = np.zeros(padded_lengths.sum(), np.uint64)
    padded[ranges(starts, n_words)] = word_hashes
    counts = np.where(n_words > 0, padded_lengths - width + 1, 0)
    hashes = mix64(combine_hashes(padded, width)[ranges(starts, counts)])
    rows = parent_indices(counts)
    for end, count in zip(counts.cumsum().data, counts.data):
        hashes[end - count : end].sort()
    distinct, _ = runs(rows, hashes)
    labels = flatten_binary_column(pc.binary_slice(shard["digest"], 0, 4))[0].view(
        "<i4"
    )
    return Features(hashes[distinct], rows[distinct], labels[rows[distinct]])


def _describe_sets(
    shard: pa.Table, shingles: Features, shared: SharedFeatures, threshold: Fraction
) -> pa.Table:
    """Return each set's size and, if it can have a match, its shared shingles (rarest first), buckets and size bounds."""
    sizes = np.bincount(shingles.rows, minlength=len(shard))
    rows = shingles.rows[shared.index]
    hashes = shingles.hashes[shared.index].view(np.int64)
    n_shared = np.bincount(rows, minlength=len(shard))
    prefix_lengths = n_shared - min_overlap(sizes, threshold) + 1
    lengths = np.where(prefix_lengths > 0, n_shared, 0)
    order = np.flatnonzero(lengths[rows])
    order = order[
        np.lexsort(
            (hashes[order], shared.labels[order], shared.counts[order], rows[order])
        )
    ]
    positions = ranges(0, lengths)
    in_prefix = positions < prefix_lengths.repeat(lengths)
    prefixes = order[in_prefix]
    buckets, first_indices = np.unique(
        rows[prefixes] << 32 | shared.labels[prefixes].view(np.uint32),
        return_index=True,
    )
    set_indices = buckets >> 32
    n_remaining = n_shared[set_indices] - positions[in_prefix][first_indices]
    n_buckets = np.bincount(set_indices, minlength=len(shard))
    size_bounds = (
        n_remaining * threshold.denominator // threshold.numerator
        + n_remaining
        - sizes[set_indices]
    )
    return pa.table(
        {
            "digest": shard["digest"],
            "n_shingles": sizes,
            "shingles": to_list_array(hashes[order], lengths),
            "pools": to_list_array(buckets.astype(np.int32), n_buckets),
            "reaches": to_list_array(size_bounds, n_buckets),
        }
    )


def _assign_pools(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return (pool, node, n_shingles, reach) assignments whose bucket contains another set of similar size.

    Similar sets fall in the same or adjacent size bands. This length filter avoids replicating a long
    compilation to the bucket of every short text it quotes.
    """
    band = F.floor(F.log(1.001 / threshold, "n_shingles"))
    assignments = sets.select(
        "node",
        "n_shingles",
        F.inline(F.arrays_zip("pools", "reaches")).alias("pool", "reach"),
    )
    adjacent_bands = assignments.select(
        "pool", F.explode(F.sequence(band - 1, band + 1)).alias("band")
    )
    candidate_bands = (
        adjacent_bands.groupBy(F.struct("pool", "band").alias("place"))
        .count()
        .filter("count > 1")
        .drop("count")
    )
    keyed = assignments.withColumn("place", F.struct("pool", band.alias("band")))
    return checkpoint_and_release(
        lookup_join(keyed, candidate_bands, "place", "semi").drop("place")
    )


def _n_blocks(condition: Column, sets_per_block: int) -> Column:
    """Return an aggregate expression for the number of blocks needed by the sets matching ``condition``."""
    n_shingles = F.sum(F.when(condition, F.col("n_shingles")).otherwise(0))
    n_sets = F.count_if(condition)
    return F.least(
        F.ceil(F.greatest(n_sets / sets_per_block, n_shingles / _BLOCK_SHINGLES)),
        n_sets,
    )


def _components_by_pivots(
    sets: DataFrame, assignments: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return (node, component), skipping comparisons between sets in large buckets that are known to be connected.

    Each bucket is first joined with a single block of pivot sets. Any link that could still merge components has an
    endpoint outside the bucket's largest component, and only one endpoint of each is joined with the rest.

    Similar sets satisfy each other's size bound in the bucket of their rarest shared shingle. That is not
    necessarily their first common bucket, so here a pair is counted in every bucket where it is compared.
    """
    sets = sets.withColumn("pools", empty_array("int"))

    def find_links(candidates: DataFrame, leads: Column) -> DataFrame:
        return _join_tiles(
            sets, candidates, leads, _PIVOT_BLOCK_SETS, threshold
        ).select("node", "root")

    assignments = _with_pivots(_filter_by_size_bound(assignments))
    components = connected_components(find_links(assignments, F.col("is_pivot")))
    large_buckets = assignments.filter("n_blocks > 1")
    if large_buckets.isEmpty():
        return components
    links = find_links(
        _with_probe_flag(_with_component(large_buckets, components)), F.col("is_open")
    )
    return (
        components if links.isEmpty() else connected_components(components.union(links))
    )


def _is_indexed() -> Column:
    """Check whether a set is within its own size bound, which holds for the smaller set of any candidate pair."""
    return F.col("reach") >= F.col("n_shingles")


def _filter_by_size_bound(assignments: DataFrame) -> DataFrame:
    """Keep assignments whose size bound is at least the size of the smallest indexed set in their bucket."""
    min_sizes = (
        assignments.filter(_is_indexed())
        .groupBy("pool")
        .agg(F.min("n_shingles").alias("smallest"))
    )
    return checkpoint_and_release(
        lookup_join(assignments, min_sizes, "pool", "inner")
        .filter("reach >= smallest")
        .drop("smallest")
    )


def _with_pivots(assignments: DataFrame) -> DataFrame:
    """Add ``n_blocks`` and ``is_pivot``. Pivots are a hash sample plus likely hubs: sets with the largest size bounds."""
    buckets = assignments.groupBy("pool").agg(
        _n_blocks(F.lit(True), _PIVOT_BLOCK_SETS).alias("n_blocks")
    )
    rank_key = F.struct("reach", "node")
    ranked = assignments.withColumn(
        "rank", F.row_number().over(Window.partitionBy("pool").orderBy(rank_key.desc()))
    )
    hub_cutoffs = (
        ranked.filter(F.col("rank") <= _PIVOT_BLOCK_SETS // 4 + 1)
        .groupBy("pool")
        .agg(F.min(rank_key).alias("last_hub"))
    )
    is_pivot = (F.pmod(F.xxhash64("node"), 2 * F.col("n_blocks") - 1) == 0) | (
        rank_key >= F.col("last_hub")
    )
    return checkpoint_and_release(
        lookup_join(assignments, buckets.join(hub_cutoffs, "pool"), "pool").withColumn(
            "is_pivot", is_pivot
        )
    )


def _with_probe_flag(assignments: DataFrame) -> DataFrame:
    """Add ``is_open``, flagging an endpoint of every candidate link not contained in a bucket's largest component.

    The outside endpoint is flagged, unless it can only match indexed sets smaller than ``usual_size``. Those fill at
    most one block and are flagged instead, so one truncated copy does not turn all its candidates into probes.
    """
    largest_components = (
        assignments.groupBy("pool", "component")
        .count()
        .groupBy("pool")
        .agg(
            F.max_by("component", F.struct("count", "component")).alias("largest"),
            F.count("*").alias("n_components"),
        )
    )
    n_smaller = F.sum("count").over(
        Window.partitionBy("pool").orderBy("n_shingles")
    ) - F.col("count")
    sizes = (
        assignments.filter(_is_indexed())
        .groupBy("pool", "n_shingles")
        .count()
        .withColumn("n_smaller", n_smaller)
    )
    smallest_sizes = sizes.filter(F.col("n_smaller") <= _PIVOT_BLOCK_SETS).groupBy(
        "pool"
    )
    buckets = checkpoint_and_release(
        largest_components.join(
            smallest_sizes.agg(F.max("n_shingles").alias("usual_size")), "pool"
        ).filter("n_components > 1")
    )
    is_outside_probe = (F.col("component") != F.col("largest")) & (
        _is_indexed() | (F.col("reach") >= F.col("usual_size"))
    )
    is_small_indexed = _is_indexed() & (F.col("n_shingles") < F.col("usual_size"))
    return checkpoint_and_release(
        lookup_join(assignments, buckets, "pool", "inner").withColumn(
            "is_open", is_outside_probe | is_small_indexed
        )
    )


def _join_tiles(
    sets: DataFrame,
    assignments: DataFrame,
    leads: Column,
    sets_per_block: int,
    threshold: Fraction,
) -> DataFrame:
    """Join the sets matching ``leads`` with all sets in their bucket, returning (node, root, n_links) rows per tile."""

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links = (
            _link_tile(tile, threshold) for tile in iter_sorted_groups(batches, *_TILE)
        )
        return map(pa.concat_batches, batched(links, _TILES_PER_BATCH))

    # Number each bucket's tiles in row-major upper-triangular order, and assign them to partitions round-robin.
    n_partitions = get_shuffle_partitions(sets.sparkSession)
    partition_id = F.expr(
        f"int(pmod(pool + low * n_blocks - low * (low + 1) DIV 2 + high, {n_partitions}))"
    )
    tiled = (
        sets.filter(F.size("shingles") > 0)
        .select("node", "copies", "n_shingles", "shingles", "pools")
        .join(_in_blocks(assignments, leads, sets_per_block).hint("merge"), "node")
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("n_partners") - 1)))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .repartitionById(n_partitions, partition_id)
        .sortWithinPartitions(*_TILE, "node")
    )
    return checkpoint_and_release(
        tiled.mapInArrow(join_partition, "node bigint, root bigint, n_links bigint")
    )


def _in_blocks(assignments: DataFrame, leads: Column, sets_per_block: int) -> DataFrame:
    """Assign sets to blocks, returning (node, pool, block, n_blocks, n_partners).

    Leading blocks are numbered first and pair with every block. Other blocks pair only with leading blocks.
    """
    block_counts = assignments.groupBy("pool").agg(
        _n_blocks(leads, sets_per_block).alias("n_leading"),
        _n_blocks(~leads, sets_per_block).alias("n_other"),
    )
    n_leading = F.col("n_leading")
    n_blocks = F.col("n_leading") + F.col("n_other")
    block_hash = F.xxhash64("node", "pool")
    return lookup_join(
        assignments, block_counts.filter(n_leading > 0), "pool", "inner"
    ).select(
        "node",
        "pool",
        F.when(leads, F.pmod(block_hash, n_leading))
        .otherwise(n_leading + F.pmod(block_hash, "n_other"))
        .alias("block"),
        n_blocks.alias("n_blocks"),
        F.when(leads, n_blocks).otherwise(n_leading).alias("n_partners"),
    )


def _link_tile(tile: pa.Table, threshold: Fraction) -> pa.RecordBatch:
    """Return each linked set's root (the smallest connected node in this tile) and its number of linked rows."""
    nodes, copies, sizes, blocks = (
        tile[name].to_numpy() for name in ("node", "copies", "n_shingles", "block")
    )
    sides = nodes if tile["low"][0] == tile["high"][0] else blocks
    left, right = similar_pairs(
        *flatten_list_column(tile["shingles"]), sizes, sides[:, None] < sides, threshold
    )

    buckets, n_buckets = flatten_list_column(tile["pools"])
    is_earlier = buckets < tile["pool"][0].as_py()
    n_earlier = np.bincount(parent_indices(n_buckets)[is_earlier], minlength=len(tile))
    is_first_common_bucket = (
        count_overlaps(buckets[is_earlier], n_earlier, left, right) == 0
    )
    left = left[is_first_common_bucket]
    right = right[is_first_common_bucket]

    n_links = np.bincount(
        np.append(left, right), copies[np.append(right, left)], len(tile)
    ).astype(np.int64)
    roots = nodes[component_roots(len(tile), left, right)]
    return pa.record_batch({"node": nodes, "root": roots, "n_links": n_links}).filter(
        n_links > 0
    )
