"""SimHash over sliding word windows and multi-index hashing for Hamming search, in native Spark expressions."""

from __future__ import annotations

from collections.abc import Collection
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCKS, BLOCK_BITS = 4, 16


def window_fingerprints(
    texts: DataFrame, widths: Collection[int], stride: int
) -> DataFrame:
    """Add (at, width, fingerprint), with one row for each odd width and every ``stride``-th position in ``words``.

    A fingerprint is the bitwise majority of the word hashes in its window. Positions past the end of the
    text are padded with hash 0. All 64 bits are counted at once: column ``digit<n>`` holds the n-th
    binary digit of every count, and each projection adds two words using bit-sliced adders. Wider
    windows reuse the counts of narrower ones, and everything stays in generated code.
    """
    hashes = F.concat(
        F.transform("words", lambda word: F.xxhash64(word)),
        F.expr(f"array_repeat(0L, {max(widths)})"),
    )
    starts = F.expr(f"sequence(0, greatest(size(words) - {min(widths)}, 0), {stride})")
    bit_counts = texts.withColumn("hashes", hashes).withColumn("at", F.explode(starts))
    bit_counts, passthrough_cols = (
        bit_counts.withColumn("digit0", F.expr("hashes[at]")),
        bit_counts.columns,
    )
    for width in range(1, max(widths) + 1, 2):
        if width > 1:
            bit_counts = bit_counts.selectExpr(
                *passthrough_cols, *_add_two_words_sql(width)
            )
        if width in widths:
            bit_counts = bit_counts.selectExpr(
                "*", f"{_majority_bits_sql(width)} AS of{width}"
            )
            passthrough_cols = [*passthrough_cols, f"of{width}"]
    stack_args = ", ".join(f"{width}, of{width}" for width in sorted(widths))
    return bit_counts.selectExpr(
        *texts.columns,
        "at",
        f"stack({len(widths)}, {stack_args}) AS (width, fingerprint)",
    )


def with_block_keys(windows: DataFrame, radius: int = 0) -> DataFrame:
    """Add ``block_key``, with one row per fingerprint block, tagged with the block index and window width.

    Two fingerprints within Hamming distance ``radius`` differ in at most ``radius // BLOCKS`` bits of some
    block (Norouzi, Punjani and Fleet, 2012). Passing ``radius`` for one side of a join adds all such
    variants of its blocks, so an equi-join on the key finds every pair within that distance.
    """
    block = f"shiftrightunsigned(fingerprint, block * {BLOCK_BITS}) & {(1 << BLOCK_BITS) - 1}"
    tag = f"shiftleft(width * {BLOCKS} + block, {BLOCK_BITS})"
    keyed_df = windows.withColumn("block", F.explode(F.lit(list(range(BLOCKS)))))
    keyed_df = keyed_df.withColumn("block_key", F.expr(f"{tag} | ({block})")).drop(
        "block"
    )
    if radius < BLOCKS:
        return keyed_df
    variants = keyed_df.withColumn("flips", F.explode(F.lit(flip_masks(radius))))
    return variants.withColumn("block_key", F.expr("block_key ^ flips")).drop("flips")


def flip_masks(radius: int) -> list[int]:
    """Return every XOR mask by which the closest block of two fingerprints within ``radius`` can differ."""
    bit_sets = (
        bits
        for n in range(radius // BLOCKS + 1)
        for bits in combinations(range(BLOCK_BITS), n)
    )
    return [sum(1 << bit for bit in bits) for bits in bit_sets]


def _add_two_words_sql(width: int) -> list[str]:
    """Build SQL for the count digits after adding the two words that extend the window to ``width``.

    The word and carry expressions are inlined at every use. Spark extracts these common subexpressions
    into separate methods, which keeps its main loop under the JVM's method size limit for compilation.
    """
    a = f"hashes[at + {width - 2}]"
    b = f"hashes[at + {width - 1}]"
    digits, carry = [f"digit0 ^ ({a} ^ {b})"], f"(({a} & {b}) | (digit0 & ({a} ^ {b})))"
    for i in range(1, (width - 2).bit_length()):
        digits.append(f"digit{i} ^ {carry}")
        carry = f"(digit{i} & {carry})"
    return [
        f"{digit} AS digit{i}"
        for i, digit in enumerate([*digits, carry][: width.bit_length()])
    ]


def _majority_bits_sql(width: int) -> str:
    """Build SQL for the bits whose count is at least half of ``width``, comparing least significant digits first."""
    majority = "-1L"
    for i in range(width.bit_length()):
        majority = f"(digit{i} {'&' if (width + 1) // 2 >> i & 1 else '|'} {majority})"
    return majority
