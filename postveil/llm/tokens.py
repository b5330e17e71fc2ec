"""Token counting and encoding with a byte-level BPE vocabulary from a ``.tiktoken`` rank file."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame

from postveil.llm.documents import document_key_columns, text_bytes
from postveil.llm.vectors import split_batches
from postveil.operators.frames import repartition_if_small

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern that these vocabularies apply before BPE merges.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The tokenizer takes quadratic time or fails on very long words, so long texts are encoded in chunks. Chunks end
# before a space that starts a word, which preserves tokenization; only longer runs without one are split by length.
_PART_LENGTH = 1 << 14
_PART = re.compile(rf"(?s).{{1,{_PART_LENGTH}}}(?= \S|\Z)|.{{{_PART_LENGTH}}}")
_MAX_VOCABULARY_BYTES = 64 << 20
_BATCH_BYTES = 2 << 20


def count_tokens(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Return (doc_id, text_key, n_tokens) per row. Counts include one end-of-text token, even for null texts.

    ``vocabulary`` is a local file path and defaults to ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``.
    """
    ranks = _broadcast_vocabulary(docs, vocabulary)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks.value)
        for batch in split_batches(batches, "data", _BATCH_BYTES):
            counts = [
                len(_encode(data, encoding)) + 1 for data in batch["data"].to_pylist()
            ]
            yield batch.drop_columns("data").append_column(
                "n_tokens", pa.array(counts, pa.int64())
            )

    return _texts(docs).mapInArrow(
        count_partition, "doc_id bigint, text_key bigint, n_tokens bigint"
    )


def encode_tokens(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Return (doc_id, text_key, tokens) per row. The end-of-text token uses the first id after the vocabulary."""
    ranks = _broadcast_vocabulary(docs, vocabulary)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks.value)
        for batch in split_batches(batches, "data", _BATCH_BYTES):
            tokens = [
                [*_encode(data, encoding), encoding.n_vocab]
                for data in batch["data"].to_pylist()
            ]
            yield batch.drop_columns("data").append_column(
                "tokens", pa.array(tokens, pa.list_(pa.int32()))
            )

    return _texts(docs).mapInArrow(
        encode_partition, "doc_id bigint, text_key bigint, tokens array<int>"
    )


def load_encoding(rank_file: bytes) -> tiktoken.Encoding:
    """Build a tokenizer from the contents of a rank file."""
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, rank_file.splitlines())
    }
    return tiktoken.Encoding(
        "ranks", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _broadcast_vocabulary(docs: DataFrame, vocabulary: str | None) -> Broadcast[bytes]:
    if not vocabulary and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"pass a vocabulary, or set TOKENIZER_DIR to the folder that holds {DEFAULT_VOCABULARY}"
        )
    path = Path(vocabulary or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    if path.stat().st_size > _MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large to be a vocabulary")
    return docs.sparkSession.sparkContext.broadcast(path.read_bytes())


def _texts(docs: DataFrame) -> DataFrame:
    return repartition_if_small(
        docs.select(*document_key_columns(), text_bytes().alias("data"))
    )


def _encode(data: bytes, encoding: tiktoken.Encoding) -> list[int]:
    return list(
        chain.from_iterable(
            map(encoding.encode_ordinary, _PART.findall(data.decode(errors="replace")))
        )
    )
