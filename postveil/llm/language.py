"""Compression-based language identification.

Each language has a Zstandard dictionary built from raw sample text. A text is compressed with every dictionary,
and the smallest output determines the predicted language. If the margin over the second best is too small, the
text is rejected as ambiguous: it is multilingual, in an unknown language, or not natural language.
Case, digits and ASCII punctuation carry little signal, so they are normalised away in both dictionaries and texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postveil.llm.documents import (
    checkpoint_and_release,
    temp_column_name,
    text_bytes,
    text_or_empty,
)
from postveil.llm.sampling import sample_rows
from postveil.operators.frames import repartition_if_small

UNDETERMINED = "und"
DICTIONARY_BYTES = 1 << 17

_LETTER = r"\p{L}"
_NON_LETTERS_TO_SPACES = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
_PASSAGE = ".{1,200}"
_MODEL_BYTES = 64 << 20
# Compress long texts in segments, or back-references would mostly point into the text instead of the dictionary.
_SEGMENT_BYTES = 4096
# Zstandard stores a block uncompressed unless it shrinks enough. This padding makes even short texts compressible.
_TAIL_PADDING = bytes(64)
_MIN_MATCH_LENGTH = 5
_PREDICTION_SCHEMA = "struct<lang_pred: string, score: double, rejected: boolean>"


def train_dictionaries(
    labelled: DataFrame,
    sample_documents: int = 1000,
    dictionary_bytes: int = DICTIONARY_BYTES,
) -> dict[str, bytes]:
    """Train a dictionary for each non-null ``lang`` that has at least one text containing a letter.

    Training uses a bounded sample: up to ``sample_documents`` texts per language are split into passages,
    which are deduplicated and concatenated in hash order up to ``dictionary_bytes``. With many languages,
    the size of each dictionary is reduced so that the total never exceeds 64 MB.
    """
    texts = labelled.select(
        "doc_id", F.col("lang").cast("string"), text_or_empty().alias("text")
    )
    valid_texts = texts.filter(F.isnotnull("lang") & F.col("text").rlike(_LETTER))
    sample = sample_rows(valid_texts, F.col("lang"), sample_documents)
    passage = F.explode(F.regexp_extract_all("text", F.lit(_PASSAGE), 0))
    passages = checkpoint_and_release(
        sample.select("lang", passage.alias("passage")).distinct()
    )
    max_bytes = min(
        dictionary_bytes,
        _MODEL_BYTES // max(passages.select("lang").distinct().count(), 1),
    )

    size = F.octet_length("passage") + 1
    offset = (
        F.sum(size).over(
            Window.partitionBy("lang").orderBy(F.xxhash64("passage"), "passage")
        )
        - size
    )
    selected = passages.withColumn("start", offset).filter(F.col("start") < max_bytes)
    content = F.array_join(
        F.sort_array(F.collect_list(F.struct("start", "passage")))["passage"], " "
    )
    dictionaries = selected.groupBy("lang").agg(
        F.substring(content.cast("binary"), 1, max_bytes)
    )
    return {
        lang: _normalise_text(dictionary)[:max_bytes]
        for lang, dictionary in sorted(dictionaries.collect())
    }


def identify_language(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = 0.01,
    level: int = 6,
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected``, computed from ``text`` alone and without a shuffle.

    ``score`` is the margin, from 0 to 1: the fraction of bytes the best dictionary saves over the next best
    option, which may be no dictionary. Texts scoring below ``min_margin`` are rejected but keep their top
    prediction. Ties are broken by language name. Null texts and texts without letters are labelled ``und``
    and rejected with score 0. If ``dictionaries`` is empty, all other texts are also labelled ``und``,
    but are not rejected because there is no evidence to reject them on.
    Texts are never truncated, other columns are preserved, and empty input returns an empty DataFrame.
    """
    if sum(map(len, dictionaries.values())) > _MODEL_BYTES:
        raise ValueError(f"the dictionaries may hold {_MODEL_BYTES} bytes together")
    model = docs.sparkSession.sparkContext.broadcast(dict(sorted(dictionaries.items())))

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        languages = list(model.value)
        compressors = [
            _build_compressor(dictionary, level)
            for dictionary in (*model.value.values(), b"")
        ]

        def predict(data: bytes | None) -> dict[str, object]:
            if data is None or not languages:
                return {
                    "lang_pred": UNDETERMINED,
                    "score": 0.0,
                    "rejected": data is None,
                }
            best_index, margin = _best_and_margin(_normalise_text(data), compressors)
            return {
                "lang_pred": languages[best_index],
                "score": margin,
                "rejected": margin < min_margin,
            }

        for texts in batches:
            yield pa.array([predict(text.as_py()) for text in texts])

    prediction_column = temp_column_name()
    predictions = repartition_if_small(docs).withColumn(
        prediction_column,
        predict_batches(F.when(text_or_empty().rlike(_LETTER), text_bytes())),
    )
    return predictions.withColumns(
        {
            name: F.col(prediction_column)[name]
            for name in ("lang_pred", "score", "rejected")
        }
    ).drop(prediction_column)


def _normalise_text(data: bytes) -> bytes:
    tokens = (
        data.decode(errors="ignore")
        .lower()
        .encode()
        .translate(_NON_LETTERS_TO_SPACES)
        .split()
    )
    return b" ".join([b"", *tokens, b""])


def _build_compressor(dictionary: bytes, level: int) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters.from_level(
        level,
        source_size=_SEGMENT_BYTES,
        dict_size=DICTIONARY_BYTES,
        min_match=_MIN_MATCH_LENGTH,
    )
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_dict.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(compression_params=params, dict_data=zstd_dict)


def _best_and_margin(
    data: bytes, compressors: Sequence[zstandard.ZstdCompressor]
) -> tuple[int, float]:
    """Return the index of the best compressor and its margin over the next best.

    The last compressor is the no-dictionary baseline, which affects the margin but is never selected.
    """
    segments = [
        data[offset : offset + _SEGMENT_BYTES] + _TAIL_PADDING
        for offset in range(0, len(data), _SEGMENT_BYTES)
    ]
    sizes = [
        sum(len(compressor.compress(segment)) for segment in segments)
        for compressor in compressors
    ]
    best_index = sizes.index(min(sizes[:-1]))
    best_size = sizes.pop(best_index)
    return best_index, max(1 - best_size / min(sizes), 0.0)
