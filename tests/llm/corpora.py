"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None]

SYLLABLES = "ka lo mi ne su ta ri vo pe da é ñu 日 ß gor bel".split()
# Names that operators use for intermediate columns, plus two that need quoting.
CONFLICTING_COLUMNS = "data text_key digest start end node count number position chunk words hashes rank _hash _salt a.b `odd`".split()


def random_text(
    rng: random.Random, n_words: int, syllables: list[str] = SYLLABLES
) -> str:
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def edited(rng: random.Random, text: str, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` words replaced at random."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = random_text(rng, 1)
    return " ".join(words)


def make_edge_case_corpus(seed: int = 0) -> list[Document]:
    """Build a corpus of exact and near duplicates, shared passages, nulls, repeated rows and IDs, and a long text."""
    rng = random.Random(seed)
    base = random_text(rng, 120)
    passage = random_text(rng, 60)
    line = random_text(rng, 12)
    long_text = random_text(rng, 20_000)
    texts = [
        base,
        base,
        base.upper(),
        *(edited(rng, base, n_edits) for n_edits in (1, 2, 3, 4, 6, 30)),
    ]
    texts += [
        f"{random_text(rng, 40)} {passage} {random_text(rng, 40)}" for _ in range(4)
    ]
    texts += [f"{line}\n{random_text(rng, rng.randint(0, 30))}" for _ in range(12)]
    texts += [
        None,
        None,
        "",
        " \t\n",
        "one",
        "ONE",
        "two words",
        "ab" * 200,
        "ba" * 150,
        "\x00" * 70,
        "\x00" * 60,
    ]
    texts += [
        long_text,
        long_text[50_000:51_000],
        "😀" * 40 + "é",
        "😁" + "😀" * 40 + "è",
        *(random_text(rng, 50) for _ in range(5)),
    ]
    rng.shuffle(texts)
    rows: list[Document] = [(3 * index - 20, text) for index, text in enumerate(texts)]
    duplicate_row = (1000, random_text(rng, 40))
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (1000, passage),
        (None, base),
        (None, random_text(rng, 30)),
        (None, None),
    ]


def make_docs_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id bigint, text string")


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS)
    )


def conflicting_columns_preserved(rows: list) -> bool:
    return bool(rows) and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS
    )


def bag(rows: Iterable, *columns: str) -> Counter:
    """Return rows as a multiset for order-independent comparisons, restricted to ``columns`` if given."""
    values = ([row[name] for name in columns] if columns else row for row in rows)
    return Counter(tuple(map(_to_hashable, row)) for row in values)


def _to_hashable(value: object) -> object:
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value
