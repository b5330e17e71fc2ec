"""Dictionary matching of names, such as places or people, in text.

Matching is literal and leftmost-longest, and a match must not be directly preceded or followed by a
letter, number or underscore. A small lexicon is compiled into a single regular expression, while a
lexicon of any size can be joined to the texts. Both strategies produce the same findings.
"""

from __future__ import annotations

import functools
import itertools
import os.path
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postveil.functions.arrays import cumulative_fold_sql
from postveil.functions.findings import FINDING, Recognizer
from postveil.functions.sql import let_expr, literal, let_sql
from postveil.functions.strings import (
    NOT_AFTER_WORD,
    NOT_BEFORE_WORD,
    WORD_CHAR,
    digest,
)
from postveil.operators.frames import unnest
from postveil.operators.joins import attach_lookup, lookup_join
from postveil.session import cut_lineage_and_observe, cut_lineage

MOST_COMPILED_NAMES = 20_000
LONGEST_COMPILED_NAME = 128

# Hash slot collisions only add candidates to look up. They never cause missed matches, whatever the slot count.
_SLOTS_PER_TOKEN, _MOST_SLOTS = 16, 1 << 18

# A name with no adjacent word character always spans whole tokens.
_TOKEN = f"{WORD_CHAR}++|(?s:.)"


@dataclass(frozen=True)
class JoinedLexicon:
    """Join-based detector for the distinct, non-empty values of ``names.name``, of any count or length.

    A hash index maps each first token to the token counts of the names starting with it. Only n-grams of those
    lengths are extracted there and looked up, so a common first name never fans out to every name containing it.
    """

    names: DataFrame
    entity_type: str

    def attach(self, df: DataFrame, texts: Column, output: str) -> DataFrame:
        """Add a map from the digest of each of a row's texts to its findings."""
        tokenized = df.select(F.explode(texts).alias("text")).select(
            digest("text").alias("digest"), _tokenize("text")
        )
        with_slots = tokenized.withColumn("slots", _lengths_by_slot(self.names))
        # Joining to a large lexicon samples the candidates first, which would otherwise tokenize every text twice.
        candidates = cut_lineage(unnest(with_slots, _candidate_names(), "digest"))
        matches_by_text = lookup_join(candidates, self.names, "name", "semi").groupBy(
            "digest"
        )
        findings = matches_by_text.agg(
            _leftmost_longest_matches(self.entity_type).alias("findings")
        )
        return attach_lookup(
            df, F.transform(texts, digest), cut_lineage(findings), output
        )

    def find(self, text: Column, findings_map: Column) -> Column:
        """Return the findings for one of the row's texts."""
        return findings_map[digest(text)]


def lexicon_finder(lexicon: DataFrame, entity_type: str) -> Recognizer | JoinedLexicon:
    """Build a detector for the ``name`` column of ``lexicon``, compiled to a regex if small enough.

    Null, empty and all-space names are ignored.
    """
    names = lexicon.select("name").filter(F.trim("name") != "")
    truncated = names.select(F.substring("name", 1, LONGEST_COMPILED_NAME + 1))
    head = [name for (name,) in truncated.take(MOST_COMPILED_NAMES + 1)]
    if len(head) > MOST_COMPILED_NAMES or any(
        len(name) > LONGEST_COMPILED_NAME for name in head
    ):
        return JoinedLexicon(names.distinct(), entity_type)
    return compile_names(head, entity_type)


def known_names_finder(*tables: DataFrame) -> JoinedLexicon:
    """Build a ``PERSON`` detector for the full names in the ``name`` column of ``tables``.

    Single-word names are excluded because they are often ordinary words. The lexicon grows with the data
    and is itself personal data, so it is always joined and never embedded in a query plan.
    """
    names = functools.reduce(
        DataFrame.union, [table.select("name") for table in tables]
    )
    full_names = names.filter(F.col("name").rlike(r"\p{L} \p{L}")).distinct()
    return JoinedLexicon(cut_lineage(full_names), "PERSON")


def compile_names(names: list[str], entity_type: str) -> Recognizer:
    """Compile non-empty name strings into a recognizer whose speed is largely independent of their count."""
    if not names:
        return Recognizer(entity_type, "(?!)")
    pattern = NOT_AFTER_WORD + _prefix_tree(sorted(set(names))) + NOT_BEFORE_WORD
    initials = sorted({ord(name[0]) for name in names if name[0].isascii()})
    first_chars = "".join(f"\\x{code:02x}" for code in initials) + r"\x80-\x{10ffff}"
    return Recognizer(entity_type, pattern, first=first_chars)


def _prefix_tree(names: list[str]) -> str:
    """Build a trie regex from sorted, distinct names. Longer names are tried first."""
    prefix = os.path.commonprefix(names)
    suffixes = [name[len(prefix) :] for name in names if name != prefix]
    if not suffixes:
        return re.escape(prefix)
    groups = itertools.groupby(suffixes, key=lambda suffix: suffix[0])
    branches = "|".join(_prefix_tree(list(group)) for _, group in groups)
    return f"{re.escape(prefix)}(?:{branches}){'?' if names[0] == prefix else ''}"


def _tokenize(column: str) -> Column:
    return F.regexp_extract_all(column, F.lit(_TOKEN), 0).alias("tokens")


def _lengths_by_slot(names: DataFrame) -> Column:
    """Build a bounded array in which each slot holds the token counts of names whose first token hashes to it."""
    entries = names.select(_tokenize("name")).selectExpr(
        "xxhash64(tokens[0]) AS first", "size(tokens) AS length"
    )
    entries, metrics = cut_lineage_and_observe(entries.distinct(), n=F.count("*"))
    n_slots = min(metrics["n"] * _SLOTS_PER_TOKEN + 1, _MOST_SLOTS)
    by_slot = entries.groupBy(F.pmod("first", F.lit(n_slots)).alias("id")).agg(
        F.collect_set("length").alias("lengths")
    )
    slots = names.sparkSession.range(n_slots).join(by_slot, "id", "left")
    return slots.agg(
        F.sort_array(F.collect_list(F.struct("id", "lengths")))["lengths"]
    ).scalar()


def _candidate_names() -> Column:
    """Return (start_pos, name) for each candidate n-gram of ``tokens``.

    A candidate has no adjacent word character, and its length is listed in its first token's slot.
    """
    lengths = "slots[int(pmod(xxhash64(get(tokens, i)), size(slots)))]"
    gap_length = let_sql(
        passed="coalesce(get(openers, k - 1), 0)",
        result="length(array_join(slice(tokens, passed + 1, i - passed), ''))",
    )
    has_word_boundaries = f"NOT concat_ws('', get(tokens, i - 1), get(tokens, i + n)) RLIKE {literal(WORD_CHAR)}"
    return let_expr(
        tokens=F.col("tokens"),
        slots=F.col("slots"),
        openers=f"filter(sequence(0, array_size(tokens)), i -> {lengths} IS NOT NULL)",
        gaps=f"transform(openers, (i, k) -> {gap_length})",
        starts=cumulative_fold_sql("gaps", "{0} + {1}"),
        result=f"""
            flatten(transform(openers, (i, k) -> transform(
                filter({lengths}, n -> i + n <= size(tokens) AND {has_word_boundaries}),
                n -> struct(starts[k + 1] AS start_pos, array_join(slice(tokens, i + 1, n), '') AS name))))""",
    )


def _leftmost_longest_matches(entity_type: str) -> Column:
    """Return an aggregate that reduces a text's (start_pos, name) matches to non-overlapping findings."""
    finding = f"struct({literal(entity_type)}, one.start_pos, one.start_pos + length(one.name), one.name, 1D)"
    return let_expr(
        names=F.sort_array(
            F.collect_set(F.struct("start_pos", -F.length("name"), "name"))
        ),
        result=f"""
            aggregate(names, cast(array() AS array<{FINDING}>), (taken, one) -> if(
                one.start_pos < try_element_at(taken, -1).end_pos,
                taken, array_append(taken, cast({finding} AS {FINDING}))))""",
    )
