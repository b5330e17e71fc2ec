"""Tests for lexicons, custom recognizers, the full registry and Python models. All data is synthetic."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from postveil.functions import recognizers
from postveil.functions.findings import Recognizer
from postveil.functions.registry import CONTEXT_BOOST, REGISTRY, REGISTRY_TYPES
from postveil.operators import lexicon
from postveil.operators.custom_recognizers import load_recognizers
from postveil.operators.detection import FullRegistry, TypeFilteredFinder, list_findings
from postveil.operators.python_detector import PythonDetector
from postveil.operators.redaction import (
    Policy,
    redact_column,
    redact_fields,
    with_full_registry,
)
from postveil.queries.text import (
    detect_pii,
    detect_pii_full_registry,
    redact_support_messages,
)
from tests import plain
from tests.builders import (
    row_multiset,
    collect_by_seq,
    track_evaluations,
    make_df,
    records,
    make_texts_df,
)

RECOGNIZERS_SCHEMA = "recognizer_id bigint, entity_type string, pattern string, ignore_case boolean, score double"
LONG_NAME = "Long " * 15
NAMES = (
    "Velm",
    "New Velm",
    "New",
    "Velm (Old)",
    "St. Velm",
    "'t Velm",
    "Velm 😀",
    "Вельм",
    "a\\E$|b",
    " Velm ",
)


def gazetteer(spark, names):
    return make_df(spark, "name string", [(name,) for name in names])


@pytest.mark.parametrize(
    ("most_compiled", "kind"), [(100, Recognizer), (3, lexicon.JoinedLexicon)]
)
def test_compiled_and_joined_lexicons_match_reference(
    spark, monkeypatch, as_if_large, most_compiled, kind
):
    monkeypatch.setattr(lexicon, "MOST_COMPILED_NAMES", most_compiled)
    names = {*NAMES, LONG_NAME + "One", LONG_NAME + "Two"}
    finder = lexicon.lexicon_finder(
        gazetteer(spark, [*names, "Velm", None, "", "  "]), "LOCATION"
    )
    assert isinstance(finder, kind)
    rng = random.Random(3)
    fragments = [
        *sorted(names),
        LONG_NAME,
        " ",
        " ",
        " ",
        "\n",
        "ian",
        "_",
        "𝐀",
        "😀",
        "velm",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(1500)]
    findings_df = list_findings(make_texts_df(spark, [*texts, None]), [finder]).select(
        "seq", "start_pos", "end_pos"
    )
    assert row_multiset(findings_df) == row_multiset(
        (seq, *span)
        for seq, text in enumerate(texts)
        for span in plain.find_names(text, names)
    )


@pytest.mark.parametrize("longest_compiled", [500, 128])
def test_finds_long_first_words_when_row_key_is_null_or_missing(
    spark, monkeypatch, longest_compiled
):
    monkeypatch.setattr(lexicon, "LONGEST_COMPILED_NAME", longest_compiled)
    names = [
        "Paris",
        *(
            f"{'L' * length}{suffix}"
            for length in (64, 65, 200)
            for suffix in ("", " Bay")
        ),
    ]
    finder = lexicon.lexicon_finder(gazetteer(spark, names), "LOCATION")
    assert isinstance(finder, lexicon.JoinedLexicon) == (longest_compiled == 128)
    texts_df = make_df(
        spark,
        "seq int, text string",
        [(None, f"in {name}.") for name in [*names, "L" * 66]],
    )
    for df in (texts_df, texts_df.drop("seq")):
        masked_df = redact_column(df, Policy([finder])).select("text")
        assert row_multiset(masked_df) == row_multiset(
            [("in <LOCATION>.",)] * len(names) + [(f"in {'L' * 66}.",)]
        )


def test_finds_names_with_slot_collisions_in_single_pass(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(lexicon, "_MOST_SLOTS", 2, raising=False)
    text_col, eval_count = track_evaluations(spark, "text", "string")
    finder = lexicon.known_names_finder(
        gazetteer(spark, ["Ann Lee", "Ann Lee Ray", "Bob Ray", "Cy de Vries"])
    )
    texts_df = make_texts_df(spark, ["Bob Lee, Ann Lee Ray & Cy de Vries", "", None])
    monkeypatch.setattr(
        lexicon, "attach_lookup", lambda df, keys, lookup_df, output_col: lookup_df
    )
    [(_, findings)] = finder.attach(texts_df, F.array(text_col), "found").collect()
    assert [(finding.start_pos, finding.matched) for finding in findings] == [
        (9, "Ann Lee Ray"),
        (23, "Cy de Vries"),
    ]
    assert eval_count.value == 3


def test_empty_gazetteer_produces_no_findings(spark):
    finder = lexicon.lexicon_finder(gazetteer(spark, [None, " "]), "LOCATION")
    assert list_findings(make_texts_df(spark, ["Velm", " ", ""]), [finder]).isEmpty()


def test_masks_only_multiword_known_names_at_every_nesting_level(spark):
    finder = lexicon.known_names_finder(
        gazetteer(spark, ["Ann Lee", "Ann", None]), gazetteer(spark, ["Bob Ray"])
    )
    records_df = records(
        spark, {"text": "Ann met Ann Lee", "quoted_status": {"text": "Bob Ray!"}}, {}
    )
    masked_df = redact_fields(records_df, Policy([finder]))
    assert masked_df.columns == records_df.columns
    assert row_multiset(masked_df.select("text", "quoted_status.text")) == row_multiset(
        [("Ann met <PERSON>", "<PERSON>!"), (None, None)]
    )


def test_reports_invalid_recognizers_and_loads_valid_ones(spark, caplog):
    recognizers_df = make_df(
        spark,
        RECOGNIZERS_SCHEMA,
        [
            (1, "TICKET", r"\bT-(?P<n>[[:digit:]]+)\b", None, None),
            (2, "CODE", "[A[&]é", False, 0.5),
            (3, "EMPTY", "x*", False, 1.0),
            (4, "BROKEN", "(x", False, 1.0),
            (5, "UNBALANCED", "a)(b", False, 1.0),
            (6, None, "x", False, 1.0),
            (7, "MISSING", None, False, 1.0),
        ],
    )
    load_result = load_recognizers(recognizers_df)
    assert sorted(load_result.problems) == [3, 4, 5, 6, 7]
    assert "recognizer 4 is not used" in caplog.text
    findings_df = list_findings(
        make_texts_df(spark, ["ét-12é xT-3 [é aé AÉ &é"]), load_result.usable
    )
    assert row_multiset(
        findings_df.select("entity_type", "matched", "score")
    ) == row_multiset(
        [("TICKET", "t-12", 1.0), ("CODE", "[é", 0.5), ("CODE", "&é", 0.5)]
    )


def test_perl_regex_syntax_unsupported_by_java_matches_as_in_python(spark):
    patterns = [
        r"(?P<d>\d)x(?P=d)",
        r"ID(?#c)\d+",
        r"tok{\w+}",
        r"(?P<a_b>z){2}y{,2}",
        r"{\d{2,}}",
        r"q[{\b]",
    ]
    recognizers_df = make_df(
        spark,
        RECOGNIZERS_SCHEMA,
        [(n, str(n), pattern, False, None) for n, pattern in enumerate(patterns)],
    )
    text = "1x2 3x3 ID42 tok{abc} zzyyy {1} {123} q{ q\b"
    findings_df = list_findings(
        make_texts_df(spark, [text]), load_recognizers(recognizers_df).usable
    ).select("entity_type", "matched")
    expected = [
        (str(n), match[0])
        for n, pattern in enumerate(patterns)
        for match in re.finditer(pattern, text)
    ]
    assert row_multiset(findings_df) == row_multiset(expected)


def test_valid_but_unsupported_pattern_raises(spark):
    with pytest.raises(NotImplementedError, match="recognizer 7"):
        load_recognizers(
            make_df(
                spark, RECOGNIZERS_SCHEMA, [(7, "CODE", r"(<)?\d(?(1)>)", None, None)]
            )
        )


def test_recognizer_count_is_not_limited(spark):
    recognizers_df = make_df(
        spark,
        RECOGNIZERS_SCHEMA,
        [(n, f"T{n}", f"#{n};", None, None) for n in range(1001)],
    )
    masked_df = redact_column(
        make_texts_df(spark, ["#0; #1000; #1001;"]),
        Policy(load_recognizers(recognizers_df).usable),
    )
    assert collect_by_seq(masked_df, "text") == ["<T0> <T1000> #1001;"]


def test_registry_detects_each_format_and_rejects_invalid_values(spark):
    # Use only sample numbers and reserved ranges.
    positive_cases = [
        ("PHONE_NUMBER", "+44 20 7946 0958"),
        ("PHONE_NUMBER", "+49 (0)30 23125 000"),
        ("PHONE_NUMBER", "0033 1 99 00 12 34"),
        ("PHONE_NUMBER", "020 7946 0958"),
        ("PHONE_NUMBER", "2125550100"),
        ("URL", "shop.example.org/a"),
        ("URL", "made-up.it"),
        ("URL", "MADE-UP.ME"),
        ("IP_ADDRESS", "192.0.2.1"),
        ("IP_ADDRESS", "2001:db8::1"),
        ("IBAN_CODE", "GB82 WEST 1234 5698 7654 32"),
        ("BANK_ACCOUNT", "000123456789"),
        ("US_ROUTING_NUMBER", "123456780"),
        ("CRYPTO_WALLET", "0x" + "ab" * 20),
        ("US_SSN", "123-45-6789"),
        ("US_ITIN", "900-70-0000"),
        ("PASSPORT_NUMBER", "X12345678"),
        ("UK_NHS_NUMBER", "999 999 9999"),
        ("UK_NINO", "AB 12 34 56 C"),
        ("ES_NIF", "12345678Z"),
    ]
    negative_cases = [
        ("IP_ADDRESS", "192.0.2.256"),
        ("IBAN_CODE", "GB83 WEST 1234 5698 7654 32"),
        ("US_ROUTING_NUMBER", "123456781"),
        ("US_SSN", "666-45-6789"),
        ("UK_NHS_NUMBER", "999 999 9998"),
        ("ES_NIF", "12345678A"),
        ("URL", "ann@example.org"),
        ("PHONE_NUMBER", "9999 0123 4567 8901"),
    ]
    cases = positive_cases + negative_cases
    findings = list_findings(
        make_texts_df(spark, [f"so {value}, yes" for _, value in cases]), REGISTRY
    ).collect()
    assert sorted(
        (row.entity_type, row.matched)
        for row in findings
        if row.entity_type == cases[row.seq][0]
    ) == sorted(positive_cases)


def test_full_registry_masks_by_length_and_context_and_cleans_bare_domains(spark):
    expected = {
        "BE68 5390 0754 7034 EUR 50": "<IBAN_CODE> EUR 50",
        "ES91 2100 0418 4502 0005 1332 BIC X": "<IBAN_CODE> BIC X",
        "passport 000333446, order 000859075 to my bank": "passport <PASSPORT_NUMBER>, order 000859075 to my bank",
        "SSN 900-12-3456; part 900-12-3456": "SSN <US_SSN>; part 900-12-3456",
        "(a.example's b.test/c?d).": f"({plain.clean_url('a.example')}'s {plain.clean_url('b.test/c?d')}).",
        "https://a.example/b;c#d, notes.txt": f"{plain.clean_url('https://a.example/b;c#d')}, notes.txt",
    }
    masked_df = redact_column(
        make_texts_df(spark, expected), with_full_registry(Policy([]), REGISTRY_TYPES)
    )
    assert collect_by_seq(masked_df, "text") == list(expected.values())


def test_support_message_redaction_masks_pii_but_keeps_order_numbers(
    spark, data_dir, table_rows
):
    original_text = "\0".join(
        row["text"] or "" for row in table_rows("support_messages")
    )
    masked_text = "\0".join(
        row.text or "" for row in redact_support_messages(spark, data_dir).collect()
    )

    def unmasked_ratio(prefix_pattern):
        number_pattern = re.compile(
            rf"(?i)\b(?:{prefix_pattern}):? [A-Z]{{0,2}}\d[\d -]{{7}}"
        )
        return len(number_pattern.findall(masked_text)) / len(
            number_pattern.findall(original_text)
        )

    assert (
        unmasked_ratio("passport|passport number is|account|account number is|ssn is")
        < 0.03
    )
    assert unmasked_ratio("order|invoice|parcel") > 0.97


def test_context_words_raise_or_lower_score(spark):
    texts_df = make_texts_df(
        spark, [f"{prefix} 000123456789" for prefix in ("order", "my Bank:", "banker")]
    )
    scores = collect_by_seq(list_findings(texts_df, [FullRegistry()]), "score")
    assert scores == pytest.approx([0.05 / 2, 0.05 + CONTEXT_BOOST, 0.05])
    masked_texts = collect_by_seq(
        redact_column(texts_df, Policy([FullRegistry(least_score=0.3)])), "text"
    )
    assert masked_texts == [
        "order 000123456789",
        "my Bank: <BANK_ACCOUNT>",
        "banker 000123456789",
    ]


def test_registry_covers_built_in_findings_on_test_tables(spark, data_dir):
    registry_findings = detect_pii_full_registry(spark, data_dir).collect()
    covered_positions = {
        (row.seq, row.entity_type, pos)
        for row in registry_findings
        for pos in range(row.start_pos, row.end_pos)
    }
    built_in_findings = (
        detect_pii(spark, data_dir).filter("entity_type != 'LOCATION'").collect()
    )
    assert all(
        (row.seq, row.entity_type, row.start_pos) in covered_positions
        for row in built_in_findings
    )
    assert all(0 < row.score <= 1 for row in registry_findings)


def test_python_model_loads_once_per_task_and_combines_with_recognizers(spark):
    load_count = spark.sparkContext.accumulator(0)

    def load_model():
        load_count.add(1)

        def predict_spans(text):
            return [
                ("PET" if match[0] == "Rex" else "PERSON", *match.span(), 0.9)
                for match in re.finditer("Ann|Rex", text)
            ]

        return lambda batch: map(predict_spans, batch)

    policy = Policy(
        [
            recognizers.MENTION,
            TypeFilteredFinder(PythonDetector(load_model), ["PERSON"]),
        ]
    )
    masked_df = redact_column(
        make_texts_df(spark, ["😀 Ann, Rex and @Anna", None, "", "Ann"]), policy
    )
    assert collect_by_seq(masked_df, "text") == [
        "😀 <PERSON>, Rex and <MENTION>",
        None,
        "",
        "<PERSON>",
    ]
    assert load_count.value == 1
