"""Slow, record-at-a-time Python reference implementation used to verify the Spark results."""

from __future__ import annotations

import ast
import hmac
import json
import re
from collections.abc import Callable, Collection, Iterator

import regex
from pyspark.sql import types

from postveil.queries.common_sql import PATTERNS
from tests.builders import KEY

ENTITY_FIELDS = ("entities", "extended_entities")
EMBEDDED_POST_FIELDS = ("retweeted_status", "quoted_status")

_COMPILED_PATTERNS = {
    entity_type: (
        regex.compile(pattern)
        if entity_type == "MENTION"
        else re.compile(pattern, re.ASCII)
    )
    for entity_type, pattern in PATTERNS.items()
}
_WORD_CHAR = regex.compile(r"[\p{L}\p{N}_]")


def pseudonym(name: str | None, key: str = KEY) -> str | None:
    return (
        None
        if name is None
        else hmac.new(key.encode(), name.encode(), "sha256").hexdigest()[:32]
    )


def get_stored_pseudonyms(entries: list[dict]) -> dict[str, str]:
    sorted_entries = sorted(entries, key=lambda entry: entry["entry_no"])
    return {
        entry["name"]: entry["pseudonym"]
        for entry in sorted_entries
        if entry["name"] is not None
    }


def get_place_names(gazetteer: list[dict]) -> frozenset[str]:
    return frozenset(
        place["name"] for place in gazetteer if (place["name"] or "").strip(" ")
    )


def passes_luhn(number: str) -> bool:
    digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(digits)
        )
        % 10
        == 0
    )


def find_names(
    text: str, names: Collection[str], max_length: int = 200
) -> Iterator[tuple[int, int]]:
    boundaries = [
        index for index, char in enumerate(text) if not _WORD_CHAR.match(char)
    ]
    valid_ends, last_end = {*boundaries, len(text)}, 0
    for start in (0, *(index + 1 for index in boundaries)):
        candidate_ends = range(start + 1, min(start + max_length, len(text)) + 1)
        match_ends = [
            end
            for end in candidate_ends
            if end in valid_ends and text[start:end] in names
        ]
        if match_ends and start >= last_end:
            last_end = max(match_ends)
            yield start, last_end


def detect_entities(
    text: str | None, places: Collection[str]
) -> list[tuple[str, int, int]]:
    findings = [("LOCATION", *span) for span in find_names(text or "", places)]
    for entity_type, pattern in _COMPILED_PATTERNS.items():
        matches = pattern.finditer(text or "")
        findings += [
            (entity_type, *match.span())
            for match in matches
            if entity_type != "CREDIT_CARD" or passes_luhn(match[0])
        ]
    return findings


def clean_url(url: str) -> str:
    rest, _, fragment = re.sub(r"\A[A-Za-z][A-Za-z0-9+.-]*:", "", url).partition("#")
    rest, _, query = rest.partition("?")
    netloc = ""
    if rest.startswith("//"):
        netloc = rest[2:].partition("/")[0]
        rest = rest[2 + len(netloc) :]
    parent_path, slash, last_segment = rest.rpartition("/")
    last_segment, _, params = last_segment.partition(";")
    return " ".join(
        [
            "cleaned_url:",
            netloc,
            parent_path + slash + last_segment,
            params,
            query,
            fragment,
        ]
    )


def clean_urls(text: str) -> str:
    return _COMPILED_PATTERNS["URL"].sub(lambda url: clean_url(url[0]), text)


def mask_by_position(text: str, places: Collection[str]) -> str:
    result, last_end = "", 0
    for entity_type, start, end in sorted(
        detect_entities(text, places), key=lambda span: (span[1], -span[2], span[0])
    ):
        if entity_type != "URL":
            if start >= last_end:
                result += f"{text[last_end:start]}<{entity_type}>"
            last_end = max(last_end, end)
    return clean_urls(result + text[last_end:])


def mask_by_string(text: str, places: Collection[str]) -> str:
    type_by_match: dict[str, str] = {}
    for entity_type, start, end in sorted(
        detect_entities(text, places),
        key=lambda span: (span[1] - span[2], span[1], span[0]),
    ):
        if entity_type != "URL":
            type_by_match.setdefault(text[start:end], entity_type)
    for matched_text, entity_type in type_by_match.items():
        text = text.replace(matched_text, f"<{entity_type}>")
    return clean_urls(text)


def strict_json(text: str, **hooks):
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    return json.loads(text, parse_constant=reject_constant, **hooks)


def parse_line(line: str) -> tuple[str, dict | None]:
    line = line.strip(" \t\n\r\f\v")
    if not line:
        return "blank", None
    for status, parse in (("json", strict_json), ("recovered", ast.literal_eval)):
        try:
            value = parse(line)
        except (ValueError, SyntaxError, TypeError):
            continue
        json_types = (dict, list, str, int, float, type(None))
        if isinstance(value, dict) and all(
            isinstance(node, json_types) for _, node in walk_fields(value)
        ):
            return status, value
    return "rejected", None


def walk_fields(value, path: tuple[str, ...] = ()) -> Iterator[tuple[str, object]]:
    yield ".".join(path), value
    if isinstance(value, dict):
        for key, member in value.items():
            yield from walk_fields(member, (*path, str(key)))
    elif isinstance(value, list):
        for element in value:
            yield from walk_fields(element, path)


def iter_posts(post: dict, path: str = "$") -> Iterator[tuple[str, dict]]:
    yield path, post
    for key in EMBEDDED_POST_FIELDS:
        if isinstance(post.get(key), dict):
            yield from iter_posts(post[key], f"{path}.{key}")


def is_int64(value) -> bool:
    return type(value) is int and -(2**63) <= value < 2**63


def bad_field(post: dict) -> str | None:
    def is_object(value, *string_fields: str) -> bool:
        return value is None or (
            type(value) is dict
            and all(isinstance(value.get(field), str | None) for field in string_fields)
        )

    def is_object_list(value, *string_fields: str) -> bool:
        return value is None or (
            type(value) is list
            and all(is_object(element, *string_fields) for element in value)
        )

    def is_valid_field(key: str, value) -> bool:
        if key in ENTITY_FIELDS:
            return (
                is_object(value)
                and is_object_list(value.get("urls"), "url", "expanded_url")
                and is_object_list(value.get("user_mentions"), "name", "screen_name")
            )
        if key in EMBEDDED_POST_FIELDS:
            return is_object(value) and bad_field(value) is None
        type_checks = {
            "id": is_int64(value),
            "text": type(value) is str,
            "user": is_object(value, "name", "screen_name"),
        }
        return type_checks.get(key, True)

    return min(
        (
            key
            for key, value in post.items()
            if value is not None and not is_valid_field(key, value)
        ),
        default=None,
    )


def conform_to_schema(value, data_type: types.DataType):
    match data_type, value:
        case types.StructType(), dict():
            return {
                field.name: conform_to_schema(value.get(field.name), field.dataType)
                for field in data_type
            }
        case types.ArrayType(), list():
            return [
                conform_to_schema(element, data_type.elementType) for element in value
            ]
        case (types.StringType(), str()) | (types.BooleanType(), bool()):
            return value
        case types.LongType(), _ if is_int64(value):
            return value
        case types.DoubleType(), _ if type(value) in (int, float):
            return float(value)
    return None


def merge_entity_fields(record: dict) -> dict:
    entity_lists = {
        name: items
        for field in ENTITY_FIELDS
        for name, items in (record.get(field) or {}).items()
        if items is not None
    }
    merged = {**(record.get(ENTITY_FIELDS[0]) or {}), **entity_lists}
    return {
        **{key: value for key, value in record.items() if key not in ENTITY_FIELDS},
        "new_full_entities": merged,
    }


def listed(post: dict, name: str) -> list[dict]:
    entity_lists = [
        (post.get(field) or {}).get(name) or []
        for field in (*ENTITY_FIELDS, "new_full_entities")
    ]
    return [
        element for items in entity_lists for element in items if element is not None
    ]


def get_post_users(post: dict) -> list[dict]:
    return [
        user
        for user in (post.get("user"), *listed(post, "user_mentions"))
        if user is not None
    ]


def deidentify(
    record: dict, mask: Callable[[str], str], stored_pseudonyms: dict[str, str]
) -> dict:
    result = json.loads(json.dumps(record))
    for _, post in iter_posts(result):
        text = post.get("text")
        if text is not None:
            for link in listed(post, "urls"):
                if link.get("url") and link.get("expanded_url") is not None:
                    text = text.replace(link["url"], link["expanded_url"])
            post["text"] = mask(text)
        for identity in get_post_users(post):
            name = identity.get("name")
            identity.update(
                dict.fromkeys(
                    ("name", "screen_name"),
                    stored_pseudonyms.get(name, pseudonym(name)),
                )
            )
    return result


def iter_post_rows(record: dict) -> Iterator[tuple]:
    """Yield (record id, path, text, author, mentions) for each post in a record."""
    for path, post in iter_posts(record):
        names = [
            mention["name"]
            for mention in listed(post, "user_mentions")
            if mention.get("name") is not None
        ]
        yield record.get("id"), path, post.get("text"), (post.get("user") or {}).get(
            "name"
        ), ",".join(names)


def parse_vault_pairs(files: list[dict]) -> list[tuple]:
    """Return (name, pseudonym, screen_name, file_name, is_current) for each pair in the JSON vault files."""
    pairs, current_aliases = {}, {}
    for file in sorted(files, key=lambda vault_file: vault_file["file_name"]):
        try:
            members = strict_json(file["body"], object_pairs_hook=tuple)
        except ValueError:
            continue
        for key, value in members if type(members) is tuple else ():
            if type(value) in (str, int):
                name, alias, screen_name = key, str(value), None
            elif type(value) is list and [type(element) for element in value] in (
                [str, str],
                [str, type(None)],
            ):
                name, alias, screen_name = value[0], key, value[1]
            else:
                continue
            pairs[name, alias], current_aliases[name] = (
                screen_name,
                file["file_name"],
            ), alias
    return [
        (name, alias, *last_seen, current_aliases[name] == alias)
        for (name, alias), last_seen in pairs.items()
    ]
