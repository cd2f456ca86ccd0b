"""Derive Boolean trigram queries that every text matching a regular expression must satisfy.

The derivation follows Cox, "Regular Expression Matching with a Trigram Index" (2012), using the standard library's
regex parse tree. A trigram is three bytes of UTF-8 with A-Z lowercased, so a query is valid whether or not the
regex is case-insensitive.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser

MAX_ALTERNATIVES = 64
MAX_CLASS_SIZE = 8


@dataclass(frozen=True)
class AllOf:
    """Conjunction (AND) of subqueries. An empty conjunction matches any text."""

    parts: frozenset["Query"]


@dataclass(frozen=True)
class AnyOf:
    """Disjunction (OR) of subqueries."""

    parts: frozenset["Query"]


Query = bytes | AllOf | AnyOf
ANY_TEXT = AllOf(frozenset())


def trigram_query(pattern: str) -> Query:
    """Return the trigram query for a pattern compiled with `re.ASCII`, or `ANY_TEXT` if no trigram is required."""
    return _analyze_sequence(_parser.parse(pattern, re.ASCII))[1]


def trigrams_of(query: Query) -> set[bytes]:
    """Return all trigrams referenced by the query."""
    return (
        {query}
        if isinstance(query, bytes)
        else set().union(*map(trigrams_of, query.parts))
    )


def _all_of(parts: Iterable[Query]) -> Query:
    parts = frozenset(parts) - {ANY_TEXT}
    return next(iter(parts)) if len(parts) == 1 else AllOf(parts)


def _any_of(parts: Iterable[Query]) -> Query:
    parts = frozenset(parts)
    if ANY_TEXT in parts:
        return ANY_TEXT
    return next(iter(parts)) if len(parts) == 1 else AnyOf(parts)


def _contains_any_query(strings: set[bytes]) -> Query:
    minimal_strings = [
        string
        for string in strings
        if not any(other != string and other in string for other in strings)
    ]
    return _any_of(
        _all_of(string[i : i + 3] for i in range(len(string) - 2))
        for string in minimal_strings
    )


def _analyze_sequence(nodes: Iterable[tuple]) -> tuple[set[bytes] | None, Query]:
    """Return all strings the concatenated nodes can match (None if too many) and the trigram query they imply."""
    run_strings, is_exact, conditions = {b""}, True, []
    for opcode, argument in nodes:
        strings, condition = _analyze_node(opcode.name, argument)
        if strings is None or len(run_strings) * len(strings) > MAX_ALTERNATIVES:
            conditions += [_contains_any_query(run_strings), condition]
            run_strings, is_exact = strings or {b""}, False
        else:
            run_strings = {
                prefix + suffix for prefix in run_strings for suffix in strings
            }
    return run_strings if is_exact else None, _all_of(
        [*conditions, _contains_any_query(run_strings)]
    )


def _analyze_node(opcode: str, argument) -> tuple[set[bytes] | None, Query]:
    match opcode, argument:
        case "LITERAL", code:
            return {_to_lowercase_bytes(code)}, ANY_TEXT
        case "IN", members:
            return _expand_character_class(members), ANY_TEXT
        case "AT" | "ASSERT" | "ASSERT_NOT", _:
            return {b""}, ANY_TEXT
        case "SUBPATTERN", (_, added_flags, _, nodes) if not added_flags & re.UNICODE:
            return _analyze_sequence(nodes)
        case "BRANCH", (_, branches):
            strings, conditions = zip(*map(_analyze_sequence, branches))
            return None if None in strings else set().union(*strings), _any_of(
                conditions
            )
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT", (
            min_repeats,
            max_repeats,
            nodes,
        ):
            if (min_repeats, max_repeats) == (0, 1):
                strings, _ = _analyze_sequence(nodes)
                return strings and strings | {b""}, ANY_TEXT
            strings, condition = _analyze_sequence([*nodes] * min(min_repeats, 3))
            return strings if min_repeats == max_repeats <= 3 else None, condition
    return None, ANY_TEXT


def _expand_character_class(members: list[tuple]) -> set[bytes] | None:
    codes = []
    for opcode, argument in members:
        if opcode.name == "LITERAL":
            codes.append(argument)
        elif opcode.name == "RANGE" and argument[1] - argument[0] < MAX_CLASS_SIZE:
            codes.extend(range(argument[0], argument[1] + 1))
        else:
            return None
    return (
        set(map(_to_lowercase_bytes, codes)) if len(codes) <= MAX_CLASS_SIZE else None
    )


def _to_lowercase_bytes(code: int) -> bytes:
    return chr(code).encode(errors="surrogatepass").lower()
