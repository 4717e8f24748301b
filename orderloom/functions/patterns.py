"""Wildcard patterns: ``%`` matches any substring, ``_`` any character; ``[a-c]`` and ``[^a]`` are character classes."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.columns import ColumnOrName, as_column

_PATTERN_TOKEN = re.compile(r"\[[^\]]*\]?|.", re.DOTALL)
_SET_MEMBER = re.compile(r"(.)(?:-(.))?", re.DOTALL)
_NEVER_MATCH = "(?!)"


def is_blank(pattern: str | None) -> bool:
    """Return whether a search pattern is null, empty or all spaces, meaning that no filter applies."""
    return not (pattern or "").strip(" ")


def contains_pattern(
    text: ColumnOrName, pattern: str, is_lower_case: bool = False
) -> Column:
    """Return whether the pattern occurs anywhere in the text, ignoring case.

    All characters except wildcards are literal, including backslashes. A pattern with an unclosed or empty
    character class matches nothing. To test many patterns, lowercase the text once and set ``is_lower_case``.
    """
    lower_text = as_column(text) if is_lower_case else F.lower(as_column(text))
    pattern = pattern.lower()
    if not set(pattern) & set("%_["):
        return lower_text.contains(pattern)
    # Each segment between % wildcards has a fixed length, so its leftmost match is always optimal. Atomic
    # groups stop the regex engine from backtracking across segments, whatever the pattern.
    body = "".join(
        ")(?>.*?" if token == "%" else _token_to_regex(token)
        for token in _PATTERN_TOKEN.findall(pattern)
    )
    return lower_text.rlike(rf"(?s)\A(?>.*?{body})")


def _token_to_regex(token: str) -> str:
    if token == "_":
        return "."
    if not token.startswith("["):
        return _escape_char(token)
    negated = token.startswith("[^")
    members = token[2 if negated else 1 : -1]
    if not token.endswith("]") or not members:
        return _NEVER_MATCH
    bounds = [(low, high or low) for low, high in _SET_MEMBER.findall(members)]
    ranges = "".join(
        f"{_escape_char(low)}-{_escape_char(high)}"
        for low, high in bounds
        if low <= high
    )
    if not ranges:
        return "." if negated else _NEVER_MATCH
    return f"[^{ranges}]" if negated else f"[{ranges}]"


def _escape_char(character: str) -> str:
    return character if character.isalnum() else rf"\x{{{ord(character):x}}}"
