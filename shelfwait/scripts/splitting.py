"""Split a SQL script into statements, leaving the parsing of each statement to Spark."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

TOKEN_PATTERN = re.compile(
    r"""
      r'[^']*' | r"[^"]*" | '(?:\\.|[^'\\])*' | "(?:\\.|[^"\\])*" | `[^`]*`
    | --(?:\\\n|[^\r\n])* | /\*(?!\+) | \w+ | .
    """,
    re.VERBOSE | re.DOTALL | re.IGNORECASE,
)
COMMENT_DELIMITER_PATTERN = re.compile(r"/\*|\*/")

BLOCK_START_PATTERN = re.compile(r"\bbegin\b|(?<!\bend )\bcase\b")
BLOCK_END_PATTERN = re.compile(r"\bend\b(?! (?:if|while|loop|repeat|for)\b)")


class Statement(NamedTuple):
    """A statement's starting ``line``, ``text`` without comments, and identifiers and keywords."""

    line: int
    text: str
    words: frozenset[str]


def split_statements(script: str) -> list[Statement]:
    """Split on semicolons outside comments, quotes and ``BEGIN ... END``; drop empty statements."""
    statements, tokens, line, start_line = [], [], 1, 1
    for token in _tokenize(script):
        is_comment = token.startswith(("--", "/*"))
        if token == ";" and not _is_open_block(tokens):
            statements.append(_build_statement(start_line, tokens))
            tokens = []
        elif tokens:
            tokens.append(" " if is_comment else token)
        elif not is_comment and not token.isspace():
            tokens, start_line = [token], line
        line += token.count("\n")
    return [
        stmt
        for stmt in (*statements, _build_statement(start_line, tokens))
        if stmt.text
    ]


def _tokenize(script: str) -> Iterator[str]:
    start = 0
    while token := TOKEN_PATTERN.match(script, start):
        end = _find_comment_end(script, start) if token.group() == "/*" else token.end()
        yield script[start:end]
        start = end


def _find_comment_end(script: str, start: int) -> int:
    """Return the end offset of the block comment at ``start``, allowing for nested comments."""
    depth = 0
    for delimiter in COMMENT_DELIMITER_PATTERN.finditer(script, start):
        depth += 1 if delimiter.group() == "/*" else -1
        if not depth:
            return delimiter.end()
    line = script.count("\n", 0, start) + 1
    raise ValueError(f"the comment on line {line} never ends")


def _is_open_block(tokens: list[str]) -> bool:
    if not tokens or tokens[0].lower() != "begin":
        return False
    normalized = " ".join(
        token.lower() for token in tokens if token.isalpha() or token == ";"
    )
    return len(BLOCK_START_PATTERN.findall(normalized)) > len(
        BLOCK_END_PATTERN.findall(normalized)
    )


def _build_statement(line: int, tokens: list[str]) -> Statement:
    words = (token.strip("`").lower() for token in tokens)
    return Statement(
        line, "".join(tokens).strip(), frozenset(filter(str.isidentifier, words))
    )
