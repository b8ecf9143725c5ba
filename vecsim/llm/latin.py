"""Tokenizer word patterns compiled for Latin-1 text, where Python's own ``re`` can run them quickly."""

from __future__ import annotations

import re

import regex

CLASSES = {name: "".join(map(re.escape, regex.findall(name, "".join(map(chr, range(256))))))
           for name in (r"\p{L}", r"\p{N}", r"\s", r"\S")}


def latin_pattern(pattern: str) -> re.Pattern:
    r"""``pattern`` with ``\p{L}``, ``\p{N}``, ``\s`` and ``\S`` spelled out as their Latin-1 members."""
    def spelled(match: re.Match) -> str:
        found = match[0]
        if not found.startswith("["):
            return f"[{CLASSES[found]}]"
        return re.sub(r"\\p\{[LN]\}|\\[sS]", lambda m: CLASSES[m[0]], found)

    return re.compile(re.sub(r"\[[^\]]*\]|\\p\{[LN]\}|\\[sS]", spelled, pattern))


def is_latin(text: str) -> bool:
    """Whether the text lies within Latin-1, and so is in composed form already."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True
