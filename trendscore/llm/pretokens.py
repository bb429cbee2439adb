"""Splitting text into the pieces that byte-level BPE merges separately."""

from __future__ import annotations

import os
import re

import regex

# The published split pattern of this family of vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_split_any = regex.compile(SPLIT_PATTERN).findall

# The same pattern for texts of characters below U+0250, whose classes can be spelled out;
# the standard engine is then three times as fast.
_LETTERS, _NUMBERS, _SPACES = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼-¾", r"\t-\r \x85\xa0"
_split_latin = re.compile(
    rf" ?(?:[{_LETTERS}]+|[{_NUMBERS}]+)|'(?:[stmd]|re|ve|ll)| ?[^{_SPACES}{_LETTERS}{_NUMBERS}]+"
    rf"|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]+"
).findall
_beyond_latin = re.compile("[^\0-ɏ]").search


def split(text: str) -> list[str]:
    """The pre-tokens of a text, in order; joined they are the text again."""
    return _split_any(text) if _beyond_latin(text) else _split_latin(text)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file, by default in the folder named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_file(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()
