"""Byte-level BPE vocabularies, and cutting texts where no token can cross."""

from __future__ import annotations

import json
import re

# The words that byte-level BPE tokenizers of this family merge within.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_SPACE_BEFORE_SPACE = re.compile(r" \s")
_SPACE_BEFORE_WORD = re.compile(r" (?=\S)")


def load(path: str) -> dict:
    """The tokenizer file; only byte-level BPE without text changes is accepted."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    before, model = spec.get("pre_tokenizer") or {}, spec["model"]
    if model["type"] != "BPE" or before.get("type") != "ByteLevel" or before.get("add_prefix_space") or spec.get("normalizer"):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return spec


def special_strings(spec: dict) -> list[str]:
    return [token["content"] for token in spec.get("added_tokens", [])]


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary file.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    other = iter(range(0x100, 0x200))
    return [chr(b) if b in own else chr(next(other)) for b in range(256)]


def cut_at_spaces(text: str) -> list[str]:
    """Cut before each space that a non-space follows, and drop those spaces.

    Such a space always begins a word of its own, so the first part and every
    later part with its space put back can be tokenized alone: their tokens
    joined are those of the whole text.  Texts with special strings are the
    caller's to cut first.
    """
    if _SPACE_BEFORE_SPACE.search(text):
        return _SPACE_BEFORE_WORD.split(text)
    return text.split(" ")
