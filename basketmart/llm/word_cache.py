"""Byte-level BPE of whole texts, with each distinct word encoded once per worker."""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable

import regex

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_WORDS = 1_000_000

_WORD_START = re.compile(r" (?=\S)")
_WIDE_SPACE = re.compile(r" \s")


def byte_names() -> list[str]:
    """A printable character for every byte: itself if printable, else the next one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class CachedEncoder:
    """Token ids of texts, as little-endian unsigned 32-bit integers.

    The split pattern always starts a new pre-token at a space that a visible
    character follows, and the space belongs to the word after it.  A text can
    therefore be cut there, and the ids of a word with its space be used again
    wherever it occurs.  ``encode_parts`` gives the ids of pre-tokens.  At most
    ``cached_words`` words are kept, about 200 bytes each.
    """

    def __init__(self, encode_parts: Callable[[list[str]], list[bytes]], cached_words: int = CACHED_WORDS):
        self._encode_parts = encode_parts
        self._cached_words = cached_words
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._known: dict[str, bytes] = {}

    def _parts(self, word: str) -> list[str]:
        if word[:1] == "\n":
            return self._split(word[1:])
        if word.isalpha():
            return [" " + word]
        if word[:-1].isalpha():
            return [" " + word[:-1], word[-1]]
        return self._split(" " + word)

    def _learn(self, words: set[str]) -> None:
        known = self._known
        split = [(word, self._parts(word)) for word in words]
        # After its space a pre-token is looked up as a word, but a line break there would name a first word.
        new = list({part for _, parts in split for part in parts if part[0] != " " or part[1:2] == "\n" or part[1:] not in known})
        ids = dict(zip(new, self._encode_parts(new)))
        known.update([(word, b"".join([ids.get(part) or known[part[1:]] for part in parts])) for word, parts in split])

    def __call__(self, text: str) -> bytes:
        words = _WORD_START.split(text) if _WIDE_SPACE.search(text) else text.split(" ")
        # No space stands before the first word; a line break marks it, which no other word starts with.
        words[0] = "\n" + words[0]
        known = self._known
        new = set(words).difference(known)
        if len(known) + len(new) > self._cached_words:
            known.clear()
            new = set(words)
        if new:
            self._learn(new)
        return b"".join(map(known.__getitem__, words))


def with_special_tokens(encode: Callable[[str], bytes], special: dict[str, int]) -> Callable[[str], bytes]:
    """``encode``, but a special token's own string in a text becomes its id, whatever stands around it."""
    ids = {token: array("I", [number]).tobytes() for token, number in special.items()}
    if not ids:
        return encode
    split = re.compile("(" + "|".join(map(re.escape, sorted(ids, key=len, reverse=True))) + ")").split

    def encode_all(text: str) -> bytes:
        if not any(token in text for token in ids):
            return encode(text)
        return b"".join(ids.get(part) or encode(part) for part in split(text))

    return encode_all


def special_tokens(definition: dict) -> dict[str, int]:
    """The special tokens of a ``tokenizers`` JSON definition that are found as plain strings."""
    added = definition.get("added_tokens") or []
    if any(token.get("lstrip") or token.get("rstrip") or token.get("single_word") for token in added):
        raise ValueError("special tokens that take in the space around them, or stand only as words, are not supported")
    return {token["content"]: token["id"] for token in added}
