"""Tokenizing texts through the segments that recur in them.

Tokenizers first split a text by a pattern and encode each match by itself,
so no token crosses certain places, such as a single space between two
words. Texts are cut there, and what a segment encodes to is remembered:
each task works out a segment once and looks up its repeats. The memory is
bounded; when it is full, what was learned last goes.
"""

from __future__ import annotations

import functools
import json
import re
from array import array
from collections.abc import Callable, Iterable
from itertools import chain, islice

import numpy as np
import regex

from staylens.llm import bpe
from staylens.llm.buffers import kept_between_tasks

REMEMBERED = 250_000
LONGEST_REMEMBERED = 64

# Letters with contractions, numbers, punctuation, and white space that leaves its last character to a following word.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_UNEVEN_SPACE = re.compile(r" (?:\s|(?<=\s ))")  # starts with the space itself, which the search can jump to
_LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def make_room(memory: dict) -> None:
    """Forget the newer half of a full memory: common segments are met first."""
    if len(memory) > REMEMBERED:
        for segment in list(islice(reversed(memory), len(memory) // 2)):
            del memory[segment]


class WordMemory(dict):
    """What each word encodes to, worked out when it is first asked for."""

    def __init__(self, solve: Callable[[bytes], bytes]):
        super().__init__()
        self.solve = solve

    def __missing__(self, word: bytes) -> bytes:
        found = self.solve(word)
        if len(word) <= LONGEST_REMEMBERED:
            self[word] = found
        return found


class SegmentMemory(dict):
    """What each segment encodes to, as far as it is known."""

    def __init__(self, solve: Callable[[list], Iterable]):
        super().__init__()
        self.solve = solve

    def learn(self, texts: list[list]) -> None:
        """Make sure that every segment of ``texts`` is known until the next call."""
        make_room(self)
        new = list(set(chain.from_iterable(texts)).difference(self))
        self.update(zip(new, self.solve(new)))
        self.passing = [s for s in new if len(s) > LONGEST_REMEMBERED]

    def forget_long(self) -> None:
        for segment in self.passing:
            del self[segment]


def spaced_segments(text: str) -> list:
    """Segments of a text for patterns in which a lone space belongs to the word after it.

    The first one comes as a 1-tuple: it has no space before it, the others have.
    """
    uneven = text[:1].isspace() or text[-1:].isspace() or _UNEVEN_SPACE.search(text)
    parts = _LONE_SPACE.split(text) if uneven else text.split(" ")
    parts[0] = (parts[0],)
    return parts


def segment_text(segment) -> str:
    return segment[0] if isinstance(segment, tuple) else " " + segment


def encode_distinct(groups: list[list[str]], known: dict, encode: Callable[[list[str]], list]) -> list[list]:
    """``encode`` applied once to each distinct piece that ``known`` lacks, and given back per group."""
    pieces = set(chain.from_iterable(groups))
    new = list(pieces.difference(known))
    found = {p: known[p] for p in pieces if p in known}
    found.update(zip(new, encode(new)))
    return [list(map(found.__getitem__, group)) for group in groups]


@functools.lru_cache(maxsize=2)
def rank_memory(content: bytes, pattern: str = SPLIT_PATTERN) -> SegmentMemory:
    """Ids of segments, as little-endian 32-bit integers, by the ranks in ``content``."""
    encoder, first, ranks = bpe.rank_encoder(content)
    find = regex.compile(pattern).findall
    whole = {}
    for token, rank in ranks.items():
        try:
            whole[token.decode()] = rank.to_bytes(4, "little")
        except UnicodeDecodeError:
            continue  # part of a character, never a whole piece

    def merge(pieces: list[str]) -> list[bytes]:
        ids, counts = encoder.encode_texts(pieces, first)
        data, ends = ids.astype("<u4").tobytes(), (4 * np.cumsum(counts)).tolist()
        return [data[a:b] for a, b in zip([0, *ends], ends)]

    def solve(segments: list) -> list[bytes]:
        return [b"".join(ids) for ids in encode_distinct([find(segment_text(s)) for s in segments], whole, merge)]

    return SegmentMemory(solve)


@kept_between_tasks
def word_memory(content: bytes) -> WordMemory:
    """Ids of words (bytes between white space) for a tokenizer file that drops white space.

    The file's normalizer, split pattern, merges and special tokens are those of
    the library that reads it.
    """
    from tokenizers import Tokenizer

    library, spec = Tokenizer.from_str(content.decode()), json.loads(content)
    normalize, merge = library.normalizer.normalize_str, library.model.tokenize
    find = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
    special = {t["content"]: np.uint32(t["id"]).tobytes() for t in spec["added_tokens"]}
    cut = re.compile("(" + "|".join(map(re.escape, special)) + ")")
    byte_characters = dict(enumerate(bpe.byte_characters()))

    def piece_ids(piece: str) -> bytes:
        if not (piece.isascii() and piece.isprintable()):
            piece = piece.encode().decode("latin-1").translate(byte_characters)
        return array("I", [t.id for t in merge(piece)]).tobytes()

    def word_ids(word: bytes) -> bytes:
        text = word.decode()
        if text.isascii() and text.isalpha():
            return piece_ids(text.lower())
        if "<" not in text:
            return b"".join(map(piece_ids, find(text.lower() if text.isascii() else normalize(text))))
        parts = cut.split(text)
        return b"".join(special[p] if i % 2 else b"".join(map(piece_ids, find(normalize(p)))) for i, p in enumerate(parts) if p)

    return WordMemory(word_ids)
