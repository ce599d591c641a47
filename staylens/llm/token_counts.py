"""Token counts without encoding most of the text.

Most words are a single token. Which vocabulary strings encode alone as one
token is proved once, before the texts are read, by merging every one of
them; pieces of a text that are among these count as one at sight. Only the
other pieces are merged, and only to see how many tokens are left.
"""

from __future__ import annotations

import functools
import re
from itertools import compress

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from staylens.llm import bpe
from staylens.llm.buffers import text_slices
from staylens.llm.rows import documents, with_missing_ids
from staylens.llm.segments import SPLIT_PATTERN, SegmentMemory, encode_distinct, segment_text, spaced_segments


def whole_tokens(content: bytes) -> list[str]:
    """The vocabulary strings of a byte-level tokenizer file that are one token when encoded alone."""
    encoder, first, _, spec = bpe.merge_encoder(content)
    value = {c: b for b, c in enumerate(bpe.byte_characters())}
    special = {t["content"] for t in spec["added_tokens"]}
    tokens = []
    for token in spec["model"]["vocab"].keys() - special:
        try:
            tokens.append(bytes(map(value.__getitem__, token)).decode())
        except UnicodeDecodeError:
            continue  # part of a character, never a whole piece
    _, counts = encoder.encode_texts(tokens, first)
    return sorted(t for t, n in zip(tokens, counts.tolist()) if n == 1)


@functools.lru_cache(maxsize=1)
def _count_memory(content: bytes, whole: tuple[str, ...]) -> SegmentMemory:
    encoder, first, _, _ = bpe.merge_encoder(content)
    find, single = regex.compile(SPLIT_PATTERN).findall, dict.fromkeys(whole, 1)

    def merge(pieces: list[str]) -> list[int]:
        return encoder.encode_texts(pieces, first)[1].tolist()

    def solve(segments: list) -> list[int]:
        texts = list(map(segment_text, segments))
        rest = [t for t in texts if t not in single]
        # No piece crosses a lone space, so segments with one before and a character at their end are split as one text.
        joined = [t[0] == " " and not t[1:2].isspace() and not t[-1].isspace() for t in rest]
        spaced, others = list(compress(rest, joined)), [t for t, j in zip(rest, joined) if not j]
        pieces = find("".join(spaced))
        counts, *other_counts = encode_distinct([pieces, *map(find, others)], single, merge)
        piece_ends, segment_ends = (np.cumsum(list(map(len, x)), dtype=np.int64) for x in (pieces, spaced))
        so_far = np.cumsum(counts, dtype=np.int64)[np.searchsorted(piece_ends, segment_ends)]
        found = dict(zip(spaced, np.diff(so_far, prepend=0).tolist()))
        found.update(zip(others, map(sum, other_counts)))
        return [single.get(t) or found[t] for t in texts]

    return SegmentMemory(solve)


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every text.

    ``tokenizer_file`` is the JSON file of a byte-level BPE tokenizer. Special
    strings inside a text count as the one token that they are there. A null
    or empty text has 0 tokens.
    """
    content = bpe.read_file(tokenizer_file)
    whole = tuple(whole_tokens(content))
    special = [t["content"] for t in bpe.merge_encoder(content)[3]["added_tokens"]]
    cut = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))) or r"(?!)")

    def segments(text: str) -> tuple[int, list]:
        parts = cut.split(text)
        return len(parts) - 1, [s for p in parts if p for s in spaced_segments(p)]

    def tasks(batches):
        memory = _count_memory(content, whole)
        for part in text_slices(batches):
            texts = [segments(t.decode()) for t in part.texts()]
            memory.learn([t for _, t in texts])
            counts = [n + sum(map(memory.__getitem__, t)) for n, t in texts]
            memory.forget_long()
            yield pa.record_batch({
                "doc_id": pa.array(part.doc_ids),
                "n_bytes": pa.array(np.diff(part.offsets)),
                "n_tokens": pa.array(counts, pa.int64()),
            })

    return with_missing_ids(documents(docs).mapInArrow(tasks, "doc_id long, n_bytes long, n_tokens long"))
