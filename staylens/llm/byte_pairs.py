"""Byte-level BPE: texts to token ids and back.

Encoding splits each text by the vocabulary's pattern and merges every piece
in length-bucketed numpy matrices (:mod:`staylens.llm.bpe`). Decoding joins
the bytes of the ids, so it gives back any text exactly.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from staylens.llm.bpe import read_file
from staylens.llm.buffers import text_slices
from staylens.llm.rows import documents, with_missing_ids
from staylens.llm.segments import SPLIT_PATTERN, rank_memory, spaced_segments


def encode(docs: DataFrame, rank_file: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``doc_id`` and ``ids``: the token ids of the text as little-endian unsigned 32-bit integers.

    ``rank_file`` holds a token (base64) and its rank on each line. Strings
    that look like special tokens are ordinary text. A null or empty text has
    no ids.
    """
    content = read_file(rank_file)

    def tasks(batches):
        memory = rank_memory(content, pattern)
        for part in text_slices(batches):
            texts = [spaced_segments(t.decode()) if t else [] for t in part.texts()]
            memory.learn(texts)
            ids = [b"".join(map(memory.__getitem__, t)) for t in texts]
            memory.forget_long()
            yield pa.record_batch({"doc_id": pa.array(part.doc_ids), "ids": pa.array(ids, pa.binary())})

    return with_missing_ids(documents(docs).mapInArrow(tasks, "doc_id long, ids binary"))


def decode(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with ``decoded``: the bytes that the ids stand for."""
    content = read_file(rank_file)

    def tasks(batches):
        ranks = {int(b): base64.b64decode(a) for a, b in (x.split() for x in content.splitlines() if x)}
        token = [ranks.get(i, b"") for i in range(max(ranks) + 1)]
        for batch in batches:
            column = batch.column(batch.schema.get_field_index("ids"))
            text = [b"".join(map(token.__getitem__, np.frombuffer(x.as_buffer(), "<u4").tolist())) for x in column]
            yield pa.record_batch([*batch.columns, pa.array(text, pa.binary())], [*batch.schema.names, "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(tasks, "doc_id long, ids binary, decoded binary")
