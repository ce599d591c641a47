"""Every column of the corpus queries against plain Python and the tokenizer libraries, on a small table with odd and long texts."""

from __future__ import annotations

import base64
import hashlib
import math
import re
import struct
import zlib
from collections import Counter, defaultdict

import pytest
import tiktoken
import xxhash
from tokenizers import Tokenizer

from staylens.llm import queries
from staylens.llm.segments import SPLIT_PATTERN
from tests.conftest import data_path
from tests.llm.rows import ODD_TEXTS

WORDS = re.compile(rb"[^\x20\x09-\x0D]+")


def _lower(text):
    return re.sub(rb"[A-Z]", lambda m: m[0].lower(), text.encode())


def _part(doc_id, of):
    return zlib.crc32(str(doc_id).encode()) % of


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder with documents and labels, and their texts by id. One text is longer than 1 MiB."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    real = spark.read.parquet(data_path("sf0.001") + "/documents.parquet").orderBy("doc_id").limit(60).collect()
    long = " ".join(f"word{i * i % 9973} and" for i in range(90_000))
    texts = [*ODD_TEXTS, *(r.text for r in real), *(r.text for r in real[:3]), real[4].text.replace(" ", "  "), long]
    rows = [(3 * i + 1, t, ("en", "de", None)[i % 3], f"s{i % 4}", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(r[0], r[0] // 3 % 2, 0) for r in rows]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    assert len(long) > 1 << 20
    return folder, {r[0]: r[1] or "" for r in rows}


def _found(spark, corpus, query):
    rows = query(spark, corpus[0]).collect()
    found = {r.doc_id: r for r in rows}
    assert len(rows) == len(found) and set(found) == set(corpus[1])
    return found


def test_document_repeats(spark, corpus):
    seen: set[bytes] = set()
    found = _found(spark, corpus, queries.document_repeats)
    for doc, text in sorted(corpus[1].items()):
        own, covered = text.encode(), bytearray(len(text.encode()))
        strings = [own[i : i + 50] for i in range(len(own) - 49)]
        for i, s in enumerate(strings):
            if s in seen:
                covered[i : i + 50] = b"\1" * 50
        seen.update(strings)
        kept = bytes(b for b, gone in zip(own, covered) if not gone)
        spans = len(re.findall(b"\1+", covered))
        assert tuple(found[doc])[1:5] == (len(own), sum(covered), spans, hashlib.sha256(kept).hexdigest()), doc


def test_document_token_counts_and_byte_pairs(spark, corpus):
    library = Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json"))
    with open(queries.tokenizer_file("byte_bpe_multi_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    encoding = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    counts, pairs = (_found(spark, corpus, q) for q in (queries.document_token_counts, queries.document_byte_pairs))
    for doc, text in corpus[1].items():
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert tuple(counts[doc])[1:4] == (len(text.encode()), n, n > 1024)
        ids = encoding.encode_ordinary(text)
        digests = hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(), hashlib.sha256(text.encode()).hexdigest()
        assert tuple(pairs[doc])[1:4] == (len(ids), *digests)


def test_document_shards(spark, corpus):
    found = _found(spark, corpus, queries.document_shards)
    slots = defaultdict(list)
    for doc, text in corpus[1].items():
        row = found[doc]
        assert (row.size, row.text_crc32, row.law, row.grown_shard) == (len(text.encode()) + 1, zlib.crc32(text.encode()), "rows", None)
        slots[row.shard].append(row.slot)
    assert sorted(slots) == list(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_document_fingerprints(spark, corpus):
    found, ids = _found(spark, corpus, queries.document_fingerprints), sorted(corpus[1], reverse=True)
    for doc, following in zip(ids, [*ids[1:], ids[0]]):
        text, row, half = corpus[1][doc], found[doc], len(corpus[1][doc]) // 2
        edited = text[: len(text) - half] + corpus[1][following][:half]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
        assert row.near_next == 1 or row.fingerprint != found[following].fingerprint
    by_text = {(corpus[1][d], r.fingerprint) for d, r in found.items()}
    assert len(by_text) == len(set(corpus[1].values()))


def test_document_copies(spark, corpus):
    found, groups = _found(spark, corpus, queries.document_copies), defaultdict(list)
    for doc, text in corpus[1].items():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text)].append(doc)
    for text, docs in groups.items():
        for doc in docs:
            row = found[doc]
            digest = hashlib.sha256(text.encode()).hexdigest()
            assert (row.keep_id, row.group_size, row.kept, row.text_sha256) == (min(docs), len(docs), doc == min(docs), digest)


def test_packed_documents(spark, corpus):
    library = Tokenizer.from_file(queries.tokenizer_file("word_bpe_49k.json"))
    expected, rows = {}, queries.packed_documents(spark, corpus[0]).collect()
    for doc, text in corpus[1].items():
        ids = [*library.encode(text, add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), 2048)):
            own = ids[start : start + 2048]
            expected[doc, piece] = start, len(own), zlib.crc32(struct.pack(f"<{len(own)}I", *own))
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == expected and len(rows) == len(expected)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        ends = [a + n for a, n in places]
        assert [a for a, _ in places] == [0, *ends[:-1]] and ends[-1] <= 2048


def test_document_near_copies(spark, corpus):
    found, prints = _found(spark, corpus, queries.document_near_copies), {}
    for doc, text in corpus[1].items():
        words = WORDS.findall(_lower(text))
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        bits = Counter(b for s in shingles for h in [xxhash.xxh64_intdigest(s, 42)] for b in range(64) if h >> b & 1)
        prints[doc] = sum(1 << b for b, n in bits.items() if 2 * n > len(shingles))
        assert found[doc].fingerprint == f"{prints[doc]:016x}"
    first = {d: d for d in sorted(prints)}
    for _ in first:
        moved = {d: min(first[e] for e in first if (prints[d] ^ prints[e]).bit_count() <= 2) for d in first}
        if moved == first:
            break
        first = moved
    assert {d: r.component_id for d, r in found.items()} == first


def test_document_scores(spark, corpus):
    found = _found(spark, corpus, queries.document_scores)
    words = {d: [*WORDS.findall(_lower(t)), None] for d, t in corpus[1].items()}
    counts = Counter(w for d, own in words.items() if _part(d, 10) for w in own)
    total = sum(counts.values())
    for doc, own in words.items():
        row = found[doc]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (not _part(doc, 10), len(own), sum(counts[w] > 0 for w in own), total)
        assert row.base_score == pytest.approx(base) and row.score < 0


def test_held_out_documents_of_learned_queries(spark, corpus):
    languages, quality = (_found(spark, corpus, q) for q in (queries.document_languages, queries.document_quality))
    for doc, text in corpus[1].items():
        assert languages[doc].held_out == (_part(doc, 3) == 1) and (languages[doc].lang_pred == "und") == (not any(map(str.isalpha, text)))
        row = quality[doc]
        assert row.held_out == (_part(doc, 5) == 0) and row.predicted == (row.score >= 0.3) and 0 <= row.score <= 1
