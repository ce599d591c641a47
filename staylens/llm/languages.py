"""Language identification by unigram models over a fixed piece vocabulary.

Each language has its own probabilities for the pieces of one public
vocabulary. A word can be cut into pieces in many ways; its probability in a
language is the sum over all of them, computed by a forward pass over its
characters. The probabilities are fitted by expectation maximisation, with the
backward pass, on the words of a bounded sample of labelled texts. The most
probable language of a text is the one whose words are most probable
together.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.bpe import PairTable
from staylens.llm.buffers import kept_between_tasks, text_slices
from staylens.llm.rows import documents, with_missing_ids
from staylens.llm.segments import SegmentMemory

UNDETERMINED = "und"
TRAINING_TEXTS = 400  # expected number of sampled texts per language
ROUNDS = 3
_WORD_START = "▁"  # how the vocabulary writes the start of a word
_FITTED = 32  # longest words that are fitted whole; longer ones are fitted in parts
_AT_ONCE = 4096  # characters of a word that are summed over before the next ones are looked up
_SCALED_AFTER = 32  # characters after which sums are scaled up again, before they get too small
_CELLS = 400_000
_RARE = 1e-8
_LETTER = regex.compile(r"\p{L}")
_SPACE = r"(?U)[\s\x1c-\x1f]+"  # where str.split() cuts


@dataclass(frozen=True)
class LanguageModel:
    """``table`` holds a row of probabilities for each piece and one for unknown characters, a column per language."""

    pieces: tuple[str, ...]
    languages: tuple[str, ...]
    table: bytes

    def probabilities(self) -> np.ndarray:
        return np.frombuffer(self.table, np.float64).reshape(-1, max(1, len(self.languages)))


class _Pieces:
    """Finds all vocabulary pieces in many words at once by walking a trie from every character."""

    def __init__(self, pieces: tuple[str, ...]):
        nodes, self.unknown = {"": 0}, len(pieces)
        self.longest = max(map(len, pieces), default=1)
        for piece in pieces:
            for i in range(1, len(piece) + 1):
                nodes.setdefault(piece[:i], len(nodes))
        steps = [(nodes[p[:-1]], ord(p[-1]), 0, n) for p, n in nodes.items() if p]
        self.children = PairTable(*zip(*steps))
        self.piece = np.full(len(nodes), -1)
        self.piece[[nodes[p] for p in pieces]] = np.arange(len(pieces))

    def find(self, words: list[str]) -> tuple[int, list]:
        """Longest word, and (start, end, words, pieces) for every start and length; no word repeats within one."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        width = int(lengths.max())
        letters = np.zeros((len(words), width), np.int64)
        letters[np.arange(width) < lengths[:, None]] = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        row, start = np.nonzero(letters)
        node, found, length = np.zeros(len(row), np.int64), [], 0
        while len(row):
            inside = start + length < lengths[row]
            row, start, node = row[inside], start[inside], node[inside]
            node = self.children.find(node, letters[row, start + length])
            length += 1
            there = node < len(self.piece)
            piece = self.piece[np.where(there, node, 0)]
            if length == 1:
                piece = np.where(piece < 0, self.unknown, piece)
            hit = piece >= 0
            by_start = np.argsort(start[hit], kind="stable")
            starts, first = np.unique(start[hit][by_start], return_index=True)
            for s, r, p in zip(starts.tolist(), np.split(row[hit][by_start], first[1:]), np.split(piece[hit][by_start], first[1:])):
                found.append((s, s + length, r, p))
            row, start, node = row[there], start[there], node[there]
        return width, sorted(found, key=lambda m: m[:2])


def _forward(width: int, found: list, n: int, table: np.ndarray) -> np.ndarray:
    """Probability of each word's first i characters, by i, word and language."""
    reach = np.zeros((width + 1, n, table.shape[1]))
    reach[0] = 1
    for start, end, row, piece in found:
        reach[end, row] += reach[start, row] * table[piece]
    return reach


def _marked(words: list[str]) -> list[str]:
    """Words as the vocabulary writes them."""
    return [(_WORD_START + w).replace("\0", " ") for w in words]


def _parts(words: list[str]) -> tuple[list[str], np.ndarray]:
    """Marked words, cut where they are too long to fit whole; and which word each part is of."""
    parts = [(i, w[k : k + _FITTED]) for i, w in enumerate(_marked(words)) for k in range(0, len(w), _FITTED)]
    return [p for _, p in parts], np.array([i for i, _ in parts], np.int64)


def _log_probability(finder: _Pieces, words: list[str], table: np.ndarray) -> np.ndarray:
    """Log probability of whole words in each language, summed over all ways to cut them into pieces.

    The sums for the next characters depend on the last few only. They go on
    from block to block and are scaled up on the way, so that words of any
    length keep their exact sum.
    """
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    span = min(_AT_ONCE, int(lengths.max()))
    shape = len(words), table.shape[1]
    result, scale, reach = np.zeros(shape), np.zeros(shape), np.zeros((finder.longest, *shape))
    reach[0] = 1
    for at in range(0, int(lengths.max()), span):
        _, found = finder.find([w[at : at + span + finder.longest - 1] for w in words])
        reach, scaled = np.concatenate([reach, np.zeros((span, *shape))]), 0
        for start, end, row, piece in found:
            if start >= span:
                break
            if start >= scaled + _SCALED_AFTER:
                ahead = reach[start : start + finder.longest]
                top = ahead.max(axis=0)
                top[top == 0] = 1
                ahead /= top
                scale += np.log(top)
                scaled = start
            reach[end, row] += reach[start, row] * table[piece]
        ending = np.flatnonzero((lengths > at) & (lengths <= at + span))
        result[ending] = scale[ending] + np.log(reach[lengths[ending] - at, ending])
        reach = reach[span:]
    return result


def _fit(pieces: tuple[str, ...], words: list[str], counts: np.ndarray) -> np.ndarray:
    finder, table = _Pieces(pieces), np.full((len(pieces) + 1, counts.shape[1]), 1 / len(pieces))
    parts, owner = _parts(words)
    counts, lengths = counts[owner], np.fromiter(map(len, parts), np.int64, len(parts))
    batches = [b for b in np.array_split(np.argsort(lengths, kind="stable"), len(parts) // 20_000 + 1) if len(b)]
    found = [finder.find([parts[i] for i in b]) for b in batches]
    for _ in range(ROUNDS):
        expected = np.full_like(table, 0.01)
        for rows, (width, matches) in zip(batches, found):
            n = len(rows)
            before, after = _forward(width, matches, n, table), np.zeros((width + 1, n, table.shape[1]))
            after[lengths[rows], np.arange(n)] = 1
            whole = counts[rows] / before[lengths[rows], np.arange(n)]
            for start, end, row, piece in reversed(matches):
                rest = table[piece] * after[end, row]
                after[start, row] += rest
                np.add.at(expected, piece, before[start, row] * rest * whole[row])
        table = np.maximum(expected / expected.sum(axis=0), _RARE)
    return table


def vocabulary_pieces(model_file: str) -> tuple[str, ...]:
    """The text pieces of a sentencepiece model: no control, unknown or byte pieces."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    skip = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
    return tuple(model.id_to_piece(i) for i in range(model.get_piece_size()) if not any(f(i) for f in skip))


def train(labelled: DataFrame, pieces: tuple[str, ...], texts: int = TRAINING_TEXTS) -> LanguageModel:
    """Fit a model on about ``texts`` texts of each language, chosen by a hash of their ids.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``; rows without a language
    or text are left out. Words are counted in Spark; the model is fitted on
    their counts.
    """
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = tuple(sorted(sizes))
    if not languages:
        return LanguageModel(pieces, (), b"")
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, texts / n)])
    chosen = F.pmod(F.xxhash64(F.lit(5), "doc_id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)
    words = labelled.where(chosen).select("lang", F.explode(F.split("text", _SPACE)).alias("word")).where("word != ''")
    index: dict[str, int] = {}
    rows = [(index.setdefault(r.word, len(index)), languages.index(r.lang), r["count"]) for r in words.groupBy("lang", "word").count().collect()]
    counts = np.zeros((len(index), len(languages)))
    for word, lang, n in rows:
        counts[word, lang] = n
    return LanguageModel(pieces, languages, _fit(pieces, list(index), counts).tobytes())


@kept_between_tasks
def _word_scores(model: LanguageModel) -> SegmentMemory:
    """Log probability of a word in each language, as 32-bit floats."""
    finder, table = _Pieces(model.pieces), model.probabilities()

    def solve(words: list[str]) -> list[bytes]:
        words, score = _marked(words), np.zeros((len(words), table.shape[1]))
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(lengths, kind="stable")
        cells = np.cumsum(np.minimum(lengths[order], _AT_ONCE) + finder.longest)
        for rows in np.split(order, np.flatnonzero(np.diff(cells // _CELLS)) + 1):
            if len(rows):
                score[rows] = _log_probability(finder, [words[i] for i in rows], table)
        raw, size = score.astype(np.float32).tobytes(), 4 * table.shape[1]
        return [raw[i : i + size] for i in range(0, len(raw), size)]

    return SegmentMemory(solve)


def _judge(part, model: LanguageModel) -> tuple[list[str], list[float]]:
    texts = [t.decode() for t in part.texts()]
    if not model.languages:
        return [UNDETERMINED] * len(texts), [0.0] * len(texts)
    memory = _word_scores(model)
    words = [t.split() if _LETTER.search(t) else [] for t in texts]
    memory.learn(words)
    names, scores = [], []
    for own in words:
        if not own:
            names.append(UNDETERMINED)
            scores.append(0.0)
            continue
        total = np.frombuffer(b"".join(map(memory.__getitem__, own)), np.float32).reshape(-1, len(model.languages)).sum(0, np.float64)
        best = int(total.argmax())
        names.append(model.languages[best])
        scores.append(float(1 / np.exp(total - total[best]).sum()))
    memory.forget_long()
    return names, scores


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score``, the probability of that language given the text.

    Texts without a letter, null texts included, are ``und`` with score 0, and
    so is every text if the model knows no language.
    """

    def tasks(batches):
        for part in text_slices(batches):
            names, scores = _judge(part, model)
            yield pa.record_batch([pa.array(part.doc_ids), pa.array(names), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    return with_missing_ids(documents(docs).mapInArrow(tasks, "doc_id long, lang_pred string, score double"))


def in_languages(docs: DataFrame, model: LanguageModel, languages: Iterable[str] | None = None, least: float = 0.0) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text is in one of ``languages`` with a score of at least ``least``.

    By default any language that the model knows will do. A model that knows no
    language cannot tell which, so it rejects only texts without a letter.
    """
    wanted = None if languages is None else frozenset(languages)

    def chosen(part) -> list[bool]:
        if not model.languages:
            return [_LETTER.search(t.decode()) is not None for t in part.texts()]
        return [
            name != UNDETERMINED and score >= least and (wanted is None or name in wanted) for name, score in zip(*_judge(part, model))
        ]

    def tasks(batches):
        for part in text_slices(batches):
            yield part.rows.filter(pa.array(chosen(part)))

    return docs.mapInArrow(tasks, docs.schema)
