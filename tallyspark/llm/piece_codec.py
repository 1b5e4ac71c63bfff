"""Encode text to subword pieces by the best-scored segmentation, and decode it back exactly.

A piece file gives every piece a log score. The best segmentation of a text
maximises the sum of scores (Viterbi); the pieces that start at a position are
found in a double-array trie. Characters no piece covers become one piece per
UTF-8 byte. Blanks are written as a marker, so decoding restores the text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.tables import corpus_table
from tallyspark.session import ship_package

MARK = "▁"
# A character without a piece of its own scores this much less than the worst piece.
UNKNOWN_PENALTY = 10.0
# Encoded stretches a worker remembers, and how many are encoded together; limits on memory only.
REMEMBERED, TOGETHER = 600_000, 20_000


@dataclass
class Pieces:
    """A piece vocabulary as arrays: the trie (``base``, ``check``, ``piece``), scores and byte pieces."""

    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray
    letters: dict[str, int]
    scores: np.ndarray
    byte_ids: list[int]
    written: list[bytes]
    longest: int
    unknown_score: float
    split: str


def double_array(words: dict[str, int], letters: dict[str, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A double-array trie: node n has child c at ``base[n] + c`` if ``check`` there is n."""
    tree: list[dict[int, int]] = [{}]
    ends = [-1]
    for word, value in words.items():
        node = 0
        for ch in word:
            c = letters[ch]
            if c not in tree[node]:
                tree[node][c] = len(tree)
                tree.append({})
                ends.append(-1)
            node = tree[node][c]
        ends[node] = value
    size = 4 * len(tree) + 2 * len(letters) + 2
    base, check, piece = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    place, taken, start = {0: 0}, bytearray(size), 1
    taken[0] = 1
    for node, children in enumerate(tree):
        at = place[node]
        piece[at] = ends[node]
        if not children:
            continue
        # The search never goes back, so it costs one pass over the arrays in all.
        while any(taken[start + c] for c in children):
            start += 1
        base[at] = start
        for c, child in children.items():
            taken[start + c] = 1
            check[start + c] = at
            place[child] = start + c
    return base, check, piece


def log_scores(scores: np.ndarray) -> np.ndarray:
    """Log probabilities of the pieces.

    Files of merged pairs hold whole numbers, minus each piece's rank by
    frequency. By Zipf's law the r-th piece has a share of 1 / (r * H), with H
    the harmonic sum over all ranks. Other files hold log probabilities already.
    """
    if (scores != np.round(scores)).any():
        return scores
    return -np.log(1.0 - scores) - np.log(np.log(len(scores)) + np.euler_gamma)


def load_pieces(model_file: str) -> Pieces:
    """Read a SentencePiece model file; its vocabulary must have a piece for every byte."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    normal = {model.id_to_piece(i): i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
    byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    if not all(model.is_byte(i) for i in byte_ids):
        raise ValueError(f"{model_file} has no byte pieces")
    letters = {c: k for k, c in enumerate(sorted({c for w in normal for c in w}), 1)}
    scores = log_scores(np.array([model.get_score(i) for i in ids], np.float64))
    written = [model.id_to_piece(i).replace(MARK, " ").encode() for i in ids]
    for b, i in enumerate(byte_ids):
        written[i] = bytes([b])
    # If no piece goes on past a marker or a line feed, each stretch between them has its own best segmentation.
    apart = not any("\n" in w or re.search(f"[^{MARK}]{MARK}", w) for w in normal)
    return Pieces(
        *double_array(normal, letters), letters, scores, byte_ids, written, max(map(len, normal)),
        float(min(scores[list(normal.values())])) - UNKNOWN_PENALTY, rf"{MARK}+[^{MARK}\n]*|[^{MARK}\n]+|\n" if apart else r"(?s).+",
    )


class Codec(dict):
    """Encodes and decodes texts; remembers the pieces of stretches it has met."""

    def __init__(self, pieces: Pieces):
        super().__init__()
        self.p = pieces
        self.code = np.zeros(0x110000, np.int32)
        self.code[[ord(c) for c in pieces.letters]] = list(pieces.letters.values())
        self.split = re.compile(pieces.split)

    def learn(self, stretches: list[str]) -> None:
        """Viterbi over many stretches at once; on equal scores the longer last piece stays."""
        p = self.p
        flat = "\0".join(stretches) + "\0"
        points = np.frombuffer(flat.encode("utf-32-le"), np.uint32)
        c = self.code[points]
        lengths = np.fromiter(map(len, stretches), np.int64, len(stretches))
        starts = np.concatenate([[0], np.cumsum(lengths + 1)[:-1]])
        ends = starts + lengths
        c[ends] = 0
        n = len(points)
        steps = min(p.longest, int(lengths.max(initial=1)))
        found = np.full((n, steps), -1, np.int32)
        where, node = np.arange(n), np.zeros(n, np.int32)
        for length in range(steps):
            ch = c[np.minimum(where + length, n - 1)]
            to = p.base[node] + ch
            ok = (ch > 0) & (p.check[to] == node)
            where, node = where[ok], to[ok]
            found[where, length] = p.piece[node]
        score = np.where(found >= 0, p.scores[found], -np.inf)
        alone = found[:, 0] < 0
        alone[ends] = False
        score[alone, 0] = p.unknown_score
        best, came, took = np.full(n + steps, -np.inf), np.zeros(n + steps, np.int64), np.full(n + steps, -1, np.int64)
        best[starts] = 0.0
        reach = np.arange(1, steps + 1)
        order = np.argsort(-lengths, kind="stable")
        still = np.searchsorted(-lengths[order], -np.arange(int(lengths.max(initial=0)) + 1), side="left")
        for offset in range(int(lengths.max(initial=0))):
            at = starts[order[: still[offset]]] + offset
            sums, to = best[at][:, None] + score[at], at[:, None] + reach
            better = sums > best[to]
            row, col = np.nonzero(better)
            target = to[row, col]
            best[target], came[target], took[target] = sums[row, col], at[row], found[at[row], col]
        words, ids, now = [], [], ends.copy()
        word = np.arange(len(stretches))
        while True:
            on = now > starts[word]
            word, now = word[on], now[on]
            if not len(word):
                break
            words.append(word)
            # A character without a piece is kept as minus its code point, less one.
            ids.append(np.where(took[now] >= 0, took[now], -1 - points[came[now]].astype(np.int64)))
            now = came[now]
        word, piece = np.concatenate(words[::-1]), np.concatenate(ids[::-1])
        piece = piece[np.argsort(word, kind="stable")].astype(np.int32)
        bounds = np.concatenate([[0], np.cumsum(np.bincount(word, minlength=len(stretches)))]).tolist()
        plain = np.minimum.reduceat(piece, bounds[:-1]) >= 0
        for k, stretch in enumerate(stretches):
            own = piece[bounds[k] : bounds[k + 1]]
            if not plain[k]:
                own = np.array([i for x in own.tolist() for i in ([x] if x >= 0 else [p.byte_ids[b] for b in chr(-1 - x).encode()])], np.int32)
            self[stretch] = own.tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text. A blank is put in front, as the decoder expects; empty text has none."""
        cut = [self.split.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
        if len(self) > REMEMBERED:
            self.clear()
        # Stretches of like length are encoded together, so one very long one does not hold up the others.
        new = sorted({s for stretches in cut for s in stretches if s not in self}, key=len)
        group, chars = [], 0
        for s in new:
            group.append(s)
            chars += len(s)
            if chars > TOGETHER * 8:
                self.learn(group)
                group, chars = [], 0
        if group:
            self.learn(group)
        return [np.frombuffer(b"".join(map(self.__getitem__, stretches)), np.int32) for stretches in cut]

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids, without the blank that encoding put in front."""
        return b"".join(map(self.p.written.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


_loaded: dict[str, Codec] = {}


def encode_texts(documents: DataFrame, model_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, piece_ids, n_pieces, decoded_exactly`` for every row.

    Every text is encoded whole, then decoded again and compared. Null text
    counts as empty and has no pieces. A text that holds the marker character
    itself decodes to a blank there, as the format has no escape for it;
    ``decoded_exactly`` is false for such a text. Repeated rows give repeated
    results; other columns are not read.
    """
    ship_package(documents.sparkSession)
    shared, key = documents.sparkSession.sparkContext.broadcast(load_pieces(model_file)), model_file

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _loaded:
            _loaded.clear()
            _loaded[key] = Codec(shared.value)
        codec = _loaded[key]
        for whole in batches:
            for at in range(0, whole.num_rows, 2000):
                batch = whole.slice(at, 2000)
                texts = batch.column("text").to_pylist()
                ids = codec.encode(texts)
                sizes = np.fromiter(map(len, ids), np.int64, len(ids))
                offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
                exact = pa.array([codec.decode(i) == t for i, t in zip(ids, texts, strict=True)], pa.bool_())
                lists = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids), pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists, pa.array(sizes), exact], ["doc_id", "piece_ids", "n_pieces", "decoded_exactly"])

    rows = documents.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    kind = dict(rows.dtypes)["doc_id"]
    return rows.mapInArrow(encode, f"doc_id {kind}, piece_ids array<int>, n_pieces long, decoded_exactly boolean")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents under the piece file with byte fallback in ``TOKENIZER_DIR``."""
    return encode_texts(corpus_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
