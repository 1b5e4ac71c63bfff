"""Count the tokens a byte-pair vocabulary gives a text, without producing any identifiers.

The tokenizer file supplies the merges, the splitting pattern and the special
strings. A text's count is its symbols minus the merges that apply, found per
word by a heap over the word's linked symbols.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.tables import corpus_table
from tallyspark.session import ship_package

# Words whose count a worker remembers before it starts afresh; a limit on memory only.
REMEMBERED = 600_000
# Letters of newer Unicode versions than the one that tokenizer libraries split by; these take them for symbols.
NEWER_LETTERS = """
558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DF1 16EA0-16EB8 16EBB-16ED3 16FF2-16FF3
187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
# Capitals that Python's Unicode version does not know yet, as first, last and distance to the small letter.
NEWER_CAPITALS = [
    (0x1C89, 0x1C89, 1), (0xA7CB, 0xA7CB, 0x264 - 0xA7CB), (0xA7CC, 0xA7CC, 1), (0xA7CE, 0xA7CE, 1), (0xA7D2, 0xA7D2, 1), (0xA7D4, 0xA7D4, 1),
    (0xA7DA, 0xA7DA, 1), (0xA7DC, 0xA7DC, 0x19B - 0xA7DC), (0x10D50, 0x10D65, 0x20), (0x16EA0, 0x16EB8, 0x1B),
]
_LOWER = {c: c + to for first, last, to in NEWER_CAPITALS for c in range(first, last + 1)}
_SPLIT_ONLY_BY_PYTHON = regex.compile("[\x1c-\x1f]")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the others take the
    code points from 256 on, in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class WordCounts(dict):
    """Tokens per white-space-free stretch of normalised text, counted on first use."""

    def __init__(self, spec: dict):
        super().__init__()
        model = spec["model"]
        self.suffix = model.get("end_of_word_suffix") or ""
        self.ranks = {tuple(m if isinstance(m, list) else m.split(" ")): i for i, m in enumerate(model["merges"])}
        steps = spec["pre_tokenizer"]
        steps = steps.get("pretokenizers", [steps])
        newer = "".join(regex.sub("[0-9A-F]+", lambda m: rf"\U{int(m[0], 16):08X}", NEWER_LETTERS).split())
        split = next(s["pattern"]["Regex"] for s in steps if s["type"] == "Split")
        self.pattern = regex.compile("(?V1)" + split.replace(r"\p{L}", rf"[\p{{L}}--[{newer}]]"))
        self.symbols = byte_symbols()
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None

    def __missing__(self, stretch: str) -> int:
        if len(self) > REMEMBERED:
            self.clear()
        known = stretch if stretch.isascii() else stretch.translate(_LOWER)
        self[stretch] = n = sum(self.word(w) for w in self.pattern.findall(known))
        return n

    def word(self, word: str) -> int:
        """Symbols left after all merges, always taking the lowest rank, then the leftmost pair."""
        at = [self.symbols[b] for b in word.encode()]
        at[-1] += self.suffix
        n = left = len(at)
        ranks = self.ranks
        heap = [(r, i) for i in range(n - 1) if (r := ranks.get((at[i], at[i + 1]))) is not None]
        if not heap:
            return n
        heapq.heapify(heap)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if at[i] is None or j >= n or ranks.get((at[i], at[j])) != rank:
                continue
            at[i] += at[j]
            at[j] = None
            left -= 1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (r := ranks.get((at[i], at[k]))) is not None:
                    heapq.heappush(heap, (r, i))
            h = before[i]
            if h >= 0 and (r := ranks.get((at[h], at[i]))) is not None:
                heapq.heappush(heap, (r, h))
        return left

    def text(self, text: str) -> int:
        """Tokens of a whole text; each special string in it is one token."""
        if self.special is None or not self.special.search(text):
            return self.plain(text)
        parts = self.special.split(text)
        return len(parts) - 1 + sum(map(self.plain, parts))

    def plain(self, text: str) -> int:
        if not text.isascii():
            # Lower-casing here is by single character: a capital sigma has no special form at word ends.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = text.lower()
        if _SPLIT_ONLY_BY_PYTHON.search(text):
            return sum(map(self.word, self.pattern.findall(text.translate(_LOWER))))
        return sum(map(self.__getitem__, text.split()))


_loaded: dict[int, WordCounts] = {}


def count_tokens(documents: DataFrame, tokenizer_file: str, limit: int = 2048, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row; null text counts as empty.

    ``tokenizer_file`` is a byte-level BPE file read on the driver and sent to
    the tasks (a vocabulary is a few megabytes at any corpus size). Repeated
    rows give repeated results; other columns are not read.
    """
    ship_package(documents.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        raw = f.read()
    spec = json.loads(raw)
    parts = {k: spec[k] for k in ("pre_tokenizer", "added_tokens")} | {"model": {k: spec["model"].get(k) for k in ("merges", "end_of_word_suffix")}}
    shared, key = documents.sparkSession.sparkContext.broadcast(json.dumps(parts)), hash(raw)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _loaded:
            _loaded.clear()
            _loaded[key] = WordCounts(json.loads(shared.value))
        counts = _loaded[key]
        for batch in batches:
            texts = batch.column("text")
            sizes = pc.binary_length(texts).cast(pa.int64())
            tokens = pa.array((counts.text(t.as_py()) for t in texts), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sizes, tokens], ["doc_id", "n_bytes", "n_tokens"])

    rows = documents.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    kind = dict(rows.dtypes)["doc_id"]
    counted = rows.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents under the word-level vocabulary in ``TOKENIZER_DIR``."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(corpus_table(spark, folder, "documents"), file)
