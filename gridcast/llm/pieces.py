"""SentencePiece encoding by suffix-array matching, and decoding.

Texts are cut where no vocabulary piece can reach across, and every distinct
unit is encoded once per task. The new units of a batch are concatenated and
indexed with a suffix array; a binary search finds the range of suffixes that
begin with each piece, which gives every place a piece could stand. These
edges, sorted by position, are then relaxed in the order a byte-pair model
prescribes: per unit, the best-ranked edge that joins two neighbouring
symbols is taken until none is left.
"""

from __future__ import annotations

import heapq
import os
import re
from functools import cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.text import documents, map_texts

SPACE = "\u2581"
LONG_UNIT = 200  # longer units are relaxed one at a time with a heap
NONE = np.iinfo(np.int64).max


class PieceModel:
    """Vocabulary of a byte-pair SentencePiece model file."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size)
                 if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        if any(re.search(f"[^{SPACE}]{SPACE}", names[i]) for i in plain):
            raise ValueError("the vocabulary holds pieces that reach across words")
        self.bytes = {int(names[i][3:5], 16): i for i in range(size) if model.is_byte(i)}
        if len(self.bytes) != 256:
            raise ValueError("the vocabulary has no byte fallback")
        order = sorted(plain, key=lambda i: names[i])
        self.pieces = np.array([names[i] for i in order])
        self.after_pieces = np.char.add(self.pieces, "\U0010ffff")
        self.lengths = np.char.str_len(self.pieces)
        self.ids = np.array(order, np.int64)
        # A higher score joins first: rank 0 is the best. Equal scores share a rank.
        scores = -np.array([model.get_score(i) for i in order])
        self.ranks = np.unique(scores, return_inverse=True)[1].astype(np.int64)
        self.rank_of = np.zeros(size, np.int64)
        self.rank_of[self.ids] = self.ranks
        self.width = max(map(len, self.pieces))
        self.surface = [bytes([int(names[i][3:5], 16)]) if model.is_byte(i) else
                        b"" if model.is_control(i) else names[i].replace(SPACE, " ").encode() for i in range(size)]
        # A line end that is in no piece always stands alone, so lines are separate units.
        lines = any("\n" in names[i] for i in plain)
        self.unit = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if lines else f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")

    def edges(self, text: np.ndarray) -> np.ndarray:
        """``table[i, n - 1]``: id of the piece of length n that begins at i, or -1."""
        size, width = len(text), self.width
        # Suffixes are compared over the longest piece only, so the ranks need few doublings.
        order = np.unique(text, return_inverse=True)[1].astype(np.int64)
        reach = 1
        while reach < width:
            after = np.zeros(size, np.int64)
            after[:-reach] = order[reach:] + 1 if reach < size else 0
            order = np.unique(order * (size + 2) + after, return_inverse=True)[1]
            reach *= 2
        suffixes = np.argsort(order, kind="stable")
        padded = np.concatenate([text, np.zeros(width, np.uint32)])
        heads = np.lib.stride_tricks.sliding_window_view(padded, width)[suffixes].copy().view(f"<U{width}")[:, 0]
        low = np.searchsorted(heads, self.pieces)
        high = np.searchsorted(heads, self.after_pieces)
        found = np.flatnonzero(high > low)
        count = (high - low)[found]
        piece = np.repeat(found, count)
        ranges = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low[found], count)
        begins = suffixes[ranges]
        by_place = np.argsort(begins, kind="stable")
        table = np.full((size, width), -1, np.int32)
        table[begins[by_place], self.lengths[piece[by_place]] - 1] = self.ids[piece[by_place]]
        return table

    def _relax_long(self, table: np.ndarray, start: int, end: int) -> list[int]:
        """Symbol starts of one long unit, joined best first with a heap."""
        after = {i: i + 1 for i in range(start, end)}
        before = {i + 1: i for i in range(start, end)}
        heap: list[tuple[int, int, int, int]] = []

        def offer(a: int) -> None:
            b = after.get(a, end)
            c = after.get(b, None) if b < end else None
            if c is not None and c - a <= self.width and (piece := table[a, c - a - 1]) >= 0:
                heapq.heappush(heap, (int(self.rank_of[piece]), a, b, c))

        for i in range(start, end):
            offer(i)
        while heap:
            _, a, b, c = heapq.heappop(heap)
            if after.get(a) != b or after.get(b) != c:
                continue
            after[a] = c
            del after[b]
            before[c] = a
            before.pop(b, None)
            offer(a)
            if a > start:
                offer(before[a])
        return sorted(after)

    def encode_units(self, units: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of every unit."""
        if not units:
            return []
        # Units are set apart by a null, which no piece holds.
        text = np.frombuffer("\0".join(units).encode("utf-32-le") + b"\0\0\0\0", np.uint32)
        table = self.edges(text)
        size = np.fromiter(map(len, units), np.int64, len(units))
        first = np.cumsum(size + 1) - size - 1
        last = first + size
        after = np.arange(1, len(text) + 1)
        alive = np.ones(len(text), bool)
        for u in np.flatnonzero(size > LONG_UNIT):
            kept = self._relax_long(table, first[u], last[u])
            alive[first[u]:last[u]] = False
            alive[kept] = True
            after[kept] = [*kept[1:], last[u]]
        short = np.flatnonzero((size > 1) & (size <= LONG_UNIT))
        spread = np.arange(size[short].sum()) - np.repeat(np.cumsum(size[short]) - size[short], size[short])
        unit, symbol = np.repeat(short, size[short]), np.repeat(first[short], size[short]) + spread
        while len(symbol):
            middle = after[symbol]
            inside = middle < last[unit]
            end = np.where(inside, after[np.minimum(middle, len(text) - 1)], middle)
            length = end - symbol
            piece = np.where(inside & (length <= self.width), table[symbol, np.minimum(length, self.width) - 1], -1)
            # The best rank wins, the leftmost of equal ones.
            key = np.where(piece >= 0, self.rank_of[piece] * len(text) + symbol, NONE)
            starts = np.flatnonzero(np.r_[True, unit[1:] != unit[:-1]])
            best = np.minimum.reduceat(key, starts)
            won = best[best < NONE] % len(text)
            gone = after[won]
            after[won] = after[gone]
            alive[gone] = False
            going = np.repeat(best < NONE, np.diff(np.r_[starts, len(unit)])) & alive[symbol]
            unit, symbol = unit[going], symbol[going]
        alive[last] = False
        places = np.flatnonzero(alive)
        length = after[places] - places
        ids = table[places, length - 1].astype(np.int64)
        edge = np.searchsorted(places, np.r_[first, len(text)])
        made = ids.astype("<u4").tobytes()
        result = [made[4 * a:4 * b] for a, b in zip(edge[:-1].tolist(), edge[1:].tolist(), strict=True)]
        for u in np.unique(np.searchsorted(first, places[ids < 0], side="right") - 1):
            # Characters without a piece are spelled in bytes.
            out = []
            for p, i in zip(places[edge[u]:edge[u + 1]], ids[edge[u]:edge[u + 1]], strict=True):
                out += [i] if i >= 0 else [self.bytes[b] for b in chr(text[p]).encode()]
            result[u] = np.array(out, "<u4").tobytes()
        return result

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, without the space that encoding puts in front."""
        raw = b"".join(map(self.surface.__getitem__, ids.tolist()))
        return (raw[1:] if raw[:1] == b" " else raw).decode("utf-8", "replace")


class Encoder:
    """Encodes batches of texts; units seen before are looked up."""

    def __init__(self, model: PieceModel, most_units: int = 250_000, batch_characters: int = 100_000):
        self.model, self.most, self.batch = model, most_units, batch_characters
        self.known: dict[str, bytes] = {}

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        """Little-endian 32-bit ids of every text; none for null and empty texts."""
        if len(self.known) > self.most:
            self.known = {}
        cut = [self.model.unit.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        new = list(dict.fromkeys(u for units in cut for u in units if u not in self.known))
        at = 0
        while at < len(new):
            end, size = at, 0
            while end < len(new) and (size < self.batch):
                size += len(new[end]) + 1
                end += 1
            self.known.update(zip(new[at:end], self.model.encode_units(new[at:end]), strict=True))
            at = end
        return [b"".join(map(self.known.__getitem__, units)) for units in cut]


@cache
def encoder(model_file: str) -> Encoder:
    """The encoder of a model file, kept for the life of the Python worker."""
    return Encoder(PieceModel(model_file))


def encode_documents(docs: DataFrame, model_file: str, keep: list[str]) -> DataFrame:
    """``n_tokens``, ``ids`` (little-endian 32-bit) and ``decoded_same`` of every whole text.

    ``decoded_same`` tells whether the decoded ids give the text back. Null and
    empty texts have no ids.
    """
    def setup():
        encode = encoder(model_file)
        model = encode.model

        def work(texts: list) -> list:
            made = encode(texts)
            same = [model.decode(np.frombuffer(m, "<u4")) == (t or "").replace(SPACE, " ")
                    for m, t in zip(made, texts, strict=True)]
            return [[len(m) >> 2 for m in made], made, same]

        return work

    return map_texts(docs, keep, "n_tokens bigint, ids binary, decoded_same boolean", setup)


def default_model() -> str:
    """The byte-pair model file of the tokenizer folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_report(spark: SparkSession, tables: str, model_file: str | None = None) -> DataFrame:
    """Token count, checksum of the ids and round-trip result of every document."""
    encoded = encode_documents(documents(spark, tables), model_file or default_model(), ["doc_id"])
    return encoded.select("doc_id", "n_tokens", F.crc32("ids").alias("ids_crc32"), "decoded_same")
