"""SentencePiece encoding and decoding: Viterbi search over a double-array trie of pieces.

A text is cut into the pieces whose log scores have the greatest sum. Spaces are
part of the pieces (the model file writes them as a marker character), and one
space is put before the text, as such models expect. A character that no piece
holds becomes its UTF-8 bytes, one byte piece each, so every text can be encoded
and decoding gives back exactly the same text, a literal marker character included.

A unigram model's scores are used as they are. A byte-pair model has merge ranks
instead; its pieces then get Zipf's law for their rank as log probability.

No piece joins the end of a word with the space after it, so a text falls into
units (spaces and the word after them) that are searched on their own. Each
worker remembers the units it has met, up to a fixed number, and searches all new
units of a batch at once in numpy.

Nulls stay null, an empty text has no pieces, and an empty table gives no rows.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

MARKER = "▁"
UNITS = re.compile(rb" *[^ \n]+| +|\n")
REMEMBERED = 200_000
SEARCH_BYTES = 1 << 18
WINDOW = 1 << 10


@dataclass
class Trie:
    """A double-array trie over bytes: the child of node s by byte b is ``base[s] + b`` if ``check`` there is s."""

    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray
    """The piece that ends at a node, or -1."""

    @classmethod
    def build(cls, pieces: dict[bytes, int]) -> Trie:
        """Place each node's children where all their slots are free.

        The search goes on from where the last node of about as many children
        found room; single children fill the gaps.
        """
        size = 1 << 12
        base, check, piece = (np.full(size, v, np.int32) for v in (0, -1, -1))
        check[0] = 0
        queue, starts = [(0, 0, sorted(pieces))], [1] * 4
        while queue:
            node, depth, below = queue.pop()
            groups: dict[int, list[bytes]] = {}
            for text in below:
                if len(text) == depth:
                    piece[node] = pieces[text]
                else:
                    groups.setdefault(text[depth], []).append(text)
            if not groups:
                continue
            slots = np.fromiter(groups, np.int64)
            window = starts[min(len(slots), 3)]
            while True:
                if window + 2 * WINDOW > len(check):
                    base, check, piece = (np.concatenate([x, np.full(len(x), v, np.int32)])
                                          for x, v in ((base, 0), (check, -1), (piece, -1)))
                offsets = np.flatnonzero(check[window:window + WINDOW] < 0) + window - slots[0]
                offsets = offsets[offsets > 0]
                fits = (check[offsets[:, None] + slots] < 0).all(axis=1)
                if fits.any():
                    offset = int(offsets[fits.argmax()])
                    starts[min(len(slots), 3)] = window
                    break
                window += WINDOW
            base[node] = offset
            check[slots + offset] = node
            queue.extend((offset + byte, depth + 1, texts) for byte, texts in groups.items())
        return cls(base, check, piece)


@dataclass
class PieceModel:
    """Pieces as bytes by id, with log scores; spaces are plain spaces here."""

    texts: list[bytes]
    scores: np.ndarray
    byte_ids: np.ndarray
    trie: Trie = field(init=False)

    def __post_init__(self):
        special = set(self.byte_ids.tolist())
        own = {t: i for i, t in enumerate(self.texts) if t and i not in special}
        if any(re.search(rb"[^ ] |[^\n]\n|\n[^\n]", t) for t in own):
            raise ValueError("a piece reaches over the end of a word")
        self.trie = Trie.build(own)
        self.unknown = float(self.scores.min()) - 10

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Read a SentencePiece model file that has byte pieces."""
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2 as proto

        model = proto.ModelProto()
        with open(path, "rb") as f:
            model.ParseFromString(f.read())
        size, processor = len(model.pieces), sentencepiece.SentencePieceProcessor(model_file=path)
        texts, byte_ids = [b""] * size, np.full(256, -1, np.int32)
        for i, p in enumerate(model.pieces):
            if processor.is_byte(i):
                byte_ids[int(p.piece[3:-1], 16)] = i
                texts[i] = bytes([int(p.piece[3:-1], 16)])
            elif not (processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i)):
                texts[i] = p.piece.replace(MARKER, " ").encode()
        if (byte_ids < 0).any():
            raise ValueError("the model has no byte pieces")
        scores = np.array([p.score for p in model.pieces], np.float64)
        if model.trainer_spec.model_type == proto.TrainerSpec.BPE:
            rank = np.maximum(-scores, 0) + 1
            scores = -np.log(rank * np.log(rank.max() + 1))
        return cls(texts, scores, byte_ids)

    def search(self, units: list[bytes]) -> list[bytes]:
        """The best pieces of every unit, as packed 32-bit ids."""
        data = np.frombuffer(b"".join(units), np.uint8).astype(np.int64)
        sizes = np.fromiter(map(len, units), np.int64, len(units))
        first = np.cumsum(sizes) - sizes
        end = np.repeat(first + sizes, sizes)
        start, stop, piece = self._edges(data, end)
        score = np.where(piece >= 0, self.scores[piece], self.unknown)
        # every unit has its own run of positions, one longer than its bytes
        shift = np.repeat(np.arange(len(units)), sizes)
        left, right, step = start + shift[start], stop + shift[start], start - np.repeat(first, sizes)[start]
        order = np.argsort(step, kind="stable")
        left, right, piece, score = left[order], right[order], piece[order], score[order]
        best = np.full(len(data) + len(units), -np.inf)
        origin = first + np.arange(len(units))
        best[origin] = 0
        came, by = np.zeros(len(best), np.int64), np.zeros(len(best), np.int64)
        cuts = np.searchsorted(step[order], np.arange(sizes.max() + 1))
        for a, b in zip(cuts[:-1], cuts[1:]):
            total, to = best[left[a:b]] + score[a:b], right[a:b]
            better = total > best[to]
            to = to[better]
            best[to], came[to], by[to] = total[better], left[a:b][better], piece[a:b][better]
        return self._trace(data, origin, sizes, came, by)

    def _edges(self, data: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, stop, piece) of every piece that occurs; -1 for characters that are no piece."""
        starts, stops, pieces = [], [], []
        at, node, depth = np.arange(len(data)), np.zeros(len(data), np.int64), 0
        while len(at):
            inside = at + depth < end[at]
            at, node = at[inside], node[inside]
            to = self.trie.base[node] + data[at + depth]
            child = self.trie.check[to] == node
            at, node, depth = at[child], to[child], depth + 1
            found = self.trie.piece[node]
            hit = found >= 0
            starts.append(at[hit])
            stops.append(at[hit] + depth)
            pieces.append(found[hit].astype(np.int64))
        head = np.flatnonzero((data & 0xC0) != 0x80)
        follow = np.append(head[1:], len(data))
        whole = np.zeros(len(data) + 1, np.int64)
        for a, b in zip(starts, stops):
            np.maximum.at(whole, a, np.where(b == follow[np.searchsorted(head, a, side="right") - 1], 1, 0))
        lone = whole[head] == 0
        starts.append(head[lone])
        stops.append(follow[lone])
        pieces.append(np.full(int(lone.sum()), -1))
        return np.concatenate(starts), np.concatenate(stops), np.concatenate(pieces)

    def _trace(self, data, origin, sizes, came, by) -> list[bytes]:
        """Walk back from the ends of all units at once and pack their ids in order."""
        at, unit = origin + sizes, np.arange(len(sizes))
        units, positions, ids = [], [], []
        while len(at):
            before, piece = came[at], by[at]
            lone = piece < 0
            units.append(unit[~lone])
            positions.append(before[~lone])
            ids.append(piece[~lone])
            width = (at - before)[lone]
            if len(width):
                spot = np.repeat(before[lone], width) + np.arange(width.sum()) - np.repeat(np.cumsum(width) - width, width)
                own = np.repeat(unit[lone], width)
                units.append(own)
                positions.append(spot)
                ids.append(self.byte_ids[data[spot - own]])
            more = before > origin[unit]
            at, unit = before[more], unit[more]
        units, positions, ids = map(np.concatenate, (units, positions, ids))
        order = np.argsort(positions, kind="stable")
        packed = ids[order].astype(np.int32).tobytes()
        stops = (np.cumsum(np.bincount(units, minlength=len(sizes))) * 4).tolist()
        return [packed[a:b] for a, b in zip([0, *stops], stops)]


class Encoder:
    """Encodes texts and remembers the pieces of the units it has met."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Packed 32-bit ids of every text."""
        cut = [UNITS.findall(b" " + t) if t else [] for t in texts]
        new = list({u for units in cut for u in units if u not in self.known})
        found = self.known
        if len(found) + len(new) > REMEMBERED:
            self.known = found = {}
            new = list({u for units in cut for u in units})
        start = 0
        while start < len(new):
            stop, size = start, 0
            while stop < len(new) and (size == 0 or size + len(new[stop]) <= SEARCH_BYTES):
                size += len(new[stop])
                stop += 1
            found.update(zip(new[start:stop], self.model.search(new[start:stop])))
            start = stop
        return [b"".join(map(found.__getitem__, units)) for units in cut]


def _slices(texts: pa.Array, most: int = SEARCH_BYTES):
    """Parts of an array of about ``most`` bytes, so that cut texts never fill the memory."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, before + most, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


def encoder(spark: SparkSession, model: PieceModel):
    """A function from a text column to its piece ids (array of int)."""
    shared = spark.sparkContext.broadcast(Encoder(model))

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        ids, sizes = [], [np.zeros(1, np.int64)]
        for part in _slices(texts):
            packed = shared.value.encode([t.as_py() for t in part.cast(pa.large_binary()).fill_null(b"")])
            ids.append(np.frombuffer(b"".join(packed), np.int32))
            sizes.append(np.fromiter(map(len, packed), np.int64, len(packed)) // 4)
        offsets = pa.array(np.cumsum(np.concatenate(sizes)), pa.int32())
        return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids or [[]]).astype(np.int32)), mask=texts.is_null())

    return lambda text: encode.asNondeterministic()(text)


def decoder(spark: SparkSession, model: PieceModel):
    """A function from a column of piece ids to the text they stand for."""
    shared = spark.sparkContext.broadcast(model.texts)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        flat, stops = ids.flatten().to_numpy(), np.cumsum(pc.fill_null(pc.list_value_length(ids), 0))
        texts = shared.value
        parts = (b"".join(map(texts.__getitem__, flat[a:b].tolist()))[1:] for a, b in zip([0, *stops.tolist()], stops.tolist()))
        return pa.array([t.decode("utf-8", "replace") for t in parts], pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False))

    return lambda ids: decode(ids)

