"""SentencePiece encoding with seeded merge dropout, and decoding.

A text is cut into units (the spaces before a word and the word), because no
vocabulary piece spans two of them.  Within a unit, an agenda holds the merges
of neighbouring pieces that the vocabulary allows; the best-scored, leftmost
one is applied until none is left.  Dropout skips a candidate if a hash of the
seed, the document, the unit's position in it, the place and the two pieces
falls below the dropout rate.  Every occurrence of a word is thus cut anew,
while the same seed repeats the whole segmentation and another seed (one per
epoch, say) gives another.  Either way decoding gives back the text exactly.

A merge is drawn for when its turn comes, since those whose turn never comes
make no difference.  Short units are merged side by side in numpy arrays, one
step of every unit's agenda at a time; long units have a heap of their own.
"""

from __future__ import annotations

import heapq
import os
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.shingles import mix
from tidemark.sources.inputs import read_input

MODEL_FILE = "piece_bpe_32k.model"
SEED = 17
DROPOUT = 0.1
LONG_UNIT = 64
# Slots of the table of merges, as a power of two: far more than merges.
PAIR_BITS = 20
# Texts encoded at a time, and units merged side by side: few enough for the
# arrays to stay in the processor's cache.
SLICE_TEXTS = 50
SIDE_BY_SIDE = 4000

_SPACE, _MARK = 0x20, 0x2581
_NO_MERGE = np.iinfo(np.int32).max
# Symbols are ids of pieces, then characters outside the vocabulary; the last one is none.
_SYMBOL_BITS, _ORDER_BITS = 21, 20
_NONE = 2**_SYMBOL_BITS - 1


def _places(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two slots of the pair table in which each key may stand."""
    spread = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return ((spread >> np.uint64(64 - PAIR_BITS)).view(np.int64),
            (spread >> np.uint64(64 - 2 * PAIR_BITS) & np.uint64(2**PAIR_BITS - 1)).view(np.int64))


def _pair_table(keys: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """Place every key, with its order, in one of its two slots, moving earlier ones over where needed."""
    slots = dict(zip(keys.tolist(), np.stack(_places(keys), axis=1).tolist()))
    table = [-1] * 2**PAIR_BITS
    for entry in (keys << _ORDER_BITS | orders).tolist():
        at = slots[entry >> _ORDER_BITS][0]
        while entry >= 0:
            entry, table[at] = table[at], entry
            if entry >= 0:
                first, second = slots[entry >> _ORDER_BITS]
                at = second if first == at else first
    return np.array(table, dtype=np.int64)


@dataclass
class Vocabulary:
    """Pieces of a SentencePiece BPE model with byte fallback."""
    pieces: list[bytes]       # the bytes that each id stands for
    char_symbols: np.ndarray  # symbol of each single character
    byte_ids: np.ndarray      # id of each byte
    pairs: np.ndarray         # hash table of the pairs that may merge, with the order of what they give
    by_order: np.ndarray      # the id at each place in the order of merging

    @classmethod
    def load(cls, model_file: str) -> Vocabulary:
        """Read a model file; the model must keep texts as they are (no normalisation)."""
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        plain = {model.id_to_piece(i): i for i in range(size)
                 if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        pieces, byte_ids = [b""] * size, np.zeros(256, dtype=np.int64)
        char_symbols = size + np.arange(0x110000)
        for i in range(size):
            if model.is_byte(i):
                byte = int(model.id_to_piece(i)[1:-1], 16)
                pieces[i], byte_ids[byte] = bytes([byte]), i
        for piece, i in plain.items():
            pieces[i] = piece.replace("▁", " ").encode()
            if len(piece) == 1:
                char_symbols[ord(piece)] = i
        # A space is written as the mark; the mark itself goes through its bytes.
        char_symbols[_SPACE], char_symbols[_MARK] = char_symbols[_MARK], size + _MARK
        by_order = np.lexsort((np.arange(size), [-model.get_score(i) for i in range(size)]))
        merges = np.array([(plain[p[:k]], plain[p[k:]], i) for p, i in plain.items()
                           for k in range(1, len(p)) if p[:k] in plain and p[k:] in plain], dtype=np.int64).reshape(-1, 3)
        pairs = _pair_table(merges[:, 0] << _SYMBOL_BITS | merges[:, 1], np.argsort(by_order)[merges[:, 2]])
        return cls(pieces, char_symbols, byte_ids, pairs, by_order)

    def orders(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Place in the order of merging of what each pair of neighbours gives; -1 if they may not merge."""
        key = left << _SYMBOL_BITS | right
        first, second = _places(key)
        one, other = self.pairs[first], self.pairs[second]
        found = np.where(one >> _ORDER_BITS == key, one, other)
        return np.where(found >> _ORDER_BITS == key, found & (2**_ORDER_BITS - 1), -1)

    def skips(self, key: np.ndarray, left: np.ndarray, right: np.ndarray, place: np.ndarray,
              dropout: float) -> np.ndarray:
        """Whether occurrences of units, given by their keys, skip these merges."""
        merge = mix((left * len(self.pieces) + right).view(np.uint64) * np.uint64(65537) + place.view(np.uint64))
        return (mix(key + merge) >> np.uint64(11)) < np.uint64(int(dropout * 2**53))

    def decode(self, ids: list[int]) -> str:
        """The text that the ids were made from."""
        return b"".join(map(self.pieces.__getitem__, ids)).decode("utf-8", "surrogatepass")[1:]


def _merge_side_by_side(vocabulary: Vocabulary, symbols: np.ndarray, key: np.ndarray,
                        dropout: float) -> None:
    """Run the agendas of many units, each a column of ``symbols`` between two rows of no symbol.

    The merged piece takes the place of its first symbol, and no symbol that of the others.
    """
    width = symbols.shape[1]
    # rank: order of the merge each symbol may enter with its right neighbour, then its place.
    ranks = np.full(symbols.shape, _NO_MERGE, dtype=np.int32)
    order = vocabulary.orders(symbols[1:-1], symbols[2:])
    place = np.arange(len(order))[:, None]
    ranks[1:-1] = np.where(order >= 0, order * LONG_UNIT + place, _NO_MERGE)
    symbol, rank = symbols.reshape(-1), ranks.reshape(-1)
    after = np.arange(len(symbol)) + width
    before = after - 2 * width
    while True:
        best = ranks.min(axis=0)
        unit = np.flatnonzero(best != _NO_MERGE)
        if not len(unit):
            return
        order, place = np.divmod(best[unit].astype(np.int64), LONG_UNIT)
        at = (place + 1) * width + unit
        right = after[at]
        if dropout:
            skip = vocabulary.skips(key[unit], symbol[at], symbol[right], place, dropout)
            rank[at[skip]] = _NO_MERGE
            at, right, order, place = at[~skip], right[~skip], order[~skip], place[~skip]
        symbol[at] = vocabulary.by_order[order]
        symbol[right], rank[right] = _NONE, _NO_MERGE
        after[at] = following = after[right]
        before[following] = at
        # Only the pairs on both sides of a merged piece are new.
        left = before[at]
        fresh = np.concatenate([left, at])
        order = vocabulary.orders(symbol[fresh], symbol[np.concatenate([at, following])])
        rank[fresh] = np.where(order >= 0, order * LONG_UNIT + np.concatenate([left // width - 1, place]), _NO_MERGE)


def _merge_long(vocabulary: Vocabulary, symbols: list[int], key: np.ndarray, dropout: float) -> list[int]:
    """The same agenda for one unit, as a heap over a linked list."""
    size = len(symbols)
    before, after = list(range(-1, size - 1)), list(range(1, size + 1))

    def offers(places: list[int]) -> list[tuple[int, int, int, int]]:
        places = [p for p in places if p >= 0 and after[p] < size]
        left = np.array([symbols[p] for p in places], dtype=np.int64)
        right = np.array([symbols[after[p]] for p in places], dtype=np.int64)
        order = vocabulary.orders(left, right)
        order[vocabulary.skips(key, left, right, np.array(places, dtype=np.int64), dropout)] = -1
        return [o for o in zip(order.tolist(), places, left.tolist(), right.tolist()) if o[0] >= 0]
    agenda = offers(list(range(size)))
    heapq.heapify(agenda)
    while agenda:
        order, p, left, right = heapq.heappop(agenda)
        q = after[p]
        if symbols[p] != left or q >= size or symbols[q] != right:
            continue
        symbols[p], symbols[q], after[p] = int(vocabulary.by_order[order]), _NONE, after[q]
        if after[q] < size:
            before[after[q]] = p
        for offer in offers([before[p], p]):
            heapq.heappush(agenda, offer)
    return symbols


class Encoder:
    """Encodes texts, drawing for every occurrence of a unit."""

    def __init__(self, vocabulary: Vocabulary, seed: int = SEED, dropout: float = DROPOUT) -> None:
        self.vocabulary, self.dropout = vocabulary, dropout
        self.seed = mix(np.array([seed], dtype=np.uint64))

    def _merge(self, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> None:
        """Merge within units, given by where they start and their sizes; merged symbols become none."""
        by_size = np.argsort(sizes.astype(np.int32), kind="stable")
        n_short = int(np.searchsorted(sizes[by_size], LONG_UNIT, side="right"))
        for first in range(0, n_short, SIDE_BY_SIDE):
            units = by_size[first:min(first + SIDE_BY_SIDE, n_short)]
            place = np.arange(sizes[units[-1]])[:, None]
            inside = place < sizes[units]
            at = (starts[units] + place)[inside]
            columns = np.full((len(place) + 2, len(units)), _NONE)
            columns[1:-1][inside] = symbols[at]
            _merge_side_by_side(self.vocabulary, columns, keys[units], self.dropout)
            symbols[at] = columns[1:-1][inside]
        for i in by_size[n_short:].tolist():
            own = slice(starts[i], starts[i] + sizes[i])
            symbols[own] = _merge_long(self.vocabulary, symbols[own].tolist(), keys[i:i + 1], self.dropout)

    def _spelled(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids with characters outside the vocabulary written as their bytes, and how many each symbol gives."""
        codes = symbols - len(self.vocabulary.pieces)
        strange = (codes >= 0) & (symbols != _NONE)
        times = (symbols != _NONE).astype(np.int64)
        if not strange.any():
            return symbols[times > 0], times
        codes = codes[strange]
        times[strange] += (codes >= 0x80).astype(np.int64) + (codes >= 0x800) + (codes >= 0x10000)
        data = codes.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass").encode("utf-8", "surrogatepass")
        ids = np.repeat(symbols, times)
        ids[np.repeat(strange, times)] = self.vocabulary.byte_ids[np.frombuffer(data, dtype=np.uint8)]
        return ids, times

    def encode(self, texts: list[str | None], documents: list[int] | None = None) -> list[np.ndarray]:
        """Token ids per text; a null text gives none, an empty one a single space.

        ``documents`` are the numbers that the draws depend on; by default all are 0.
        """
        own = [" " + t if t is not None else "" for t in texts]
        ends = np.cumsum([len(t) for t in own], dtype=np.int64)
        codes = np.frombuffer("".join(own).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        if not len(codes):
            return [np.empty(0, dtype=np.int32) for _ in texts]
        # A unit starts at each text and at each space after another character.
        space = codes == _SPACE
        opens = space & ~np.concatenate([[False], space[:-1]])
        firsts = np.concatenate([[0], ends[:-1]])
        opens[firsts[firsts < ends]] = True
        starts = np.flatnonzero(opens)
        first_units = np.searchsorted(starts, firsts)
        n_units = np.diff(np.append(first_units, len(starts)))
        position = np.arange(len(starts)) - np.repeat(first_units, n_units)
        document = mix(np.array(documents or [0] * len(texts), dtype=np.int64).view(np.uint64) + self.seed)
        keys = mix(np.repeat(document, n_units) + position.view(np.uint64))
        symbols = self.vocabulary.char_symbols[codes]
        self._merge(symbols, starts, np.diff(np.append(starts, len(codes))), keys)
        ids, times = self._spelled(symbols)
        return np.split(ids.astype(np.int32), np.concatenate([[0], np.cumsum(times)])[ends[:-1]])


def _encode(vocabulary, seed: int, dropout: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary.value, seed, dropout)
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_TEXTS):
                rows = batch.slice(at, SLICE_TEXTS)
                numbers, texts = (rows.column(name).to_pylist() for name in ("doc_id", "text"))
                # Texts without an id draw by what they say.
                ids = encoder.encode(texts, [zlib.crc32((t or "").encode("utf-8", "surrogatepass"))
                                             if i is None else i for i, t in zip(numbers, texts)])
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array([len(i) for i in ids], pa.int64()),
                     pa.array(ids, pa.list_(pa.int32())),
                     pa.array([encoder.vocabulary.decode(i.tolist()) == (t or "") for i, t in zip(ids, texts)])],
                    ["doc_id", "n_tokens", "token_ids", "lossless"])
    return run


def encode_documents(docs: DataFrame, model_file: str, seed: int = SEED,
                     dropout: float = DROPOUT) -> DataFrame:
    """Token ids of every document, checked by decoding them.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row per row: ``doc_id``, ``n_tokens``, ``token_ids`` and ``lossless``
    (decoding gave the text back).  A null text has no tokens; an empty text
    has the one that stands for the space before every text.  Rows with the
    same id and text get the same tokens under one seed.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary.load(model_file))
    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(
        _encode(vocabulary, seed, dropout),
        "doc_id long, n_tokens long, token_ids array<int>, lossless boolean")


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of every row of ``documents``; the model is in the folder TOKENIZER_DIR names."""
    return encode_documents(read_input(spark, sf_dir, "documents"),
                            os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
