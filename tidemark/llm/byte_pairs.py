"""Byte-pair encoding of whole documents, and decoding.

The merges of a text depend on all of it, so a long text is the work of one
task unless it is cut.  Here it is halved until its pieces are short; tasks
encode the pieces side by side, and a tree of joins puts them together again.
At a join only the tokens near the cut can be wrong.  A window around it is
encoded anew and widened until its first token is one of the left half's and
its last token one of the right half's, at the same places.  Tokens whose
neighbours all stand as in an encoding are an encoding, so what lies outside
the window stays as it is, and the result is that of encoding the text at once.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.inputs import read_input

TOKENIZER_FILE = "byte_bpe_50k.json"
# Longest piece that is encoded at once.
PIECE_CHARS = 16_384
# Characters or token ids that a task turns into Python objects at a time.
SLICE_ITEMS = 500_000
# How byte-level tokenizers split a text before they merge: contractions, words, numbers, signs and white space.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class BytePairs:
    """A byte-level tokenizer with the bytes that each of its tokens stands for.

    ``definition`` is the JSON text that the tokenizers library reads.  Only
    plain byte-level merges are taken; a normalizer, say, is an error.
    """

    def __init__(self, definition: str):
        given = json.loads(definition)
        model, splits = given["model"], given["pre_tokenizer"]
        added = {t["content"]: t["id"] for t in given["added_tokens"]}
        merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        if (given["normalizer"] or splits["type"] != "ByteLevel" or splits["add_prefix_space"]
                or not splits["use_regex"] or merged != sorted(merged)):
            raise ValueError("not a plain byte-level tokenizer")
        shown = _shown_bytes()
        ranks = {bytes(map(shown.__getitem__, token)): i for token, i in model["vocab"].items() if token not in added}
        self.merges = tiktoken.Encoding("byte pairs", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added)
        spelled = {i: b for b, i in ranks.items()} | {i: token.encode() for token, i in added.items()}
        self.spelling = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        self.sizes = np.array([len(s) for s in self.spelling])
        # A token inside which no text begins: its first byte continues a character.
        self.continues = np.array([len(s) > 0 and s[0] & 0xC0 == 0x80 for s in self.spelling])
        # Added tokens are found before all others, so a window must hold them whole.
        self.least_window = max([16, *(len(token.encode()) for token in added)])

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text that is encoded at once."""
        return self.merges.encode_to_numpy(text, allowed_special="all").astype(np.int32)

    def decode(self, ids: list[int]) -> str:
        """The text of token ids; bytes that are no text are shown as U+FFFD."""
        return b"".join(map(self.spelling.__getitem__, ids)).decode("utf-8", "replace")

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ids of a text from those of its two parts."""
        if not len(left) or not len(right):
            return left if len(left) else right
        width = self.least_window
        while True:
            start = self._tokens_within(left[::-1], width)
            while start < len(left) and self.continues[left[len(left) - start]]:
                start += 1
            start, end = len(left) - start, self._tokens_within(right, width)
            while end < len(right) and self.continues[right[end]]:
                end += 1
            window = self.encode(self.decode([*left[start:].tolist(), *right[:end].tolist()]))
            if (start == 0 or window[0] == left[start]) and (end == len(right) or window[-1] == right[end - 1]):
                return np.concatenate([left[:start], window, right[end:]])
            width *= 2

    def _tokens_within(self, ids: np.ndarray, width: int) -> int:
        """How many tokens from the first on take at least ``width`` bytes (all, if they take fewer)."""
        # No token but an empty one takes less than a byte.
        ends = np.cumsum(self.sizes[ids[:width]])
        return min(int(np.searchsorted(ends, width)) + 1, len(ids))

    def join_all(self, parts: list[np.ndarray]) -> np.ndarray:
        """Ids of a text from those of its pieces, joined two by two."""
        while len(parts) > 1:
            parts = [self.join(*parts[i:i + 2]) if i + 1 < len(parts) else parts[i]
                     for i in range(0, len(parts), 2)]
        return parts[0]


def _shown_bytes() -> dict[str, int]:
    """Characters by which byte-level vocabularies write each byte: itself if it
    shows in Latin-1, else the next free character from U+0100 on."""
    shows = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or b >= 0xAE]
    hidden = [b for b in range(256) if b not in shows]
    return {chr(b): b for b in shows} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _once_a_task(tokenizer_file: str, spark: SparkSession) -> Callable[[], BytePairs]:
    """The tokenizer in the file, sent to the tasks and built by each at its first use."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    built: list[BytePairs] = []

    def get() -> BytePairs:
        if not built:
            built.append(BytePairs(definition.value))
        return built[0]
    return get


def pieces(text: str, longest: int) -> list[str]:
    """A text halved until no piece is longer than ``longest``."""
    halvings = max(0, (-(-len(text) // longest) - 1).bit_length())
    cuts = [len(text) * i >> halvings for i in range(2**halvings + 1)]
    return [text[a:b] for a, b in zip(cuts, cuts[1:])]


def _slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Batches cut so that the texts or lists in ``column`` hold about ``SLICE_ITEMS`` items together."""
    for batch in batches:
        values = batch.column(column)
        sizes = pc.fill_null(pc.binary_length(values) if pa.types.is_string(values.type) else pc.list_value_length(values), 0)
        part = np.cumsum(sizes.to_numpy(zero_copy_only=False)) // SLICE_ITEMS
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
        for start, end in zip(edges, edges[1:]):
            yield batch.slice(start, end - start)


def _id_lists(ids: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, ids)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*ids, np.array([], np.int32)]),
                                                                        pa.int32()))


def _encode_texts(pairs: Callable[[], BytePairs]):
    """Replace the column ``text`` by the ``ids`` of its texts; null gives none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, "text"):
            others = [c for c in batch.schema.names if c != "text"]
            ids = [pairs().encode(t or "") for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), _id_lists(ids)], [*others, "ids"])
    return run


def _cut_texts(longest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, "text"):
            for at, text in enumerate(batch.column("text").to_pylist()):
                parts = pieces(text, longest)
                same = pa.array(np.zeros(len(parts), dtype=np.int64))
                row = batch.slice(at, 1)
                yield pa.RecordBatch.from_arrays(
                    [row.column("doc_id").take(same), row.column("digest").take(same),
                     pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.string())],
                    ["doc_id", "digest", "piece", "text"])
    return run


def _join_pieces(pairs: Callable[[], BytePairs]):
    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("piece")
        place = rows.column("piece").to_numpy()
        ids = [i.values.to_numpy() for i in rows.column("ids")]
        # Rows with the same id and text send every piece as often as they are.
        copies = int((place == 0).sum())
        whole = pairs().join_all(ids[::copies])
        return pa.table({"doc_id": rows.column("doc_id").slice(0, 1).combine_chunks().take(
            pa.array([0] * copies)), "ids": _id_lists([whole] * copies)})
    return run


def encode_documents(docs: DataFrame, tokenizer_file: str, longest: int = PIECE_CHARS) -> DataFrame:
    """Token ids of every document, as the byte-level tokenizer in the file gives them.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row per row: ``doc_id`` and ``ids``.  Null and empty texts have no
    tokens; repeated rows and rows without an id are encoded like all others.
    Texts of over ``longest`` characters are cut and joined; only they are shuffled,
    and a task never holds more than one of them.
    """
    pairs = _once_a_task(tokenizer_file, docs.sparkSession)
    rows = docs.selectExpr("cast(doc_id as long) as doc_id", "text")
    is_long = F.coalesce(F.length("text") > longest, F.lit(False))
    at_once = rows.where(~is_long).mapInArrow(_encode_texts(pairs), "doc_id long, ids array<int>")
    cut = (rows.where(is_long).withColumn("digest", F.sha2("text", 256))
           .mapInArrow(_cut_texts(longest), "doc_id long, digest string, piece int, text string")
           .repartition("digest", "piece"))
    joined = (cut.mapInArrow(_encode_texts(pairs), "doc_id long, digest string, piece int, ids array<int>")
              .groupBy("doc_id", "digest").applyInArrow(_join_pieces(pairs), "doc_id long, ids array<int>"))
    return at_once.union(joined)


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``encoded`` with the ``text`` of its ``ids``, added tokens included; a null list gives null."""
    pairs = _once_a_task(tokenizer_file, encoded.sparkSession)
    others = [c for c in encoded.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, "ids"):
            texts = [None if i is None else pairs().decode(i) for i in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array(texts, pa.string())],
                                             [*others, "text"])
    kept = encoded.select(others)
    return kept.mapInArrow(run, kept.withColumn("text", F.lit("")).schema)


def document_byte_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of the token ids of every row of ``documents`` and of what they decode to.

    The tokenizer is in the folder that TOKENIZER_DIR names.
    """
    file = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    encoded = encode_documents(read_input(spark, sf_dir, "documents"), file)
    return decode_documents(encoded, file).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
