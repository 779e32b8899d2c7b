"""Groups of spellings: words one edit apart, each led to its most frequent form.

Comparing a vocabulary with itself would need all pairs, and shuffling every
possible edit some hundred rows a word.  Here tasks generate the edits of their
words and probe them against Bloom filters of the vocabulary, one per word
length, which every task holds.  Only edits that a filter knows are shuffled, to
an exact join with the vocabulary that removes the filters' false positives, so
the result does not depend on them.

A word's key is a polynomial over its letters.  The key of an edit follows from
it in one step, so edits are numbers in arrays until a filter knows one.  A
filter consists of blocks of 64 bits; a key sets and probes bits of one block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.shingles import mix
from tidemark.session import shared_root

# Runs of Latin letters, accented ones of Latin-1 included (and U+00D7 and U+00F7 between them).
WORD_PATTERN = "[A-Za-zÀ-ÿ]+"
LEAST_LETTERS = 5
LEAST_TIMES = 3
# A form is at least this many times as frequent as a word that it leads.
FORM_RATIO = 2
# Words per set of filters.  At 24 bits a word a set takes 6 MB; a larger vocabulary gets more sets, one after another.
FILTER_WORDS = 2_000_000
BITS_PER_WORD = 24
# Edits held in an array at a time.
EDITS_AT_ONCE = 2_000_000

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def text_words(docs: DataFrame) -> DataFrame:
    """Every word of every text, in small letters (only A to Z are changed): ``doc_id`` and ``word``."""
    run = F.explode(F.regexp_extract_all("text", F.lit(WORD_PATTERN), F.lit(0)))
    return docs.select("doc_id", run.alias("word")).withColumn(
        "word", F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def _terms(codes: np.ndarray) -> np.ndarray:
    """What each letter adds to a key at place 0."""
    return mix(codes.astype(np.uint64))


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.array([1] + [_BASE] * (n - 1), dtype=np.uint64), dtype=np.uint64)


def _letters(words: list[str], length: int) -> np.ndarray:
    """Code points of words of one length, a row a word."""
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32).reshape(-1, length)


def _keys(letters: np.ndarray) -> np.ndarray:
    return (_terms(letters) * _powers(letters.shape[1])).sum(axis=1, dtype=np.uint64)


def _block_and_bits(keys: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    spread = mix(keys)
    bits = np.zeros(keys.shape, dtype=np.uint64)
    for shift in (0, 6, 12, 18):
        bits |= np.uint64(1) << (spread >> np.uint64(shift) & np.uint64(63))
    return (spread >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32), bits


def _set_of(keys: np.ndarray, sets: int) -> np.ndarray:
    """Which set of filters a key belongs to."""
    return mix(keys ^ np.uint64(_BASE)) % np.uint64(sets)


def _build_filter(keys: np.ndarray) -> np.ndarray:
    filled = np.zeros(-(-len(keys) * BITS_PER_WORD // 64), dtype=np.uint64)
    blocks, bits = _block_and_bits(keys, len(filled))
    np.bitwise_or.at(filled, blocks, bits)
    return filled


def _known(keys: np.ndarray, filled: np.ndarray, number: int, sets: int) -> np.ndarray:
    """Which keys the filter of set ``number`` may hold."""
    blocks, bits = _block_and_bits(keys, len(filled))
    known = filled[blocks] & bits == bits
    return known & (_set_of(keys, sets) == number) if sets > 1 else known


def _known_edits(letters: np.ndarray, alphabet: np.ndarray, filters: dict[int, np.ndarray], number: int, sets: int
                 ) -> Iterator[tuple[int, int, int]]:
    """Edits of words of one length that the filters know: word, place and the letter put there (-1: none).

    Of two words, the longer one loses a letter, or the one with the smaller
    letter takes the greater, so each pair is met once.
    """
    length = letters.shape[1]
    terms, powers = _terms(letters), _powers(letters.shape[1])
    weighted = terms * powers
    keys = weighted.sum(axis=1, dtype=np.uint64)
    if length - 1 in filters:
        upto = np.cumsum(weighted, axis=1, dtype=np.uint64)
        shorter = upto - weighted + (keys[:, None] - upto) * np.uint64(_BASE_INVERSE)
        # Of equal letters in a row only the last one is taken out.
        differs = np.ones(letters.shape, dtype=bool)
        differs[:, :-1] = letters[:, 1:] != letters[:, :-1]
        for word, place in np.argwhere(_known(shorter, filters[length - 1], number, sets) & differs).tolist():
            yield word, place, -1
    if length in filters:
        put = _terms(alphabet)
        for place in range(length):
            changed = (keys - weighted[:, place])[:, None] + put * powers[place]
            known = _known(changed, filters[length], number, sets) & (alphabet > letters[:, place, None])
            for word, letter in np.argwhere(known).tolist():
                yield word, place, int(alphabet[letter])


def _candidates(filters, alphabet: np.ndarray, number: int, sets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_length: dict[int, list[str]] = {}
            for word in batch.column("word").to_pylist():
                by_length.setdefault(len(word), []).append(word)
            for length, words in by_length.items():
                step = max(1, EDITS_AT_ONCE // max(len(alphabet), length))
                for at in range(0, len(words), step):
                    some = words[at:at + step]
                    own, near = [], []
                    for i, place, letter in _known_edits(_letters(some, length), alphabet, filters.value, number, sets):
                        own.append(some[i])
                        near.append(some[i][:place] + (chr(letter) if letter >= 0 else "") + some[i][place + 1:])
                    yield pa.RecordBatch.from_arrays([pa.array(own, pa.string()), pa.array(near, pa.string())],
                                                     ["word", "near"])
    return run


def _place_keys(sets: int):
    """Length, key and set of filters of every word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = np.array(batch.column("word").to_pylist(), dtype=object)
            lengths = np.array(list(map(len, words)), dtype=np.int32)
            for length in np.unique(lengths).tolist():
                keys = _keys(_letters(words[lengths == length].tolist(), length))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(keys), length, np.int32)), pa.array(_set_of(keys, sets).astype(np.int32)),
                     pa.array(keys.view(np.int64))], ["length", "number", "key"])
    return run


def _filter_of_group(rows: pa.Table) -> pa.Table:
    filled = _build_filter(rows.column("key").to_numpy().view(np.uint64))
    return pa.table({"length": rows.column("length").slice(0, 1).combine_chunks(),
                     "number": rows.column("number").slice(0, 1).combine_chunks(),
                     "filled": pa.array([filled.tobytes()], pa.binary())})


def near_words(vocabulary: DataFrame, filter_words: int = FILTER_WORDS) -> DataFrame:
    """All pairs of words of ``vocabulary`` that one inserted, deleted or replaced letter tells apart.

    ``vocabulary`` has distinct words in ``word`` and must be cheap to read more
    than once.  Returns each pair once, as ``word`` and ``near``.
    """
    spark = vocabulary.sparkSession
    words = vocabulary.select("word").where("length(word) > 0")
    # Bounded by the number of letters there are.
    alphabet = np.array(sorted(ord(r[0]) for r in words.select(F.explode(F.split("word", ""))).distinct().collect()),
                        dtype=np.uint32)
    sets = max(1, -(-words.count() // filter_words))
    placed = words.mapInArrow(_place_keys(sets), "length int, number int, key long")
    found = words.select("word", F.col("word").alias("near")).limit(0)
    for number in range(sets):
        built = (placed.where(F.col("number") == number).groupBy("length", "number")
                 .applyInArrow(_filter_of_group, "length int, number int, filled binary").collect())
        filters = spark.sparkContext.broadcast({r.length: np.frombuffer(r.filled, dtype=np.uint64) for r in built})
        found = found.union(words.mapInArrow(_candidates(filters, alphabet, number, sets), "word string, near string"))
    return found.join(words.select(F.col("word").alias("near")), "near").select("word", "near")


def spelling_forms(words: DataFrame, least_letters: int = LEAST_LETTERS, least_times: int = LEAST_TIMES,
                   filter_words: int = FILTER_WORDS) -> DataFrame:
    """Lead every frequent word to its form and its root.

    ``words`` has a row per occurrence; only ``word`` is read and nulls are
    ignored.  Words of fewer letters or occurrences than asked for take no
    part.  Returns per distinct word: ``word``, ``form`` (the most frequent
    near word, of equal ones the first in code-point order, if it is at least
    twice as frequent; else null), ``root`` (the end of the chain of forms, or
    the word itself), ``n``, ``n_near`` and ``form_n``.
    """
    shared_root(words.sparkSession)
    vocabulary = (words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
                  .where(F.col("n") >= least_times).checkpoint())
    pairs = near_words(vocabulary, filter_words)
    counted = (pairs.join(vocabulary, "word")
               .join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near"))
    links = counted.select(F.inline(F.array(
        F.struct(F.col("word"), F.col("near"), F.col("near_n")),
        F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))))
    best = links.groupBy("word").agg(F.count("*").alias("n_near"),
                                     F.min(F.struct((-F.col("near_n")).alias("_less"), F.col("near"))).alias("_best"))
    leads = -F.col("_best._less") >= FORM_RATIO * F.col("n")
    forms = (vocabulary.join(best, "word", "left")
             .select("word", F.when(leads, F.col("_best.near")).alias("form"), "n",
                     F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
                     F.when(leads, -F.col("_best._less")).alias("form_n")).checkpoint())
    return forms.join(_roots(forms), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(forms: DataFrame) -> DataFrame:
    """The end of each chain of forms.  Every pass doubles the steps taken, and as
    counts double from form to form, a chain has few."""
    roots = forms.where("form is not null").select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        moved = roots.join(further, "root", "left").select(
            "word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")).checkpoint()
        roots = moved.drop("_moved")
        if moved.where("_moved").isEmpty():
            return roots
