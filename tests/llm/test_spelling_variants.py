"""Near words, forms and roots against a lookup of all edits."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from tests.conftest import data_dir
from tidemark.llm import spelling_variants
from tidemark.sources.inputs import read_input


def edits(word: str, alphabet: set[str]) -> set[str]:
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in alphabet}
            | {a + c + b for a, b in cuts for c in alphabet}) - {word}


def plain_forms(words: list[str]) -> set[tuple]:
    counts = {w: n for w, n in Counter(words).items() if len(w) >= 5 and n >= 3}
    alphabet = set("".join(counts))
    near = {w: edits(w, alphabet) & counts.keys() for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None
    out = set()
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        out.add((word, form[word], root, counts[word], len(near[word]), counts.get(form[word])))
    return out


def rows(spark, words):
    return spark.createDataFrame([(w,) for w in words], "word string")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_words_of_all_documents(spark, scale):
    docs = read_input(spark, data_dir(scale), "documents")
    texts = [r.text or "" for r in docs.select("text").collect()]
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t)]
    found = spelling_variants.spelling_forms(spelling_variants.text_words(docs)).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == plain_forms(words)


@pytest.mark.parametrize("filter_words", [10, 10**6])
def test_chains_ties_and_repeated_letters(spark, filter_words):
    times = {"colour": 50, "colours": 20, "coloours": 9, "color": 50, "colouur": 3, "aaaaa": 3, "aaaaaa": 7, "aaaaaaa": 14,
             "élève": 3, "elève": 6, "elevé": 6, "eleve": 12, "zebra": 2, "zebras": 9, "abcd": 90, "abcde": 3, "bacde": 8,
             "x" * 900: 3, "x" * 899 + "y": 6, "naïve\U0001f600": 3, "naive\U0001f600": 8}
    words = [w for w, n in times.items() for _ in range(n)] + [None, ""]
    found = spelling_variants.spelling_forms(rows(spark, words), filter_words=filter_words).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == plain_forms([w for w in words if w])


def test_no_words(spark):
    assert spelling_variants.spelling_forms(rows(spark, [None, "few", "lonely"])).count() == 0
