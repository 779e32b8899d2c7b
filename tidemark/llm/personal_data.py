"""Personal data in texts: e-mail and IP addresses, payment cards, phone numbers.

Fixed rules find the plain forms.  A semi-Markov conditional random field then
reads the surroundings of digits and @ signs again: it scores whole candidate
spans by their shape, length, checks and neighbours, and chooses boundaries
and kinds together, so forms the rules miss are added.  Its weights are fitted
on a bounded sample of the same corpus that the rules have labelled, and on
made-up numbers in forms that the rules do not know.
"""

from __future__ import annotations

import math
import random
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.inputs import read_input

KINDS = ("email", "ip", "card", "phone")
# Passages that the weights are fitted on, at most; longest entity in tokens.
TRAINING_PASSAGES = 400
MAX_TOKENS = 24
# A span is added if its score, a log-odds against "no entity", exceeds this.
MARGIN = 2.0

# Ways to write numbers, # being any digit, and ways that other numbers are written.
FORMS = {
    "phone": ("(###) ###-####", "(###) ### ####", "###-###-####", "###.###.####", "0## #### ####", "0### ### ####",
              "0#### ######", "(0##) #### ####", "+# (###) ###-####", "+## ## #### ####"),
    "card": ("####.####.####.####", "####-####-####-####", "#### #### #### ####", "#### ###### #####"),
    None: ("####-####", "####-######", "##########", "############", "####-##-## ##:##:##", "##/##/#### ##:##", "#.##.#####",
           "###-#-##-######-#", "#,###,###,###", "#### #### ####", "##-#######-##", "####.####.####.####",
           "#### #### #### ####", "#### - #### ####", "##.## ##.## ##.##", "### ### ###"),
}
EXAMPLES_PER_FORM = 12

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_END = re.compile(r"[A-Za-z0-9._%+-]+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Words with a digit or an @ sign, with what stands between them.
_PASSAGE = re.compile(r"[^\s@0-9]{0,40}+[@0-9]\S{0,60}+(?:[ ]\S{0,20}?[@0-9]\S{0,60}+){0,8}")
_TOKEN = re.compile(r"[0-9]+|[A-Za-z]+|\s+|.", re.S)

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    """Whether the digits end in the right check digit of a payment card."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _is_kind(kind: str, text: str) -> bool:
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in text.split("."))
    digits = _digits(text)
    if kind == "card":
        return 13 <= len(digits) <= 19 and passes_luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches around each @ sign; a match takes all characters before the sign that can belong to it."""
    end = at = 0
    while (at := text.find("@", at)) >= 0:
        start = at
        while start > end and _LOCAL_END.fullmatch(text, start - 1, start):
            start -= 1
        domain = _DOMAIN.match(text, at + 1)
        at += 1
        if domain and start < at - 1:
            yield start, domain.end()
            end = at = domain.end()


def rule_spans(text: str) -> list[Span]:
    """What the fixed rules find, by kind and then by start (in code points)."""
    found = [("email", *span) for span in _emails(text)]
    for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
        found += [(kind, *m.span()) for m in pattern.finditer(text) if _is_kind(kind, m[0])]
    return found


def example_passages() -> list[tuple[str, dict[tuple[int, int], str]]]:
    """Made-up numbers in all ``FORMS``, each with its spans; the same ones each time."""
    dice, out = random.Random(7), []
    for kind, forms in FORMS.items():
        for form in forms:
            for i in range(EXAMPLES_PER_FORM):
                number = re.sub("#", lambda _: str(dice.randrange(1, 10)), form)
                if len(_digits(number)) >= 13:
                    # Exactly one last digit passes the check, which cards do and others do not.
                    number = next(n for d in "0123456789" if passes_luhn(_digits(n := number[:-1] + d)) == (kind == "card"))
                start, end = (("", ""), ("", "."), ("", ", ext"), ("no:", " a1"))[i % 4]
                out.append((start + number + end, {(len(start), len(start + number)): kind} if kind else {}))
    return out


def _features(text: str, start: int, end: int) -> list[str]:
    """Properties of a whole span: its shape, size, checks and neighbours."""
    span = text[start:end]
    runs = r"[A-Za-z0-9]+(?:[._%+-]+[A-Za-z0-9]+)*" if "@" in span else "[A-Za-z]+"
    shape = re.sub("[0-9]+", "9", re.sub(runs, "a", span))
    digits = _digits(span)
    # Does the text go on, at once or after one joining character?
    goes_on = (bool(re.match(r"[._%@-]?[A-Za-z0-9]", text[end:end + 2])),
               bool(re.search(r"[A-Za-z0-9][._%@-]?$", text[max(0, start - 2):start])))
    out = ["bias", f"shape={shape[:24]}", f"digits={'any' if '@' in span else min(len(digits), 20)}",
           f"goes_on={goes_on}", f"first={shape[0]}", f"last={shape[-1]}"]
    if "@" not in span:
        out.append("sizes=" + re.sub("[0-9]+", lambda m: str(len(m[0])), re.sub("[A-Za-z]+", "a", span))[:24])
    if 13 <= len(digits) <= 19:
        out.append(f"luhn={passes_luhn(digits)}")
    if shape == "9.9.9.9":
        out.append(f"octets={_is_kind('ip', span)}")
    if "@" in span:
        out.append(f"address={bool(_LOCAL_END.match(span)) and bool(_DOMAIN.fullmatch(span.partition('@')[2]))}")
    return out


def _segments(text: str) -> tuple[int, list[tuple[int, int, int, int, list[str]]]]:
    """Number of tokens, and candidates as (first token, end token, start, end, features)."""
    bounds = [m.span() for m in _TOKEN.finditer(text)]
    out = []
    for i, (start, _) in enumerate(bounds):
        if not (text[start].isalnum() or text[start] in "+("):
            continue
        for j in range(i, min(len(bounds), i + MAX_TOKENS)):
            end = bounds[j][1]
            if text[end - 1].isalnum() and ("@" in text[start:end] or len(_digits(text[start:end])) >= 4):
                out.append((i, j + 1, start, end, _features(text, start, end)))
    return len(bounds), out


Weights = dict[tuple[str, str], float]


def fit_weights(passages: list[str], examples: list[tuple[str, dict[tuple[int, int], str]]] = (), rounds: int = 12,
                rate: float = 0.3, decay: float = 1e-3) -> Weights:
    """Weights that make the rules' spans in the passages, and the given ones in the
    examples, likely among all ways to cut them.

    Each round adds, for every passage, the features of its labelled spans and
    takes away what the present weights expect (forward and backward sums over
    all sequences of spans).
    """
    weights: Weights = {}
    squares: Weights = {}
    labelled = [(p, {(s, e): k for k, s, e in rule_spans(p)}) for p in passages] + list(examples)
    lattices = [(_segments(text), spans) for text, spans in labelled]
    for _ in range(rounds):
        for (size, segments), gold in lattices:
            arcs = [(i, j, k, f, sum(weights.get((k, x), 0.0) for x in f), gold.get((s, e)) == k)
                    for i, j, s, e, f in segments for k in KINDS]
            ahead, back = [0.0] + [-math.inf] * size, [-math.inf] * size + [0.0]
            ending: dict[int, list] = {}
            starting: dict[int, list] = {}
            for arc in arcs:
                ending.setdefault(arc[1], []).append(arc)
                starting.setdefault(arc[0], []).append(arc)
            for t in range(1, size + 1):
                ahead[t] = _log_sum([ahead[t - 1]] + [ahead[a[0]] + a[4] for a in ending.get(t, ())])
            for t in range(size - 1, -1, -1):
                back[t] = _log_sum([back[t + 1]] + [back[a[1]] + a[4] for a in starting.get(t, ())])
            for i, j, kind, features, score, true in arcs:
                push = true - math.exp(min(0.0, ahead[i] + score + back[j] - ahead[size]))
                if abs(push) > 1e-3:
                    for x in features:
                        key = (kind, x)
                        g = push - decay * weights.get(key, 0.0)
                        squares[key] = squares.get(key, 1e-2) + g * g
                        weights[key] = weights.get(key, 0.0) + rate * g / math.sqrt(squares[key])
    return weights


def _log_sum(values: list[float]) -> float:
    top = max(values)
    return top + math.log(sum(math.exp(v - top) for v in values))


def decode_spans(passage: str, weights: Weights) -> list[Span]:
    """The best-scored sequence of spans, found left to right over token positions."""
    size, segments = _segments(passage)
    ending: dict[int, list] = {}
    for i, j, start, end, features in segments:
        score, kind = max((sum(weights.get((k, x), 0.0) for x in features), k) for k in KINDS)
        if score > MARGIN:
            ending.setdefault(j, []).append((i, score, (kind, start, end)))
    best: list[tuple[float, int, Span | None]] = [(0.0, 0, None)]
    for t in range(1, size + 1):
        best.append(max([(best[t - 1][0], t - 1, None)]
                        + [(best[i][0] + score, i, span) for i, score, span in ending.get(t, ())],
                        key=lambda b: b[0]))
    found, t = [], size
    while t > 0:
        _, t, span = best[t]
        if span:
            found.append(span)
    return found[::-1]


def find_spans(text: str | None, weights: Weights) -> tuple[list[Span], list[Span]]:
    """The rules' spans, and those together with what the field adds beside them."""
    if not text:
        return [], []
    rules = rule_spans(text)
    if not weights:
        return rules, rules
    taken = sorted((s, e) for _, s, e in rules)
    added, at = [], 0
    for m in _PASSAGE.finditer(text):
        if "@" not in m[0] and len(_digits(m[0])) < 9:
            continue
        for kind, start, end in decode_spans(m[0], weights):
            start, end = start + m.start(), end + m.start()
            while at < len(taken) and taken[at][1] <= m.start():
                at += 1
            near = at
            while near < len(taken) and taken[near][1] <= start:
                near += 1
            if near == len(taken) or taken[near][0] >= end:
                added.append((kind, start, end))
    return rules, sorted(rules + added, key=lambda s: (KINDS.index(s[0]), s[1], s[2]))


def mask(text: str | None, spans: list[Span]) -> str | None:
    """The text with each span replaced by the name of its kind; overlapping spans become one."""
    out, end = [], 0
    for kind, start, stop in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= end:
            out += [text[end:start], f"<{kind}>"]
        end = max(end, stop)
    return text if not out else "".join(out) + text[end:]


def learn_weights(docs: DataFrame) -> Weights:
    """Fit the field on passages of the corpus: the same ones for the same documents."""
    def passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [m[0] for text in batch["text"] for m in _PASSAGE.finditer(text)
                     if "@" in m[0] or len(_digits(m[0])) >= 9]
            yield pd.DataFrame({"passage": found}, dtype=object).drop_duplicates()
    # A sixteenth of the documents with such characters is plenty to draw from.
    sample = (docs.select(F.col("text")).where("text rlike '[@0-9]' and pmod(xxhash64(text), 16) = 0")
              .mapInPandas(passages, "passage string").distinct()
              .orderBy(F.xxhash64("passage"), "passage").limit(TRAINING_PASSAGES))
    return fit_weights([r.passage for r in sample.collect()], example_passages())


def _find(weights, change: Callable) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [None if pd.isna(t) else t for t in batch["text"]]
            yield change(batch, texts, [find_spans(t, weights.value) for t in texts])
    return run


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every text.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row per row: ``doc_id``, ``rules`` and ``spans``, arrays of ``kind``,
    ``start`` and ``end`` (code points, end exclusive) by kind and start.
    ``spans`` holds all of ``rules``.  Null and empty texts have none.
    """
    def spans(batch, _, found):
        return pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64").array,
                             "rules": [[dict(zip(("kind", "start", "end"), s)) for s in f[0]] for f in found],
                             "spans": [[dict(zip(("kind", "start", "end"), s)) for s in f[1]] for f in found]})
    weights = docs.sparkSession.sparkContext.broadcast(learn_weights(docs))
    kind = "array<struct<kind: string, start: int, end: int>>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        _find(weights, spans), f"doc_id long, rules {kind}, spans {kind}")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The same rows with personal data in ``text`` replaced by its kind, as in ``<email>``."""
    def masked(batch, texts, found):
        return batch.assign(text=[mask(t, f[1]) for t, f in zip(texts, found)])
    weights = docs.sparkSession.sparkContext.broadcast(learn_weights(docs))
    rest = docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("rest"), "text")
    return rest.mapInPandas(_find(weights, masked), rest.schema).select(
        *["text" if c == "text" else F.col("rest")[c].alias(c) for c in docs.columns])


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and positions of personal data in every row of ``documents``."""
    def joined(column: str):
        return F.concat_ws(",", F.transform(column, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))

    def count(kind: str):
        return F.size(F.filter("rules", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    counts = [count(kind) for kind in KINDS]
    return find_personal_data(read_input(spark, sf_dir, "documents")).select(
        "doc_id", *counts, F.sha2(joined("rules"), 256).alias("base_sha256"), joined("spans").alias("spans"))
