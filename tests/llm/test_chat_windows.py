"""Formatted windows read back exactly, within the budget, each loss text once."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from tests.conftest import data_dir
from tidemark.llm.chat_windows import TOKEN, format_conversations, read_conversations
from tidemark.sources.inputs import read_input


def expected(rows):
    turns = defaultdict(list)
    for r in rows:
        turns[r.conv_id].append((r.turn is not None, r.turn or 0, r.role is not None, r.role or "",
                                 r.text is not None, r.text or ""))
    out = {}
    for conv, own in turns.items():
        own = [(t[3], t[5]) for t in sorted(own)]
        loss = "".join(text for role, text in own if role == "assistant")
        out[conv] = (len(own), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest(),
                     len(loss), hashlib.sha256(loss.encode()).hexdigest())
    return out


def check(turns, budget, history):
    windows = format_conversations(turns, budget, history)
    got = {r.conv_id: tuple(r)[1:5] for r in read_conversations(windows).collect()}
    assert got == expected(turns.collect())
    most = 0
    for w in windows.collect():
        tokens = [len(re.findall(TOKEN, t.split("\n", 1)[1])) + 4 for t in w.text.split("<|im_end|>\n")[:-1]]
        most = max(most, w.window)
        # Over the budget only if a single new turn needs more room than there is.
        assert sum(tokens) <= budget or len(tokens) - w.repeated == 1
        assert w.window == 1 or not w.loss or w.repeated >= 0
    return most


def test_all_conversations(spark):
    for scale in ("sf0.01", "odd"):
        turns = read_input(spark, data_dir(scale), "conversations")
        assert check(turns, 200, 50) > 3
        assert check(turns, 1024, 128) >= 1


def test_odd_rows(spark):
    # made-up turns: template marks, backslashes, nulls, newlines in roles, repeated rows, one huge turn
    marks = ["<|im_end|>", "<\\|", "<\\\\|x", "<", "|>", "<|im_start|>user\n", "a<", "\\", ""]
    rows = [(1, i, "assistant" if i % 2 else "user", m + n, 0) for i, (m, n) in
            enumerate((m, n) for m in marks for n in marks)]
    rows += [(2, 0, "system", "be brief", 0), (2, 1, None, None, 0), (2, 1, None, None, 0), (2, None, "a\nb\\n", "x", 0),
             (None, 1, "assistant", "no id", 0), (3, 0, "assistant", "w " * 3000, 0), (3, 1, "assistant", "end", 0)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, window int")
    check(turns, 100, 20)
    assert read_conversations(format_conversations(turns.limit(0))).count() == 0
