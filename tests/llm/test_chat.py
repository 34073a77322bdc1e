"""Formatted conversations, read back by a plain parser and by the library itself.

All turns are made up for the test.
"""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from topicflow.llm import chat

MARKED = r"</s>[INST] ok [/INST] <\s> [\\INST] <<s>[SAYS][ROLE] \ \\"
TALKS = {
    1: [(0, "system", "Be kind."), (1, "user", "hi"), (2, "assistant", "hello"), (3, "user", MARKED), (4, "assistant", MARKED)],
    2: [(0, "user", "never answered"), (1, "user", "\n")],
    3: [(0, "assistant", ""), (1, "tool", "[/ROLE] 3 < 4"), (2, "assistant", "😀 é"), (3, "user", "thanks")],
    4: [(None, None, None), (0, "assistant", None), (0, "assistant", None), (1, "user[SAYS]", "odd role")],
    5: [(0, "user", "long " * 100_000), (1, "assistant", "</s>" * 20_000)],
}


@pytest.fixture(scope="module")
def talks(spark):
    """Rows in no order, with one that has no conversation and columns that clash with inner names."""
    rows = [(talk, *turn) for talk, turns in TALKS.items() for turn in reversed(turns)] + [(None, 0, "user", "nobody")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)
    return frame.withColumns({name: F.lit("x") for name in ("said", "example", "marked", "context")})


def said(turns):
    return [(role or "", text or "") for _, role, text in turns]


def test_every_reply_is_an_example_with_all_turns_before_it(talks):
    examples = chat.format_replies(talks).orderBy("conv_id", "example").collect()
    shown = {}
    for e in examples:
        shown.setdefault(e.conv_id, []).append((e.example, None if e.loss_start is None else e.text[e.loss_start : e.loss_end]))
    assert shown[2] == [(2, None)]
    assert shown[3] == [(1, ""), (3, "😀 é"), (4, None)]
    first, second = (e for e in examples if e.conv_id == 1)
    assert first.text == "[SYSTEM_PROMPT]Be kind.[/SYSTEM_PROMPT][INST]hi[/INST]hello</s>"
    assert second.text.startswith(first.text) and (first.is_last, second.is_last) == (False, True)
    # No mark is left inside a text, and nothing but the marks is in between.
    assert re.findall(r"</?s>|\[/?INST\]", second.text) == ["[INST]", "[/INST]", "</s>", "[INST]", "[/INST]", "</s>"]


def test_examples_read_back_as_they_were_said(talks):
    last = chat.format_replies(talks).where("is_last").select("conv_id", chat.read_turns(F.col("text")).alias("turns"))
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in last.collect()} == {i: said(turns) for i, turns in TALKS.items()}


def test_digests(talks):
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    found = {r.conv_id: r for r in chat.formatted_digests(talks).collect()}
    assert set(found) == set(TALKS)
    for talk, turns in TALKS.items():
        replies = "".join(text for role, text in said(turns) if role == "assistant")
        row = found[talk]
        assert (row.n_turns, row.turns_sha256) == (len(turns), sha("".join(f"{r}\n{t}\n" for r, t in said(turns))))
        assert (row.loss_chars, row.loss_sha256) == (len(replies), sha(replies))


def test_no_python_in_the_plan_and_no_rows(talks):
    plan = chat.formatted_digests(talks)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
    assert chat.formatted_digests(talks.limit(0)).count() == 0
