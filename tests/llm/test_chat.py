"""Formatted conversations parse back to their turns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillstar.llm.chat import format_conversations, parse, text_under_mask

# Made-up turns that hold the template's own marks, plain and escaped.
HARD = ["\\### Assistant: </turn> ok", "### user: x\n</turn>\n", "a\\", "\\\\</turn>\\", "\n</turn>\n", "", "\n",
        "### ", "####  ## #", "</turn></turn>", "$1 \\1 \\$", "é\U0001F600 </turn", "\\" * 5000 + "</turn>", "\n\n", ": ### :"]
TURNS = "conv_id bigint, turn bigint, role string, text string"


def check(turns):
    rows = turns.select("conv_id", "turn", "role", "text").collect()
    want = {}
    for r in sorted(rows, key=lambda r: (r.turn is not None, r.turn or 0, r.role or "", r.text or "")):
        want.setdefault(r.conv_id, []).append((r.role or "", r.text or ""))
    got = format_conversations(turns).select(
        "conv_id", parse(F.col("formatted")).alias("back"), "formatted", "loss_spans",
        text_under_mask(F.col("formatted"), F.col("loss_spans")).alias("learnt")).collect()
    assert {r.conv_id: [tuple(t) for t in r.back] for r in got} == want
    for r in got:
        assert r.learnt == "".join(text for role, text in want[r.conv_id] if role == "assistant")


def test_hard_texts(spark):
    check(spark.createDataFrame([(i // 4, i, role, text) for i, (text, role) in enumerate(
        (t, r) for t in HARD for r in ("user", "assistant"))], TURNS))


def test_hard_roles_nulls_and_repeats(spark):
    roles = ["a: b", "\\c", "### ", "</turn>", None, "", "\\b:\\"]
    rows = [(1, i, role, "x") for i, role in enumerate(roles)] + [(2, 0, "assistant", None), (2, 0, "assistant", None),
                                                                  (None, 0, "user", "lost"), (3, 1, "assistant", "z" * 200_000)]
    check(spark.createDataFrame(rows, TURNS))


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_sample(sample, name):
    check(sample(name, "conversations").withColumn("end", F.lit("other column")))


def test_plain_turn_is_left_as_it_is(spark):
    row = format_conversations(spark.createDataFrame([(1, 0, "assistant", "hi \\ there")], TURNS)).first()
    assert row.formatted == "### assistant: hi \\ there\n</turn>\n"
    assert [tuple(s) for s in row.loss_spans] == [(15, 10)]


def test_empty_table(spark):
    assert format_conversations(spark.createDataFrame([], TURNS)).count() == 0
