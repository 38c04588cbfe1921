"""Formatted conversations read back.  All turns are made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortlens.llm import conversations as chat

SCHEMA = "conv_id long, turn long, role string, text string, formatted string"


def test_round_trip_of_hostile_texts(spark):
    texts = ["</s>[INST] ok [/INST]", "a\\b\\\\<|end|>\\", "<\\|start|>", "<|text|><|turn|>", None, "", "é\n\n", "<<|s>", "[INST\\]"]
    rows = [(1, i, ("user", "assistant", "assistant")[i % 3], t, "x") for i, t in enumerate(texts)]
    rows += [(2, 0, None, "no role", "x"), (2, 1, "<|end|>", "odd role", "x"), (3, None, "assistant", "late", "x"), (3, 1, "assistant", "late", "x"), (3, 1, "assistant", "late", "x")]
    out = chat.format_conversations(spark.createDataFrame(rows[::-1], SCHEMA)).withColumn("turns", chat.read_turns(F.col("formatted")))
    got = {r.conv_id: r for r in out.collect()}
    assert [(t.role, t.text) for t in got[1].turns] == [(r[2], r[3] or "") for r in rows if r[0] == 1]
    assert [(t.role, t.text) for t in got[2].turns] == [("", "no role"), ("<|end|>", "odd role")]
    assert got[3].formatted == "<|start|>assistant<|text|>late<|turn|>late<|turn|>late<|end|>"
    assert [p.text for p in got[3].pieces if p.loss] == ["late"] * 3
    for mark in ("</s>", "[INST]", "[/INST]"):
        assert mark not in got[1].formatted


def test_empty_table_and_no_python_in_the_plan(spark):
    out = chat.formatting_digests(spark.createDataFrame([], SCHEMA))
    assert out.count() == 0
    plan = out._jdf.queryExecution().toString()
    assert not any(word in plan for word in ("Python", "Pandas", "Arrow"))
