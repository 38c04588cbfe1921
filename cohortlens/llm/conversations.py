"""Chat conversations as training text, with a loss mask, using Spark expressions only.

Template: each run of turns by one speaker is ``<|start|>role<|text|>turn<|turn|>turn<|end|>``.  Control
strings inside roles and texts (those of this template and common ones of others) get a backslash after
their first character, and backslashes are doubled, so the formatted text can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TEXT, TURN, END = "<|start|>", "<|text|>", "<|turn|>", "<|end|>"
#: Strings that may mean something to a tokenizer or a chat template; ``<|`` opens this template's own marks.
CONTROL = ("<|", "<s>", "</s>", "[INST]", "[/INST]")


def escape(text: Column) -> Column:
    out = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for mark in CONTROL:
        out = F.replace(out, F.lit(mark), F.lit(f"{mark[0]}\\{mark[1:]}"))
    return out


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def format_conversations(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text", learn_role: str = "assistant"
) -> DataFrame:
    """One row per conversation: its id, ``formatted`` and ``pieces``.

    ``pieces`` is an array of (text, loss) whose texts, joined, are ``formatted``; loss is true for the
    texts that a model should learn, those of ``learn_role``.  Turns go by their number, then by role and
    text; repeated rows are kept, null roles and texts count as empty, rows without a turn number come first.
    """
    role, text = (F.coalesce(turns[c], F.lit("")) for c in (role_col, text_col))
    row = F.struct(turns[turn_col].alias("turn"), role.alias("role"), text.alias("text"))
    chats = turns.groupBy(turns[conv_col].alias(conv_col)).agg(F.sort_array(F.collect_list(row)).alias("rows"))

    def pieces(t: Column, i: Column) -> Column:
        rows = F.col("rows")
        joins = (i > 0) & (F.get(rows, i - 1)["role"] == t["role"])
        last = F.coalesce(F.get(rows, i + 1)["role"] != t["role"], F.lit(True))
        mark = F.when(joins, F.lit(TURN)).otherwise(F.concat(F.lit(START), escape(t["role"]), F.lit(TEXT)))
        return F.array(
            F.struct(mark.alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(t["text"]).alias("text"), (t["role"] == learn_role).alias("loss")),
            F.struct(F.when(last, F.lit(END)).otherwise(F.lit("")).alias("text"), F.lit(False).alias("loss")),
        )

    chats = chats.select(conv_col, F.flatten(F.transform("rows", pieces)).alias("pieces"))
    return chats.select(conv_col, F.array_join("pieces.text", "").alias("formatted"), "pieces")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""
    runs = F.filter(F.split(formatted, r"<\|start\|>"), lambda run: run != "")

    def turns(run: Column) -> Column:
        parts = F.split(F.regexp_replace(run, r"<\|end\|>$", ""), r"<\|text\|>")
        return F.transform(
            F.split(parts[1], r"<\|turn\|>"), lambda text: F.struct(unescape(parts[0]).alias("role"), unescape(text).alias("text"))
        )

    return F.flatten(F.transform(runs, turns))


def formatting_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and report what reading them back gives: turns, loss text and lengths.

    ``turns_sha256`` covers role, line feed, text and line feed of each turn; ``loss_sha256`` the learned texts.
    """
    chats = format_conversations(turns).withColumn("turns", read_turns(F.col("formatted")))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.transform(F.filter("pieces", lambda p: p["loss"]), lambda p: unescape(p["text"]))
    chats = chats.select("conv_id", "formatted", F.size("turns").cast("long").alias("n_turns"), F.array_join(said, "").alias("said"), F.array_join(learned, "").alias("learned"))
    return chats.select(
        "conv_id", "n_turns", F.sha2("said", 256).alias("turns_sha256"), F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"), F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
