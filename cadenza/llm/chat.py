r"""Conversations as training texts with a loss mask, in windows of a bounded size.

A turn is written as `<|im_start|>role`, a line break, its text and `<|im_end|>` with another
line break. In roles and texts every `<|` becomes `<||`, so no text can imitate a mark, and
taking one bar away gives the text back.

Long conversations are cut between turns. Prefix sums of the turns' tokens choose the windows:
turns that begin in the same stretch of new tokens share one. The last of them may reach into the
room for repeated turns; if it is longer than that, it gets a window of its own. Each window begins
with the conversation's system turn and with the last turns before it, as far as there is room;
these are repeated for context only. The loss covers the text of each assistant turn in the one
window where the turn is new.

Everything is built from column functions and windows over a conversation's turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
#: Tokens around each turn's text, when the tokenizer has the two marks as tokens of their own.
MARKS = 6


def escape(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def escape_role(role: Column) -> Column:
    """As `escape`, and a line break, which ends the role, becomes the mark `<|n|>`."""
    return F.replace(escape(role), F.lit("\n"), F.lit("<|n|>"))


def unescape_role(role: Column) -> Column:
    return unescape(F.replace(role, F.lit("<|n|>"), F.lit("\n")))


def most_tokens(text: Column) -> Column:
    """How many tokens a byte-level BPE needs at most for usual text: the bytes outside ASCII and the
    pieces of up to four letters or two digits. Prose in English has about half as many."""
    pieces = F.length(F.regexp_replace(text, r"(?s) ?[A-Za-z]{1,4}|[0-9]{1,2}|.", "."))
    return pieces + F.octet_length(text) - F.length(text)


def format_conversations(turns: DataFrame, budget: int = 2048, history: int = 512, tokens=most_tokens) -> DataFrame:
    """One row per window: `conv_id`, `window` (ascending), `text`, `loss` and `repeated`.

    `turns` has a row per turn: `conv_id`, `turn`, `role`, `text`. Turns are ordered by number,
    then role and text; repeated rows are turns of their own, and null roles and texts are
    empty. `loss` lists start and length, in characters of `text`, of what is to be learned;
    `repeated` counts the leading turns that are there for context. `budget` bounds a window's
    tokens as `tokens` counts them, `history` the repeated ones among them. What a system turn
    has beyond a quarter of the budget comes on top, and a single turn longer than the rest is
    never cut: it stands alone after the system turn.
    """
    by_turn = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("size", (tokens(escape(F.col("text"))) + MARKS).cast("bigint")).withColumns(
        {"place": F.row_number().over(by_turn), "end": F.sum("size").over(by_turn.rowsBetween(Window.unboundedPreceding, 0))}
    )
    is_system = (F.col("place") == 1) & (F.col("role") == "system")
    whole = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("system", F.first(F.when(is_system, F.struct("role", "text", "size"))).over(whole))
    room = F.lit(budget) - F.least(F.coalesce("system.size", F.lit(0)), F.lit(budget // 4))
    fresh = room - history
    rows = rows.withColumns({"begins": F.col("end") - F.col("size"), "room": room})
    stretch = F.floor(F.col("begins") / fresh)
    alone = F.col("end") > (stretch + 1) * fresh + history
    before = Window.partitionBy("conv_id").orderBy("begins").rangeBetween(-history, -1)
    rows = rows.withColumn("window", 2 * stretch + alone.cast("int"))
    rows = rows.withColumn("before", F.collect_list(F.when(~is_system, F.struct("role", "text", "begins"))).over(before))
    windows = rows.groupBy("conv_id", "window").agg(
        F.sort_array(F.collect_list(F.struct("place", "role", "text"))).alias("new"),
        F.min_by("before", "place").alias("before"),
        F.min_by(F.when(F.col("place") > 1, F.struct("system.role", "system.text")), "place").alias("system"),
        (F.max("end") - F.min("room")).alias("from"),
    )
    fits = F.filter("before", lambda t: t["begins"] >= F.col("from"))
    windows = windows.withColumn("before", F.transform(fits, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))))
    system = F.when(F.col("system.role").isNotNull(), F.array("system")).otherwise(F.array().cast("array<struct<role:string,text:string>>"))
    part = lambda t, new: F.struct(
        F.concat(F.lit(START), escape_role(t["role"]), F.lit("\n")).alias("head"), escape(t["text"]).alias("body"),
        (t["role"] == "assistant").alias("loss") if new else F.lit(False).alias("loss"),
    )
    windows = windows.withColumn("context", F.concat(system, "before")).withColumn(
        "parts", F.concat(F.transform("context", lambda t: part(t, False)), F.transform("new", lambda t: part(t, True)))
    )
    none = F.array().cast("array<struct<start:int,length:int>>")
    after = lambda done, p: F.struct(
        (done["at"] + F.length(p["head"]) + F.length(p["body"]) + len(END)).alias("at"),
        F.when(p["loss"], F.concat(done["loss"], F.array(F.struct((done["at"] + F.length(p["head"])).alias("start"), F.length(p["body"]).alias("length")))))
        .otherwise(done["loss"]).alias("loss"),
    )
    return windows.select(
        "conv_id",
        "window",
        F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit(END))), "").alias("text"),
        F.aggregate("parts", F.struct(F.lit(0).alias("at"), none.alias("loss")), after, lambda done: done["loss"]).alias("loss"),
        F.size("context").alias("repeated"),
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of every conversation as its windows tell it: turns once each, and all text under the loss.

    `turns_sha256` covers role, line break, text and line break of each turn, `loss_sha256` the
    learned texts one after another, both without escapes; `loss_chars` and `formatted_chars`
    count characters.
    """
    parts = F.slice(F.split("text", r"<\|im_end\|>\n"), F.col("repeated") + 1, F.greatest(F.size(F.split("text", r"<\|im_end\|>\n")) - 1 - F.col("repeated"), F.lit(0)))
    body = lambda p: F.substring(p, F.lit(len(START) + 1), F.length(p))
    turn = lambda p: F.concat(unescape_role(F.substring_index(body(p), "\n", 1)), F.lit("\n"), unescape(F.substring(body(p), F.locate("\n", body(p)) + 1, F.length(p))), F.lit("\n"))
    learned = F.transform("loss", lambda s: unescape(F.substring(F.col("text"), s["start"] + 1, s["length"])))
    windows = formatted.select(
        "conv_id", "window", F.length("text").alias("chars"), F.transform(parts, turn).alias("turns"), F.array_join(learned, "").alias("learned")
    )
    whole = windows.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        F.sort_array(F.collect_list(F.struct("window", F.array_join("turns", "").alias("turns"), "learned"))).alias("all"),
        F.sum("chars").alias("formatted_chars"),
    )
    said, learned = F.array_join("all.turns", ""), F.array_join("all.learned", "")
    return whole.select(
        "conv_id", "n_turns", F.sha2(said.cast("binary"), 256).alias("turns_sha256"), F.length(learned).cast("bigint").alias("loss_chars"),
        F.sha2(learned.cast("binary"), 256).alias("loss_sha256"), "formatted_chars",
    )
