"""Conversations as budgeted training windows.

Prefix sums of the turns' tokens choose where a window ends, always between turns. A window after the first
repeats the system turn and a limited stretch of the turns before it; these repeated turns are context, so
only an assistant text that is new in its window lies under the loss mask.

A turn is written ``<|turn|>role<|text|>text<|end|>``. Control strings inside roles and texts get a backslash
after their first character, which :func:`unescape` takes out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: What follows ``<`` or ``[`` (and any backslashes) in a control string of this and other common templates.
CONTROL = r"(?=\||/?s>|/?INST\]|/?SYS>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, r"$1$2")


def format_conversations(turns: DataFrame, window_tokens: int = 2048, history_tokens: int = 512, bytes_per_token: int = 4) -> DataFrame:
    """``turns(conv_id, turn, role, text)`` as training windows.

    Returns per window: ``conv_id``, ``window`` (from 0), ``text``, ``n_context`` (turns at its start that are
    repeated from earlier windows) and ``loss_spans``, the code points of ``text`` to learn, as (start, length).
    A token is taken as ``bytes_per_token`` bytes. A turn that is longer than the budget gets a window to itself,
    uncut. Turns are ordered by number, ties by role and text; null roles and texts are empty; other columns
    are left out; repeated rows are turns of their own. A conversation is ordered in one task, since its turns
    follow one another.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    rendered = F.concat(F.lit(TURN), escape(role), F.lit(TEXT), escape(text), F.lit(END))
    ordered = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    sized = (
        turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), rendered.alias("rendered"))
        .withColumn("tokens", F.ceil(F.octet_length("rendered") / bytes_per_token))
        .withColumn("i", F.row_number().over(ordered))
        .withColumn("upto", F.sum("tokens").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("chars_upto", F.sum(F.length("rendered").cast("long")).over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("since", F.col("upto") - F.col("tokens"))
        .withColumn("history", F.count(F.lit(1)).over(Window.partitionBy("conv_id").orderBy("since").rangeBetween(-history_tokens, -1)))
    )
    item = F.struct("i", "role", "rendered", "tokens", "since", "upto", "chars_upto", "history")
    convs = sized.groupBy("conv_id").agg(F.sort_array(F.collect_list(item)).alias("t"))
    first = F.element_at("t", 1)
    convs = convs.withColumn("system", (first["role"] == "system").cast("int"))
    room = F.lit(window_tokens - history_tokens) - F.col("system") * first["tokens"]
    opened = F.struct(F.lit(0).cast("long").alias("base"), F.array(F.lit(1)).alias("starts"))
    starts = F.aggregate(
        "t",
        opened,
        lambda window, turn: F.when(
            (turn["upto"] - window["base"] > room) & (turn["since"] > window["base"]),
            F.struct(turn["since"].alias("base"), F.array_append(window["starts"], turn["i"]).alias("starts")),
        ).otherwise(window),
        lambda window: window["starts"],
    )
    windows = convs.withColumn("starts", starts).select("*", F.posexplode("starts").alias("window", "start"))
    start = F.element_at("t", F.col("start"))
    windows = (
        windows.withColumn("next", F.coalesce(F.try_element_at("starts", F.col("window") + 2), F.size("t") + 1))
        .withColumn("kept", F.when(F.col("start") > 1, F.col("system")).otherwise(0))
        .withColumn("back", F.least(start["history"], F.col("start") - 1 - F.col("kept")).cast("int"))
        .withColumn("base", start["chars_upto"] - F.length(start["rendered"]))
        .withColumn("context", F.concat(F.slice("t", F.lit(1), F.col("kept")), F.slice("t", F.col("start") - F.col("back"), F.col("back"))))
        .withColumn("new", F.slice("t", F.col("start"), F.col("next") - F.col("start")))
        .withColumn("context_text", F.array_join(F.transform("context", lambda t: t["rendered"]), ""))
    )
    ahead = len(TURN) + len("assistant") + len(TEXT)
    spans = F.transform(
        F.filter("new", lambda t: t["role"] == "assistant"),
        lambda t: F.struct(
            (F.length("context_text") + t["chars_upto"] - F.length(t["rendered"]) - F.col("base") + ahead).cast("int").alias("start"),
            (F.length(t["rendered"]) - ahead - len(END)).alias("length"),
        ),
    )
    return windows.select(
        "conv_id",
        "window",
        F.concat("context_text", F.array_join(F.transform("new", lambda t: t["rendered"]), "")).alias("text"),
        F.size("context").alias("n_context"),
        spans.alias("loss_spans"),
    )


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Per conversation: what its windows say, read back from their texts and loss spans, as lengths and digests."""
    parts = F.split("text", r"<\|end\|>")
    new = F.slice(parts, F.col("n_context") + 1, F.size(parts) - 1 - F.col("n_context"))
    said = F.transform(
        new,
        lambda part: F.concat(
            unescape(F.substring_index(F.substring(part, len(TURN) + 1, 1 << 30), TEXT, 1)),
            F.lit("\n"),
            unescape(F.substring_index(part, TEXT, -1)),
            F.lit("\n"),
        ),
    )
    learnt = F.transform("loss_spans", lambda s: unescape(F.substring(F.col("text"), s["start"] + 1, s["length"])))
    read = windows.select(
        "conv_id",
        F.struct(
            "window", F.size(new).alias("n"), F.array_join(said, "").alias("said"), F.array_join(learnt, "").alias("learnt"), F.length("text").alias("chars")
        ).alias("w"),
    )
    whole = read.groupBy("conv_id").agg(F.sort_array(F.collect_list("w")).alias("w"))
    total = lambda name: F.aggregate("w", F.lit(0).cast("long"), lambda a, w: a + w[name])
    joined = lambda name: F.array_join(F.transform("w", lambda w: w[name]), "")
    return whole.select(
        "conv_id",
        total("n").alias("n_turns"),
        F.sha2(joined("said"), 256).alias("turns_sha256"),
        F.length(joined("learnt")).cast("long").alias("loss_chars"),
        F.sha2(joined("learnt"), 256).alias("loss_sha256"),
        total("chars").alias("formatted_chars"),
    )
