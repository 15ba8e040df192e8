"""Formatting conversations as training windows under a token budget, with a loss mask."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.common import settled

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

# Strings that this or other common chat templates give a meaning, without their first character.
CONTROL_TAILS = r"\|im_start\|>|\|im_sep\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\]"
BLOCK_TURNS = 512
BYTES_PER_TOKEN = 4
MARK_TOKENS = 4


def escape(text: Column) -> Column:
    """``text`` with a backslash put after the first character of every control string.

    Backslashes that stand there already get one more, so ``unescape`` restores any text.
    """
    return F.regexp_replace(text, rf"([<\[])(\\*)({CONTROL_TAILS})", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({CONTROL_TAILS})", "$1$2$3")


def _positioned(turns: DataFrame, max_tokens: int, history_tokens: int) -> DataFrame:
    """Turns with the tokens before and up to them in their conversation, and its budgets.

    The sums are taken within blocks of turns and then over the blocks, so that a conversation
    of any length is spread over many tasks.
    """
    text = F.coalesce("text", F.lit(""))
    turns = turns.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        text.alias("text"),
        (F.ceil(F.octet_length(text) / BYTES_PER_TOKEN) + MARK_TOKENS).alias("tokens"),
        F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(-1)).alias("block"),
    )
    in_block = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text")
    turns = turns.select(
        "*",
        F.row_number().over(in_block).alias("nth"),
        F.sum("tokens").over(in_block.rowsBetween(Window.unboundedPreceding, 0)).alias("up_to"),
    )
    blocks = turns.groupBy("conv_id", "block").agg(
        F.sum("tokens").alias("tokens"),
        F.max(F.when((F.col("nth") == 1) & (F.col("role") == "system"), F.struct("tokens", "text"))).alias(
            "opening"
        ),
    )
    in_order = Window.partitionBy("conv_id").orderBy("block")
    blocks = blocks.select(
        F.col("conv_id").alias("of_conv"),
        F.col("block").alias("of_block"),
        F.coalesce(F.sum("tokens").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(
            "before"
        ),
        (F.row_number().over(in_order) == 1).alias("opens"),
        F.first("opening").over(in_order).alias("system"),
    )
    room = F.greatest(F.lit(max_tokens - history_tokens) - F.coalesce("system.tokens", F.lit(0)), F.lit(1))
    own = F.coalesce("system.tokens", F.lit(0))
    return (
        turns.join(settled(blocks), F.col("conv_id").eqNullSafe(F.col("of_conv")) & (F.col("block") == F.col("of_block")))
        .withColumn("is_system", F.col("opens") & (F.col("nth") == 1) & F.col("system").isNotNull())
        .select(
            "conv_id", "turn", "role", "text", "is_system",
            # The system turn is in every window and takes no place in the sums.
            F.when(F.col("is_system"), F.lit(0)).otherwise(F.col("before") + F.col("up_to") - F.col("tokens") - own).alias("from"),
            F.when(F.col("is_system"), F.lit(0)).otherwise(F.col("before") + F.col("up_to") - own).alias("to"),
            F.col("system.text").alias("system_text"),
            room.alias("room"),
            F.least(F.lit(history_tokens), room).alias("history"),
        )
    )


def format_conversations(
    turns: DataFrame, max_tokens: int = 1024, history_tokens: int = 256
) -> DataFrame:
    """Conversations as windows of whole turns that hold about ``max_tokens`` tokens.

    ``turns`` has conv_id, turn, role and text; rows are read in the order of turn, then role and
    text; null roles and texts are empty. Tokens are estimated from the texts' bytes. Running
    sums of a conversation's tokens cut it into spans of new turns. Each window repeats the
    system turn that opens the conversation and the last turns before the span, up to
    ``history_tokens``. Only a turn that is larger than the budget by itself makes a larger
    window. The loss mask covers the assistant texts of new turns, so each is learned once.

    Returns conv_id, window_start (orders a conversation's windows), text, n_repeated (leading
    turns that repeat earlier ones) and loss: (start, length) of the learned spans in code points.
    """
    placed = _positioned(turns, max_tokens, history_tokens).withColumn("cell", F.floor(F.col("from") / F.col("room")))
    # A turn also goes to the next cell if a window that starts there can repeat it.
    reaches = ~F.col("is_system") & (F.col("from") >= (F.col("cell") + 1) * F.col("room") - F.col("history"))
    spread = placed.withColumn(
        "earlier", F.explode(F.when(reaches, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False))))
    ).withColumn("cell", F.col("cell") + F.col("earlier").cast("int"))
    cells = spread.groupBy("conv_id", "cell").agg(
        F.sort_array(F.collect_list(F.struct("from", "turn", "role", "text", "to", "earlier", "is_system"))).alias("turns"),
        F.max("system_text").alias("system_text"),
        F.max("room").alias("room"),
        F.max("history").alias("history"),
    )
    # Turns that start in a cell fit the budget but for the last one, which then stands alone.
    spans = (
        cells.withColumn("own", F.expr("filter(turns, x -> not x.earlier)"))
        .where(F.size("own") > 0)
        .select("*", F.col("own")[0]["from"].alias("low"), F.element_at("own", -1).alias("last"))
        .withColumn("alone", F.expr("last.to - low > room and last.from > low"))
        .withColumn(
            "span",
            F.explode(
                F.expr(
                    "if(alone, array(struct(low, last.from as high), struct(last.from as low, last.from + 1 as high)),"
                    " array(struct(low, last.from + 1 as high)))"
                )
            ),
        )
    )
    learned = F.lit("assistant")
    windows = spans.select(
        "conv_id",
        F.col("span.low").alias("window_start"),
        F.expr("filter(own, x -> x.from >= span.low and x.from < span.high)").alias("new"),
        F.expr(
            "filter(turns, x -> not x.is_system and x.from < span.low and x.from >= span.low - history)"
        ).alias("old"),
        "system_text",
    ).select(
        "conv_id",
        "window_start",
        F.concat(
            F.when(
                F.col("system_text").isNotNull() & ~F.exists("new", lambda x: x["is_system"]),
                F.array(F.struct(F.lit("system").alias("role"), F.col("system_text").alias("text"), F.lit(False).alias("learn"))),
            ).otherwise(F.array().cast("array<struct<role:string,text:string,learn:boolean>>")),
            F.transform("old", lambda x: F.struct(x["role"].alias("role"), x["text"].alias("text"), F.lit(False).alias("learn"))),
            F.transform("new", lambda x: F.struct(x["role"].alias("role"), x["text"].alias("text"), (x["role"] == learned).alias("learn"))),
        ).alias("turns"),
        F.size("new").alias("n_new"),
    )
    parts = windows.select(
        "conv_id",
        "window_start",
        (F.size("turns") - F.col("n_new")).alias("n_repeated"),
        F.transform(
            "turns",
            lambda x: F.struct(
                F.concat(F.lit(START), escape(x["role"]), F.lit(MIDDLE)).alias("head"),
                escape(x["text"]).alias("body"),
                x["learn"].alias("learn"),
            ),
        ).alias("parts"),
    )
    return parts.select(
        "conv_id",
        "window_start",
        F.array_join(F.transform("parts", lambda x: F.concat(x["head"], x["body"], F.lit(END))), "").alias("text"),
        "n_repeated",
        F.expr(
            f"""aggregate(parts,
                struct(0L as at, cast(array() as array<struct<start:bigint,length:bigint>>) as spans),
                (s, x) -> struct(
                    s.at + char_length(x.head) + char_length(x.body) + {len(END)} as at,
                    if(x.learn, array_append(s.spans, struct(s.at + char_length(x.head) as start,
                        cast(char_length(x.body) as bigint) as length)), s.spans) as spans),
                s -> s.spans)"""
        ).alias("loss"),
    )


def read_back(windows: DataFrame) -> DataFrame:
    """The turns and learned texts of each conversation, parsed from its formatted windows.

    Returns conv_id, turns (role, text) in order without the repeated ones, learned (the texts
    under the loss mask, in order) and formatted_chars.
    """
    pieces = F.split("text", r"<\|im_end\|>", -1)
    new = F.slice(pieces, F.col("n_repeated") + 1, F.size(pieces) - 1 - F.col("n_repeated"))

    def role(piece: Column) -> Column:
        return F.substring(F.substring_index(piece, MIDDLE, 1), F.lit(len(START) + 1), F.char_length(piece))

    parsed = windows.select(
        "conv_id",
        "window_start",
        F.char_length("text").alias("chars"),
        F.transform(
            new,
            lambda x: F.struct(
                unescape(role(x)).alias("role"), unescape(F.substring_index(x, MIDDLE, -1)).alias("text")
            ),
        ).alias("turns"),
        F.transform("loss", lambda x: unescape(F.substring("text", (x["start"] + 1).cast("int"), x["length"].cast("int")))).alias("learned"),
    )
    ordered = F.sort_array(F.collect_list(F.struct("window_start", "turns", "learned")))
    return parsed.groupBy("conv_id").agg(ordered.alias("all"), F.sum("chars").alias("formatted_chars")).select(
        "conv_id",
        F.flatten(F.col("all.turns")).alias("turns"),
        F.flatten(F.col("all.learned")).alias("learned"),
        "formatted_chars",
    )
