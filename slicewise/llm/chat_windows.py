"""Chats formatted into training windows of a limited number of tokens."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The template: each turn is header, role, separator, text and end.
TURN_START, TEXT_START, TURN_END = "<|start_header_id|>", "<|end_header_id|>\n\n", "<|eot_id|>"
#: Strings that chat tokenizers read as commands. The template uses those that start with ``<|``.
_COMMANDS = r"\||/?s>|/?INST\]|/?SYS>"
#: Tokens that the template adds to a turn, and a rule of thumb for the tokens of a text.
TURN_TOKENS, _TOKEN = 5, r"\p{L}{1,6}|\p{N}{1,3}|[^\s\p{L}\p{N}]"
#: Turns are dealt in blocks of 2^8 turn numbers, so that a very long chat fills many tasks.
BLOCK_BITS = 8


def escape(text: Column) -> Column:
    """Put a backslash behind the first character of every command. One that a text already spells
    with backslashes gets one more, so :func:`unescape` gives back every text."""
    return F.regexp_replace(text, rf"([<\[])(\\*)({_COMMANDS})", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({_COMMANDS})", "$1$2$3")


def format_windows(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                   role_col: str = "role", text_col: str = "text", max_tokens: int = 4096,
                   history_tokens: int = 512, history_turns: int = 4) -> DataFrame:
    """Format every chat and cut it between turns into windows of about ``max_tokens``.

    Each turn is new in exactly one window. A window opens with the chat's system turn (a turn of
    role ``system`` with the smallest number) and repeats up to ``history_turns`` turns before its
    first new one, as far as they fit into ``history_tokens``. Only the texts of new assistant
    turns are targets. Tokens are counted by a rule of thumb that needs no vocabulary.

    Returns, for each window, the id, ``block`` and ``span`` (their order is the order of the
    windows), ``text``, ``loss`` (start and length of each target, in characters),
    ``n_repeated`` and ``n_turns``, repeated ones included.

    Rows go by turn number (NULL is -1), then role, then text; equal rows are turns of their own.
    A NULL role or text is empty. A turn longer than a window fills one alone, whole. A window ends
    at the latest with its block of 256 turn numbers.
    """
    rows = turns.select(
        F.col(id_col).alias("chat"), F.coalesce(F.col(turn_col).cast("long"), F.lit(-1)).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("body")) \
        .withColumn("block", F.shiftright("turn", BLOCK_BITS))
    # The system turn goes to every block, and the last turns of a block also to the next one.
    extent = rows.groupBy("chat").agg(F.min("turn").alias("turn"), F.max("block").alias("last"))
    opening = rows.where("role = 'system'").join(extent, ["chat", "turn"]).select(
        "chat", "turn", "role", "body", F.explode(F.sequence("block", "last")).alias("block"),
        F.lit("opening").alias("kind"))
    number = F.col("turn").bitwiseAND((1 << BLOCK_BITS) - 1)
    both = F.array(F.struct("block", F.lit("new").alias("kind")),
                   F.struct((F.col("block") + 1).alias("block"), F.lit("earlier").alias("kind")))
    dealt = rows.select("chat", "turn", "role", "body", F.inline(
        F.when(number >= (1 << BLOCK_BITS) - history_turns, both).otherwise(F.slice(both, 1, 1))))
    placed = _place(dealt.unionByName(opening), max_tokens, history_tokens, history_turns)
    return _join_turns(placed).withColumnRenamed("chat", id_col)


def _place(dealt: DataFrame, max_tokens: int, history_tokens: int, history_turns: int) -> DataFrame:
    """One row for each turn and each window (``span`` of a block) that shows it."""
    block = Window.partitionBy("chat", "block")
    ordered = block.orderBy("turn", "role", "body", "kind")
    is_opening, is_new = F.col("kind") == "opening", F.col("kind") == "new"
    sized = dealt.withColumn("tokens", F.regexp_count("body", F.lit(_TOKEN)) + TURN_TOKENS) \
        .withColumn("opening_turn", F.max(F.when(is_opening, F.col("turn"))).over(block)) \
        .withColumn("opening_tokens", F.sum(F.when(is_opening, F.col("tokens")).otherwise(0)).over(block))
    # Tokens of the system turn are set aside; all others add up to the place of the next turn.
    system = F.coalesce((F.col("role") == "system") & (F.col("turn") == F.col("opening_turn")), F.lit(False))
    sized = sized.withColumn("system", system) \
        .withColumn("weight", F.when(system, F.lit(0)).otherwise(F.col("tokens")))
    before = F.sum("weight").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    earlier = F.sum(F.when(F.col("kind") == "earlier", F.col("weight")).otherwise(0)).over(block)
    room = F.greatest(max_tokens - history_tokens - F.col("opening_tokens"), F.lit(max_tokens // 4))
    # A span takes the turns that start in its stride of three quarters of the room. One that would
    # not end within the room gets a span of its own.
    spans = sized.withColumn("at", before - F.col("weight") - earlier).withColumn("room", room) \
        .withColumn("stride", F.expr("room * 3 div 4")) \
        .withColumn("nth", F.expr("at div stride")) \
        .withColumn("span", F.when(is_new, F.expr(
            "2 * nth + int(at > nth * stride and at + weight > nth * stride + room)")))
    following = F.collect_list(F.when(is_new & ~F.col("system"), F.struct("span", "at"))) \
        .over(ordered.rowsBetween(1, history_turns))
    known = spans.withColumn("following", following) \
        .withColumn("last_span", F.max("span").over(block)) \
        .withColumn("system_span", F.max(F.when(F.col("system"), F.col("span"))).over(block))
    in_history = F.transform(
        F.filter("following", lambda later: ~later["span"].eqNullSafe(F.col("span"))
                 & (later["at"] - F.col("at") <= history_tokens)), lambda later: later["span"])
    in_all = F.filter(F.sequence(F.lit(0).cast("long"), F.coalesce("last_span", F.lit(0))),
                      lambda span: ~span.eqNullSafe(F.col("system_span")))
    repeats = F.when(is_opening, in_all).when(~F.col("system"), F.array_distinct(in_history)) \
        .otherwise(F.array().cast("array<bigint>"))
    shown = F.transform(repeats, lambda span: F.struct(span.alias("span"), F.lit(False).alias("new")))
    own = F.when(is_new, F.array(F.struct("span", F.lit(True).alias("new")))) \
        .otherwise(F.array().cast("array<struct<span:bigint,new:boolean>>"))
    return known.select("chat", "block", "turn", "role", "body", F.inline(F.concat(own, shown)))


def _join_turns(placed: DataFrame) -> DataFrame:
    windows = placed.select("chat", "block", "span", F.struct(
        "new", "turn", "role", escape(F.col("role")).alias("name"), escape(F.col("body")).alias("body"))
        .alias("item")).groupBy("chat", "block", "span") \
        .agg(F.sort_array(F.collect_list("item")).alias("turns")) \
        .where(F.exists("turns", lambda turn: turn["new"]))
    head = len(TURN_START) + len(TEXT_START)

    def add(done: Column, turn: Column) -> Column:
        start, size = done["end"] + head + F.char_length(turn["name"]), F.char_length(turn["body"])
        target = F.array(F.struct(start.alias("start"), size.alias("length")))
        return F.struct((start + size + len(TURN_END)).alias("end"), F.when(
            turn["new"] & (turn["role"] == "assistant"), F.concat(done["loss"], target))
            .otherwise(done["loss"]).alias("loss"))

    nothing = F.struct(F.lit(0).alias("end"),
                       F.array().cast("array<struct<start:int,length:int>>").alias("loss"))
    return windows.select(
        "chat", "block", "span",
        F.array_join(F.transform("turns", lambda turn: F.concat(
            F.lit(TURN_START), turn["name"], F.lit(TEXT_START), turn["body"], F.lit(TURN_END))), "").alias("text"),
        F.aggregate("turns", nothing, add, lambda done: done["loss"]).alias("loss"),
        F.size(F.filter("turns", lambda turn: ~turn["new"])).alias("n_repeated"),
        F.size("turns").alias("n_turns"))


def read_windows(windows: DataFrame) -> DataFrame:
    """Read formatted windows back: adds ``turns``, the role and text of each new turn, and
    ``targets``, the texts under the loss mask."""
    ended = F.split("text", F.lit(rf"\Q{TURN_END}\E"))
    parts = F.transform(F.slice(ended, F.col("n_repeated") + 1, F.col("n_turns") - F.col("n_repeated")),
                        lambda turn: F.split(turn, F.lit(rf"\Q{TEXT_START}\E"), 2))
    return windows.withColumn("turns", F.transform(parts, lambda part: F.struct(
        unescape(F.substring(part[0], len(TURN_START) + 1, 2**31 - 1)).alias("role"),
        unescape(part[1]).alias("text")))) \
        .withColumn("targets", F.transform("loss", lambda at: unescape(
            F.substring(F.col("text"), at["start"] + 1, at["length"]))))


def chat_digests(windows: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Per chat, from its formatted windows alone: ``n_turns``, the SHA-256 of all turns (role and
    text, a line feed behind each), length and SHA-256 of the targets, and ``formatted_chars``.
    A digest takes a chat's turns one after the other, so here each chat is one value."""
    said = F.array_join(F.transform("turns", lambda turn: F.concat(
        turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    chats = read_windows(windows).select(id_col, F.struct(
        "block", "span", said.alias("said"), F.array_join("targets", "").alias("learned")).alias("part"),
        F.size("turns").alias("n"), F.char_length("text").alias("chars")) \
        .groupBy(id_col).agg(F.sort_array(F.collect_list("part")).alias("parts"),
                             F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"))
    learned = F.array_join("parts.learned", "")
    return chats.select(id_col, "n_turns", F.sha2(F.array_join("parts.said", ""), 256).alias("turns_sha256"),
                        F.char_length(learned).cast("long").alias("loss_chars"),
                        F.sha2(learned, 256).alias("loss_sha256"), "formatted_chars")
