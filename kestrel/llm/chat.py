"""Training windows from conversations, within a token budget.

A conversation longer than the model's context is cut between turns into windows.
Each window opens with the conversation's system turn, repeats a little of what came
before, and then adds new turns.  Only the assistant's new turns are under the loss,
so nothing is learned twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.operators.ordering import with_running_total

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
#: Tokens that the template itself adds to a turn.
TEMPLATE_TOKENS = 5


def escape(text: Column) -> Column:
    """Put one more backslash into every ``<|``, ``<\\|``, ... so that no control string is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def turn_tokens(role: Column, text: Column) -> Column:
    """Estimated tokens of a turn: words and single symbols, with the template's own."""
    words = r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]"
    return (F.regexp_count(text, F.lit(words)) + F.regexp_count(role, F.lit(words)) + TEMPLATE_TOKENS).cast("long")


def _marked(turn: Column) -> Column:
    role = F.replace(escape(turn["role"]), F.lit("\n"), F.lit("<|newline|>"))
    return F.concat(F.lit(TURN_START), role, F.lit("\n"), escape(turn["text"]), F.lit(TURN_END + "\n"))


def format_windows(turns: DataFrame, budget: int = 2048, history: int = 512) -> DataFrame:
    """One row per window of every conversation in ``turns(conv_id, turn, role, text)``.

    Returns conv_id, window (ascending), formatted, n_repeated (leading turns shown
    again: the system turn and the history), n_turns, tokens, and loss: the
    (start, length) spans in ``formatted``, counted in characters from 1, that hold
    the new assistant turns.

    A turn's place is the running sum of tokens before it, and that sum alone names its
    window, so a conversation of any length is cut without being gathered.  A window
    stays within ``budget`` unless one turn (with the system turn) is longer by itself;
    a turn over ``history`` tokens that would not fit with its neighbours stands alone.

    Turns follow ``turn`` (null first), equal ones by role and text; repeated rows are
    turns of their own.  A null role or text counts as empty, rows with a null conv_id
    form one conversation, and other columns are ignored.
    """
    rows = turns.select(
        "conv_id", F.coalesce(F.concat(F.lit("c"), F.col("conv_id").cast("string")), F.lit("")).alias("conv"), "turn",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("cost", turn_tokens(F.col("role"), F.col("text")))
    rows = with_running_total(rows, F.struct("turn", "role", "text"), "cost", ["conv"], "stop")
    rows = rows.withColumn("start", F.col("stop") - F.col("cost"))
    opens = (F.col("start") == 0) & (F.col("role") == "system")
    system = rows.where(opens).select("conv", F.struct("start", "cost", "role", "text").alias("system"))
    rows = rows.join(system, "conv", "left").withColumn("system_cost", F.coalesce("system.cost", F.lit(0)))

    room = F.greatest(F.lit(1), budget - history - F.col("system_cost"))
    rows = rows.withColumns({"room": room, "reach": F.least(F.lit(history), room)})
    cell = F.expr("start div room")
    alone = (F.col("stop") > (cell + 1) * F.col("room")) & (F.col("cost") > F.col("reach"))
    near_next = F.col("start") >= (cell + 1) * F.col("room") - F.col("reach")
    own, later = 2 * cell + alone.cast("long"), 2 * cell + 2
    only_system = F.col("system").isNotNull() & (F.col("start") == 0)
    places = F.when(only_system, F.array(F.struct(F.lit(0).cast("long").alias("window"), F.lit(True).alias("new")))).otherwise(
        F.filter(F.array(F.struct(own.alias("window"), F.lit(True).alias("new")),
                         F.struct(F.when(near_next & ~alone, later).alias("window"), F.lit(False).alias("new"))),
                 lambda x: x["window"].isNotNull()))
    rows = rows.select("conv_id", "conv", "system", "reach", "start", "cost", "role", "text", F.inline(places))

    turn = F.struct("start", "cost", "role", "text")
    windows = rows.groupBy("conv", "window").agg(
        F.first("conv_id").alias("conv_id"), F.first("system").alias("system"), F.first("reach").alias("reach"),
        F.sort_array(F.collect_list(F.when(F.col("new"), turn))).alias("fresh"),
        F.sort_array(F.collect_list(F.when(~F.col("new"), turn))).alias("before")).where(F.size("fresh") > 0)
    total = lambda xs: F.aggregate(xs, F.lit(0).cast("long"), lambda a, x: a + x["cost"])
    spare = budget - F.coalesce("system.cost", F.lit(0)) - total(F.col("fresh"))
    since = F.get("fresh", F.lit(0))["start"] - F.least("reach", spare)
    nothing = F.array().cast("array<struct<start:bigint,cost:bigint,role:string,text:string>>")
    shown = F.when(F.col("system").isNotNull() & (F.col("window") > 0), F.array("system")).otherwise(nothing)
    windows = windows.withColumn("again", F.concat(shown, F.filter("before", lambda x: x["start"] >= since)))
    windows = windows.withColumn("turns", F.concat("again", "fresh")).withColumn("parts", F.transform("turns", _marked))
    ahead = lambda i: F.aggregate(F.slice("parts", F.lit(1), i), F.lit(0), lambda a, x: a + F.length(x))
    loss = F.filter(F.transform("turns", lambda x, i: F.when(
        (i >= F.size("again")) & (x["role"] == "assistant"),
        F.struct((ahead(i) + len(TURN_START) + len("assistant\n") + 1).alias("start"), F.length(escape(x["text"])).alias("length")))),
        lambda x: x.isNotNull())
    return windows.select("conv_id", "window", F.array_join("parts", "").alias("formatted"), F.size("again").alias("n_repeated"),
                          F.size("turns").alias("n_turns"), total(F.col("turns")).alias("tokens"), loss.alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted window as array<struct<role, text>>, escapes undone."""
    parts = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda x, i: i > 0)

    def turn(part: Column) -> Column:
        cut = F.locate("\n", part)
        role = unescape(F.replace(F.substring(part, F.lit(1), cut - 1), F.lit("<|newline|>"), F.lit("\n")))
        return F.struct(role.alias("role"),
                        unescape(F.substring(part, cut + 1, F.length(part) - cut - len(TURN_END) - 1)).alias("text"))
    return F.transform(parts, turn)


def digest_conversations(windows: DataFrame) -> DataFrame:
    """Per conversation, what its windows hold when read back.

    n_turns and turns_sha256 cover each turn once (role, newline, text, newline), loss_chars
    and loss_sha256 the text under the loss, and formatted_chars all of the windows.
    """
    fresh = F.slice(read_turns(F.col("formatted")), F.col("n_repeated") + 1, F.col("n_turns"))
    each = windows.select(
        "conv_id", "window", F.length("formatted").cast("long").alias("chars"), (F.col("n_turns") - F.col("n_repeated")).alias("n"),
        F.array_join(F.transform(fresh, lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "").alias("said"),
        F.array_join(F.transform("loss", lambda x: unescape(F.substring(F.col("formatted"), x["start"], x["length"]))), "").alias("learned"))
    joined = lambda part: F.array_join(F.sort_array(F.collect_list(F.struct("window", part)))[part], "")
    whole = each.groupBy("conv_id").agg(F.sum("n").cast("long").alias("n_turns"), joined("said").alias("said"),
                                        joined("learned").alias("learned"), F.sum("chars").alias("formatted_chars"))
    return whole.select("conv_id", "n_turns", F.sha2("said", 256).alias("turns_sha256"),
                        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                        "formatted_chars")
