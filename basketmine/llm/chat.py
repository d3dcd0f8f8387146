"""Convert conversations into supervised training examples using only built-in Spark functions.

Each assistant turn becomes one example: the preceding turns are context, and only the reply contributes
to the loss. A turn is formatted as ``<|im_start|>ROLE``, a newline, its text, ``<|im_end|>`` and a
newline. Roles are percent-encoded. Text is escaped by inserting a backslash between ``<`` and ``|``, even
if backslashes already separate them. This prevents marker injection and keeps the escaping reversible.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_remove,
    array_size,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    element_at,
    explode,
    inline,
    left,
    length,
    lit,
    max_by,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
)

from basketmine.llm.columns import bind, or_empty
from basketmine.sources.scratch import task_count

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# Output size is quadratic in conversation length, so examples are distributed across tasks in slices of this size.
EXAMPLES_PER_SLICE = 32


def escape(text: Column | str) -> Column:
    """Escape ``text`` so that it never contains ``<|``."""
    return regexp_replace(text, r"<(?=\\*\|)", r"<\\")


def unescape(text: Column | str) -> Column:
    """Reverse ``escape``."""
    return regexp_replace(text, r"<\\(?=\\*\|)", "<")


def build_reply_examples(turns: DataFrame, keep_unanswered: bool = False) -> DataFrame:
    """Return ``(conv_id, n_turns, text, loss_start, loss_end, is_last, is_split)`` for each assistant turn.

    ``turns`` must have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. An example's
    ``text`` contains the first ``n_turns`` turns, and the character range ``[loss_start, loss_end)`` is
    the reply. With ``keep_unanswered``, a conversation that does not end in a reply gets an extra
    example with all of its turns and an empty loss range. ``is_split`` flags conversations long enough
    for their examples to be repartitioned across tasks.

    Null roles and texts are treated as empty. Null turn numbers sort last, ties are broken by role and text,
    and duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one conversation. Each
    conversation must fit in one row, since its last example contains all of it. Empty input yields no examples.
    """
    header = concat(lit(TURN_START), url_encode(or_empty("role")), lit("\n"))
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    running_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    formatted_turn = concat(header, escape(or_empty("text")), lit(TURN_END))
    df = (
        turns.select("conv_id", "turn", "role", "text")
        .repartition("conv_id")
        .withColumn("written", formatted_turn)
    )
    df = df.withColumns(
        {
            "n_turns": count("*").over(running_window),
            "end": F.sum(length("written")).over(running_window),
        }
    )

    is_reply = or_empty("role") == "assistant"
    loss_start = col("end") - length("written") + length(header)
    reply_bounds = _example_bounds(
        col("n_turns"), col("end"), loss_start, col("end") - len(TURN_END)
    )
    bounds = sort_array(collect_list(when(is_reply, reply_bounds)))
    if keep_unanswered:
        unanswered_bounds = _example_bounds(
            F.max("n_turns"), F.max("end"), F.max("end"), F.max("end")
        )
        bounds = when(max_by(is_reply, "n_turns"), bounds).otherwise(
            array_append(bounds, unanswered_bounds)
        )
    transcript = array_join(
        sort_array(collect_list(struct("n_turns", "written"))).written, ""
    )
    chats = df.groupBy("conv_id").agg(
        transcript.alias("text"), bounds.alias("cuts"), count("*").alias("all_turns")
    )

    return (
        _repartition_long_chats(chats)
        .select("conv_id", "text", "all_turns", "is_split", inline("cuts"))
        .select(
            "conv_id",
            "n_turns",
            left("text", "end").alias("text"),
            "loss_start",
            "loss_end",
            (col("n_turns") == col("all_turns")).alias("is_last"),
            "is_split",
        )
    )


def parse_turns(text: Column | str) -> Column:
    """Parse a formatted example back into the original ``(role, text)`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        fields = split(substring_index(turn, TURN_END, 1), "\n", 2)
        return struct(
            url_decode(fields[0]).alias("role"), unescape(fields[1]).alias("text")
        )

    return transform(array_remove(split(text, rf"\Q{TURN_START}\E"), ""), parse_turn)


def extract_reply() -> Column:
    """Extract and unescape the text covered by an example's loss mask."""
    return unescape(
        substring("text", col("loss_start") + 1, col("loss_end") - col("loss_start"))
    )


def audit_examples(examples: DataFrame) -> DataFrame:
    """Compute per-conversation counts and checksums of the examples, for reconciliation with the input turns.

    - ``n_turns``, ``turns_sha256``, ``formatted_chars``: from the example containing the full conversation,
      or null if there is none. The digest covers every role and text, each followed by a newline.
    - ``loss_chars``, ``loss_sha256``: from all text covered by the loss masks, in order.
    - ``n_examples``, ``expanded_chars``: totals over all of the conversation's examples.

    Split conversations are aggregated separately, so the rest can be processed in the task that
    formatted them, without another shuffle.
    """
    is_split = col("is_split")
    return _summarize_examples(examples.filter(~is_split)).unionByName(
        _summarize_examples(examples.filter(is_split))
    )


def _summarize_examples(examples: DataFrame) -> DataFrame:
    full_text = when(col("is_last"), col("text"))
    turns = transform(
        parse_turns(full_text),
        lambda turn: concat_ws("\n", turn.role, turn.text, lit("")),
    )
    summary = bind(
        turns,
        lambda arr: struct(
            array_size(arr).alias("n"), sha2(array_join(arr, ""), 256).alias("sha")
        ),
    )
    parsed = examples.select(
        "conv_id",
        summary.alias("turns"),
        struct("n_turns", extract_reply().alias("text")).alias("reply"),
        length(full_text).cast("bigint").alias("whole_chars"),
        length("text").alias("n_chars"),
    )
    loss_text = array_join(sort_array(collect_list("reply")).text, "")
    return parsed.groupBy("conv_id").agg(
        F.max("turns.n").cast("bigint").alias("n_turns"),
        F.max("turns.sha").alias("turns_sha256"),
        length(loss_text).cast("bigint").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        F.max("whole_chars").alias("formatted_chars"),
        count("*").alias("n_examples"),
        F.sum("n_chars").alias("expanded_chars"),
    )


def _example_bounds(
    n_turns: Column, end: Column, loss_start: Column, loss_end: Column
) -> Column:
    fields = {
        "n_turns": n_turns,
        "end": end,
        "loss_start": loss_start,
        "loss_end": loss_end,
    }
    return struct(*(value.alias(name) for name, value in fields.items()))


def _repartition_long_chats(chats: DataFrame) -> DataFrame:
    """Explode long conversations into one row per slice of examples and repartition. Short ones are not shuffled."""
    is_long = size("cuts") > EXAMPLES_PER_SLICE
    slices = (
        chats.filter(is_long)
        .withColumn(
            "first", explode(sequence(lit(1), size("cuts"), lit(EXAMPLES_PER_SLICE)))
        )
        .withColumn("cuts", F.slice("cuts", col("first"), EXAMPLES_PER_SLICE))
        .withColumn("text", left("text", element_at("cuts", -1).end))
        .repartition(task_count(chats.sparkSession), "conv_id", "first")
    )
    short_chats = chats.filter(~is_long).withColumn("is_split", lit(False))
    return short_chats.unionByName(
        slices.drop("first").withColumn("is_split", lit(True))
    )
