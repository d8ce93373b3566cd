"""Build chat training examples by prefix-target expansion.

Each assistant turn becomes a separate example, with all preceding turns as context and a loss mask covering only its
own text. A conversation's turns are grouped into blocks, and each block is expanded by its own task. This distributes
long conversations across the cluster, and each task holds only the example it is currently writing.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.llm.documents import text_or_empty
from sparkmart.llm.storage import store


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``turn_start``, role, ``role_end``, text, ``turn_end``.

    Markers and ``reserved`` strings in a role or text are escaped with a backslash after their first character, in
    addition to any backslashes already there. This prevents turn injection and leaves all other text unchanged.
    """

    turn_start: str = "<s>"
    role_end: str = "<|says|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self._controls}
        if any(
            len(control) < 2 or "\\" in control or first_chars & set(control[1:])
            for control in self._controls
        ):
            raise ValueError(
                "A control string needs two characters, no backslash, and no other's first one inside it."
            )

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def _after_openers(self, pattern: str) -> str:
        alternatives = (
            rf"(?<={re.escape(control[0])}){pattern}(?=\\*+{re.escape(control[1:])})"
            for control in self._controls
        )
        return "|".join(alternatives)

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._after_openers(""), r"\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._after_openers(r"\\"), "")

    def render(self, role: Column, escaped_text: Column) -> Column:
        return F.concat(
            F.lit(self.turn_start),
            self.escape(role),
            F.lit(self.role_end),
            escaped_text,
            F.lit(self.turn_end),
        )

    def parse(self, formatted_text: Column) -> Column:
        """Parse formatted text into an array of structs with each turn's original ``role`` and ``text``."""

        def parse_turn(turn: Column) -> Column:
            role = F.substr(
                F.substring_index(turn, self.role_end, 1),
                F.lit(len(self.turn_start) + 1),
            )
            text = F.substring_index(turn, self.role_end, -1)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted_text, re.escape(self.turn_end)), ""),
            parse_turn,
        )


def build_prefix_target_examples(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    keep_unanswered: bool = False,
    train_turn_end: bool = False,
    block_turns: int = 64,
) -> DataFrame:
    """Build one example per ``assistant`` turn from rows of (``conv_id``, ``turn``, ``role``, ``text``).

    Each example has ``conv_id``, ``n_turns`` (including the reply), ``is_whole`` (no turn follows), the formatted
    ``text``, and a loss mask over the zero-based code point range [``loss_start``, ``loss_end``). The mask includes the
    reply's end marker if ``train_turn_end`` is set. With ``keep_unanswered``, a conversation that does not end in a
    reply produces an extra example with all of its turns and an empty mask, so that no turn is dropped.

    Turns are ordered by number (nulls last), then by role and text. A null role or text is treated as empty, rows with
    a null ``conv_id`` form one conversation, and duplicate rows are kept as separate turns. Empty input produces no
    examples.
    """
    blocks_df = _with_context(
        store(_render_turn_blocks(turns_df, template, block_turns))
    )
    position, turn = F.col("place") + 1, F.col("turn")
    is_whole = F.col("is_last") & (position == F.size("turns"))
    targets_df = blocks_df.select(
        "*", F.posexplode("turns").alias("place", "turn")
    ).filter(turn["reply_chars"].isNotNull() | (is_whole & F.lit(keep_unanswered)))
    examples_df = targets_df.select(
        "conversation.conv_id",
        (F.col("context_turns") + position).alias("n_turns"),
        is_whole.alias("is_whole"),
        F.concat(
            "context", F.array_join(F.slice("turns.rendered", 1, position), "")
        ).alias("text"),
        "turn.reply_chars",
    )
    reply_end = (F.length("text") - len(template.turn_end)).cast("long")
    end_marker_length = F.when(
        F.col("reply_chars").isNotNull(), len(template.turn_end) * train_turn_end
    ).otherwise(0)
    mask_columns = {
        "loss_start": reply_end - F.zeroifnull("reply_chars"),
        "loss_end": reply_end + end_marker_length,
    }
    return examples_df.withColumns(mask_columns).drop("reply_chars")


def extract_target_text(template: ChatTemplate = ChatTemplate()) -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    start = F.col("loss_start") + 1
    length = F.col("loss_end") - F.col("loss_start")
    return template.unescape(F.substr("text", start.cast("int"), length.cast("int")))


def _render_turn_blocks(
    turns_df: DataFrame, template: ChatTemplate, block_turns: int
) -> DataFrame:
    """Render turns and collect them, in order, into blocks that each span ``block_turns`` turn numbers."""
    turn_number = F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1))
    role = F.coalesce("role", F.lit(""))
    escaped_df = turns_df.select(
        # Wrap the id in a struct to make the join key null-safe.
        F.struct("conv_id").alias("conversation"),
        F.call_function("div", turn_number, F.lit(block_turns)).alias("block"),
        F.struct(turn_number, role, text_or_empty()).alias("order"),
        role.alias("role"),
        template.escape(text_or_empty()).alias("escaped"),
    )
    turn = F.struct(
        template.render(F.col("role"), F.col("escaped")).alias("rendered"),
        F.when(F.col("role") == "assistant", F.length("escaped")).alias("reply_chars"),
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("order", turn.alias("turn"))))
    return escaped_df.groupBy("conversation", "block").agg(
        sorted_turns["turn"].alias("turns")
    )


def _with_context(blocks_df: DataFrame) -> DataFrame:
    """Add the text and count of all turns preceding each block, and flag each conversation's last block."""
    block_stats_df = blocks_df.groupBy("conversation").agg(
        F.max("block").alias("last_block"), F.count("*").alias("blocks")
    )
    multi_block_df = store(block_stats_df.filter("blocks > 1").drop("blocks"))
    context_part = F.struct(
        "block",
        F.array_join("turns.rendered", "").alias("text"),
        F.size("turns").alias("turns"),
    )
    parts_df = blocks_df.join(multi_block_df, "conversation").select(
        "conversation", context_part.alias("part")
    )
    preceding_parts_df = (
        blocks_df.select("conversation", "block")
        .join(parts_df, "conversation")
        .filter("part.block < block")
    )
    contexts_df = preceding_parts_df.groupBy("conversation", "block").agg(
        F.array_join(F.sort_array(F.collect_list("part"))["text"], "").alias("context"),
        F.sum("part.turns").alias("context_turns"),
    )
    return (
        blocks_df.join(multi_block_df, "conversation", "left")
        .join(contexts_df, ["conversation", "block"], "left")
        .fillna({"context": "", "context_turns": 0})
        .withColumn("is_last", F.col("block") == F.coalesce("last_block", "block"))
    )
