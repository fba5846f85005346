"""Format conversations as training text with a loss mask, and parse them back, using only Spark built-in functions."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    decode,
    encode,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from relayscope.llm.expressions import let
from relayscope.llm.reply_trees import select_best_paths


@dataclass(frozen=True)
class ChatTemplate:
    """Control tokens and escaping rules for formatting conversations.

    A conversation is ``begin``, its turns and ``end``. A turn is ``turn_start`` role ``role_end`` text ``turn_end``.

    Within roles and texts, these tokens and the ``reserved`` tokens of other templates are escaped with a backslash
    after their first character, and backslashes are doubled. This prevents turn injection and is fully reversible.
    """

    begin: str = "<s>"
    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        first_chars = {token[:1] for token in self.controls}
        if any(
            len(token) < 2 or "\\" in token or first_chars & set(token[1:])
            for token in self.controls
        ):
            raise ValueError(
                "A control string needs two characters or more, no backslash, and a first character "
                "that stands nowhere else in any of them."
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return (
            self.begin,
            self.turn_start,
            self.role_end,
            self.turn_end,
            self.end,
            *self.reserved,
        )

    def escape(self, text: Column) -> Column:
        patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in self.controls
        )
        return regexp_replace(
            coalesce(text, lit("")), "|".join([r"\\", *patterns]), r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of turns, each a struct of ``role`` and ``text``."""

        def parse_turn(turn: Column) -> Column:
            role, text = (
                substring_index(turn, self.role_end, side) for side in (1, -1)
            )
            role = substring_index(role, self.turn_start, -1)
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        parts = split(formatted, re.escape(self.turn_end))
        return transform(
            F.filter(parts, lambda part: part.contains(self.turn_start)), parse_turn
        )

    def masked_texts(self, formatted: Column, loss_spans: Column) -> Column:
        """Extract the texts covered by the loss mask. UTF-32 is fixed-width, so locating a span needs no scan."""

        def extract_spans(encoded: Column) -> Column:
            spans = transform(
                loss_spans,
                lambda span: substring(
                    encoded, 4 * span["start"] + 1, 4 * span["length"]
                ),
            )
            # The decoder strips a leading U+FEFF as a byte order mark, so prepend one to keep the text intact.
            return transform(
                spans, lambda span: self.unescape(decode(concat(bom, span), "UTF-32"))
            )

        bom = encode(lit("\ufeff"), "UTF-32")
        return let(encode(formatted, "UTF-32"), extract_spans)


def format_paths(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return one row per path from ``select_best_paths``, with its ``formatted`` text and ``loss_spans``.

    Each span holds the ``start`` and ``length``, in code points, of the escaped text of a turn in ``trained_roles``.
    """
    path_keys = ["conv_id", "branch", "branch_score"]
    header = concat(
        lit(template.turn_start), template.escape(col("role")), lit(template.role_end)
    )
    parts = turns.select(
        *path_keys,
        "position",
        "role",
        header.alias("head"),
        template.escape(col("text")).alias("body"),
    )
    running_window = (
        Window.partitionBy(*path_keys)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    end_offset = len(template.begin) + F.sum(
        length("head") + length("body") + len(template.turn_end)
    ).over(running_window)
    with_offsets = parts.withColumn(
        "start", end_offset - len(template.turn_end) - length("body")
    )
    formatted_turn = struct(
        "position", concat("head", "body", lit(template.turn_end)).alias("turn")
    )
    span = when(
        col("role").isin(*template.trained_roles),
        struct("start", length("body").alias("length")),
    )
    sorted_turns = sort_array(collect_list(formatted_turn))["turn"]
    return with_offsets.groupBy(*path_keys).agg(
        concat_ws("", lit(template.begin), sorted_turns, lit(template.end)).alias(
            "formatted"
        ),
        sort_array(collect_list(span)).alias("loss_spans"),
    )


def format_reply_trees(
    messages: DataFrame,
    max_branches: int | None = 1,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Format the best paths of each reply tree as one conversation per row.

    See ``select_best_paths`` for the input schema and the handling of malformed rows. Null roles and texts are
    treated as empty, and no text is truncated. Each conversation must fit in a single Spark value.
    """
    return format_paths(select_best_paths(messages, max_branches), template)


def conversation_digests(
    conversations: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations and compute counts and checksums for validation against the source data."""
    formatted = col("formatted")
    parsed = conversations.select(
        "conv_id",
        template.turns(formatted).alias("turns"),
        concat_ws("", template.masked_texts(formatted, col("loss_spans"))).alias(
            "masked"
        ),
        length(formatted).cast("long").alias("formatted_chars"),
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(concat_ws("", lines), 256).alias("turns_sha256"),
        length("masked").cast("long").alias("loss_chars"),
        sha2("masked", 256).alias("loss_sha256"),
        "formatted_chars",
    )
