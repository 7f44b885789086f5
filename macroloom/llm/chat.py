"""Format preference pairs for training as a shared prompt and two completions with loss masks."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_position,
    array_repeat,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    get,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from macroloom.functions.core import bind_once
from macroloom.llm.columns import null_to_empty, prefix_scan
from macroloom.llm.tokenizer import Tokenizer

SIDES = ("chosen", "rejected")

_SECTIONS = ("prompt", *SIDES)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``before_role``, role, ``after_role``, text, ``end_of_turn``.

    The loss covers the text and end-of-turn marker of turns whose role is in ``trained_roles``.
    """

    before_role: str = "<|"
    after_role: str = "|>\n"
    end_of_turn: str = "<|endoftext|>"
    trained_roles: tuple[str, ...] = ("assistant",)


DEFAULT_TEMPLATE = ChatTemplate()


def format_preferences(
    turns_df: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    tokenizer: Tokenizer | None = None,
) -> DataFrame:
    """Render conversation pairs from rows of ``pair_id, side, turn, role, text``.

    ``side`` is ``chosen`` or ``rejected``, and both sides number ``turn`` from the same start. The
    longest common prefix of turns, compared by role and text, is rendered once as ``prompt``. The
    remaining turns of each side form its completion. The output columns are:

    - ``pair_id``, ``n_prompt_turns`` and ``sides_differ``. A pair with identical sides provides no
      training signal.
    - ``prompt``, ``chosen``, ``rejected`` and ``<side>_spans``, which holds the ``start`` and
      ``end`` code point offsets covered by the loss. The prompt is excluded from the loss.
    - With a tokenizer, ``prompt_ids``, ``<side>_ids`` and ``<side>_mask``, which is 1 for tokens
      included in the loss. No token crosses a mask boundary, and only the template can produce
      special tokens.

    Each pair yields one row, regardless of the number or length of its turns. The input is scanned
    and shuffled once, and duplicates are dropped before the shuffle, so a task holds only the
    turns it renders.

    A null role or text is treated as empty and a null turn as 0. Duplicate rows count once, and
    distinct rows with the same turn number are ordered by role and text. Rows with any other side
    are dropped, a missing side is treated as empty, a null ``pair_id`` forms its own group, and
    empty input yields no rows. Other columns are ignored, regardless of their names.
    """
    chosen, rejected = map(col, SIDES)
    turn_matches = zip_with(
        chosen, rejected, lambda left, right: left.eqNullSafe(right)
    )
    common_prefix_length = (
        array_position(array_append(turn_matches, False), False).cast("int") - 1
    )
    n_prompt_turns = col("n_prompt_turns")
    segments_df = (
        _group_conversations(turns_df)
        .withColumn("n_prompt_turns", common_prefix_length)
        .select(
            "pair_id",
            n_prompt_turns,
            (chosen != rejected).alias("sides_differ"),
            _segments(F.slice(chosen, 1, n_prompt_turns), template).alias("prompt"),
            *(
                _segments(
                    F.slice(side, n_prompt_turns + 1, size(side)), template
                ).alias(side)
                for side in SIDES
            ),
        )
    )
    masked_df = segments_df.withColumns(
        {f"{side}_spans": _loss_spans(col(side)) for side in SIDES}
    )
    if tokenizer is not None:
        masked_df = _add_token_columns(masked_df, tokenizer)
    return masked_df.withColumns(
        {name: array_join(col(name)["text"], "") for name in _SECTIONS}
    )


def _group_conversations(turns_df: DataFrame) -> DataFrame:
    """Group by ``pair_id`` and collect each side's deduplicated messages in turn order."""
    turn_number = coalesce(col("turn").cast("bigint"), lit(0))
    message = struct(
        null_to_empty("role").alias("role"), null_to_empty("text").alias("text")
    )
    turn = struct(turn_number, message.alias("message"))

    def collect_messages(side: str) -> Column:
        return sort_array(collect_set(when(col("side") == side, turn)))["message"]

    return (
        turns_df.where(col("side").isin(*SIDES))
        .groupBy("pair_id")
        .agg(*(collect_messages(side).alias(side) for side in SIDES))
    )


def _segments(messages: Column, template: ChatTemplate) -> Column:
    def build_segment(text: Column | str, is_trained: Column | bool) -> Column:
        return struct(
            lit(text).alias("text"),
            lit(isinstance(text, str)).alias("with_special"),
            lit(is_trained).alias("is_trained"),
        )

    def build_turn_segments(message: Column) -> Column:
        is_trained = message.role.isin(*template.trained_roles)
        return array(
            build_segment(template.before_role, False),
            build_segment(message.role, False),
            build_segment(template.after_role, False),
            build_segment(message.text, is_trained),
            build_segment(template.end_of_turn, is_trained),
        )

    return flatten(transform(messages, build_turn_segments))


def _loss_spans(segments: Column) -> Column:
    """Return one span per trained turn, covering its text and end-of-turn marker."""

    def build_spans(end_offsets: Column) -> Column:
        def build_span(segment: Column, index: Column) -> Column:
            span = struct(
                get(end_offsets, index - 2).alias("start"),
                end_offsets[index].alias("end"),
            )
            return when(segment.is_trained & segment.with_special, span)

        return F.filter(transform(segments, build_span), lambda span: span.isNotNull())

    lengths = transform(segments, lambda segment: length(segment.text))
    return bind_once(prefix_scan(lengths, lambda acc, x: acc + x), build_spans)


def _add_token_columns(segments_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add token id and loss mask columns, tokenizing all sections in a single pass."""

    def build_mask(segment: Column, ids: Column) -> Column:
        return array_repeat(segment.is_trained.cast("tinyint"), size(ids))

    columns, start = {}, lit(1)
    for name in _SECTIONS:
        ids_by_segment = F.slice("ids", start, size(name))
        columns[f"{name}_ids"] = flatten(ids_by_segment)
        if name in SIDES:
            columns[f"{name}_mask"] = flatten(
                zip_with(name, ids_by_segment, build_mask)
            )
        start += size(name)
    encoded_df = segments_df.withColumn(
        "ids", tokenizer.encode_segments(concat(*_SECTIONS))
    )
    return encoded_df.withColumns(columns).drop("ids")
