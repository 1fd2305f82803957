"""Format chat turns as training text with a loss mask, using only Spark expressions.

Consecutive turns with the same role are rendered as a single block::

    <turn>user<text>Hello<next>Are you there?</turn>
    <turn>assistant<text>Yes</turn>

Within a role or text, anything matching one of the four markers is escaped with a backslash after
the ``<``, even if already escaped. This prevents turn injection and makes the format lossless.
All other characters, including backslashes, are unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packhouse.llm.batches import sanitize_text
from packhouse.operators.ordering import with_global_row_number
from packhouse.operators.skew import aggregate_for_skew_join, materialize_keys

OPEN = "<turn>"
TEXT = "<text>"
NEXT = "<next>"
CLOSE = "</turn>\n"

_MARKER_LOOKAHEAD = r"(?=\\*+(?:/?turn|text|next)>)"


def format_conversations(
    turns_df: DataFrame, target_role: str = "assistant", segment_turns: int = 1024
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Returns ``conv_id``, ``segment``, ``page``, the ``formatted`` text and ``loss_spans``: the
    zero-based ``start`` and the ``length``, in code points, of each ``target_role`` text.

    A segment covers ``segment_turns`` turn numbers, so most conversations produce one row, while
    very long ones are split across rows and tasks. Segments that exceed this size because of
    duplicate or null turn numbers are paginated, starting at page 0. No row therefore holds more
    than ``segment_turns`` turns, and concatenating a conversation's rows in segment and page order
    gives its full text.

    A null role or text is treated as empty. Null turn numbers sort last, and ties are broken by
    role and text. Duplicate rows are preserved. Rows with a null ``conv_id`` form one conversation,
    and empty input produces an empty result.
    """
    turn = F.struct(
        F.col("turn").isNull().alias("is_last"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    segment = F.expr(
        f"nvl(bigint(turn) DIV {segment_turns:d}, {2**63 - 1}L) AS segment"
    )
    keyed_df = turns_df.select(
        F.struct("conv_id", segment).alias("key"), turn.alias("turn")
    )
    page_groups = _with_page(keyed_df, segment_turns).groupBy(
        "key.conv_id", "key.segment", "page"
    )
    pages_df = page_groups.agg(F.sort_array(F.collect_list("turn")).alias("all"))
    blocks = _merge_turns_by_role(F.col("all"))
    parts = F.flatten(
        F.transform(blocks, lambda block: _render_block_parts(block, target_role))
    )
    return pages_df.withColumn("parts", parts).select(
        "conv_id",
        "segment",
        "page",
        F.array_join("parts.text", "").alias("formatted"),
        _compute_loss_spans(F.col("parts")).alias("loss_spans"),
    )


def parse_turns(formatted: Column | str) -> Column:
    """Parse formatted text into an array of turns with unescaped ``role`` and ``text``."""

    def parse_block(block: Column) -> Column:
        role = F.substring(F.substring_index(block, TEXT, 1), len(OPEN) + 1, 2**31 - 1)
        return F.transform(
            F.split(F.substring_index(block, TEXT, -1), NEXT),
            lambda text: F.struct(
                unescape(role).alias("role"), unescape(text).alias("text")
            ),
        )

    return F.flatten(
        F.transform(F.array_remove(F.split(formatted, CLOSE), ""), parse_block)
    )


def extract_masked_text(formatted: Column | str, loss_spans: Column | str) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""
    texts = F.transform(
        loss_spans,
        lambda span: unescape(F.substring(formatted, span.start + 1, span.length)),
    )
    return F.array_join(texts, "")


def escape(text: Column) -> Column:
    return F.regexp_replace(text, "<" + _MARKER_LOOKAHEAD, r"<\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\" + _MARKER_LOOKAHEAD, "<")


def _with_page(df: DataFrame, page_size: int) -> DataFrame:
    """Add each turn's ``page``. Only oversized segments go through a distributed sort."""
    counts_df = df.groupBy("key").count()
    oversized_keys_df = materialize_keys(
        counts_df.where(f"count > {page_size:d}").select("key")
    )
    single_page_df = df.selectExpr("*", "0L AS page")
    if oversized_keys_df is None:
        return single_page_df
    numbered_df = with_global_row_number(
        df.join(oversized_keys_df, "key", "left_semi"), ["key", "turn"], "place"
    )
    paginated_df = numbered_df.join(
        aggregate_for_skew_join(numbered_df, ["key"], "min(place) AS start"), "key"
    ).selectExpr(*df.columns, f"(place - start) DIV {page_size:d} AS page")
    return single_page_df.join(oversized_keys_df, "key", "left_anti").unionByName(
        paginated_df
    )


def _merge_turns_by_role(turns: Column) -> Column:
    def append_turn(blocks: Column, turn: Column) -> Column:
        last_block = F.try_element_at(blocks, F.lit(-1))
        extended_block = last_block.withField(
            "texts", F.array_append(last_block.texts, turn.text)
        )
        new_block = F.struct(turn.role.alias("role"), F.array(turn.text).alias("texts"))
        merged = F.array_append(F.slice(blocks, 1, F.size(blocks) - 1), extended_block)
        return F.when(last_block.role == turn.role, merged).otherwise(
            F.array_append(blocks, new_block)
        )

    initial_blocks = F.array().cast("array<struct<role: string, texts: array<string>>>")
    return F.aggregate(turns, initial_blocks, append_turn)


def _render_block_parts(block: Column, target_role: str) -> Column:
    """Render a block as an array of marker and text parts."""

    def make_part(text: Column, is_target: Column | bool = False) -> Column:
        return F.struct(text.alias("text"), F.lit(is_target).alias("is_learnt"))

    def render_turn(text: Column, index: Column) -> Column:
        header = F.concat(F.lit(OPEN), escape(block.role), F.lit(TEXT))
        marker = F.when(index == 0, header).otherwise(NEXT)
        return F.array(
            make_part(marker), make_part(escape(text), block.role == target_role)
        )

    return F.array_append(
        F.flatten(F.transform(block.texts, render_turn)), make_part(F.lit(CLOSE))
    )


def _compute_loss_spans(parts: Column) -> Column:
    def accumulate_spans(acc: Column, part: Column) -> Column:
        span = F.struct(acc.position.alias("start"), part.length.alias("length"))
        spans = F.when(part.is_learnt, F.array_append(acc.spans, span)).otherwise(
            acc.spans
        )
        return F.struct(
            (acc.position + part.length).alias("position"), spans.alias("spans")
        )

    parts_with_length = F.transform(
        parts, lambda part: part.withField("length", F.length(part.text))
    )
    initial_spans = F.array().cast("array<struct<start: int, length: int>>")
    initial_state = F.struct(F.lit(0).alias("position"), initial_spans.alias("spans"))
    return F.aggregate(
        parts_with_length, initial_state, accumulate_spans, lambda acc: acc.spans
    )
