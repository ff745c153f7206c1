"""Chat template formatting and parsing, with loss masks.

A turn is ``<turn>``, the role, a newline, the text, ``</turn>`` and a newline. In roles and text,
``&`` and ``<`` are escaped as entities, as are newlines in roles. Content therefore cannot open or
close a turn, and the escaping is reversible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_OPEN, _CLOSE = "<turn>", "</turn>\n"
_BLOCK_CHARS = 512
_TEXT_ESCAPES = (("&", "&amp;"), ("<", "&lt;"))
_ROLE_ESCAPES = (*_TEXT_ESCAPES, ("\n", "&#10;"))


def format_paths(paths_df: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Format ``select_best_paths`` output as one row per path with ``formatted`` and ``loss_mask``.

    The mask lists the zero-based ``start`` and the ``length``, in code points, of the text of each
    ``trained_role`` turn. A null role or text is treated as an empty string.
    """
    branch_cols = ["conv_id", "leaf_id", "branch_rank", "branch_score"]
    header = F.concat(F.lit(_OPEN), _escape(F.col("role"), _ROLE_ESCAPES), F.lit("\n"))
    turns_df = paths_df.select(
        *branch_cols,
        "position",
        header.alias("head"),
        _escape(F.col("text"), _TEXT_ESCAPES).alias("body"),
        (F.col("role") == trained_role).alias("is_trained"),
    )
    turn_length = F.length("head") + F.length("body") + len(_CLOSE)
    turn_end = F.sum(turn_length).over(
        Window.partitionBy("conv_id", "leaf_id").orderBy("position")
    )
    turns_df = turns_df.withColumn("start", turn_end - len(_CLOSE) - F.length("body"))
    turn = F.struct("position", F.concat("head", "body", F.lit(_CLOSE)).alias("piece"))
    span = F.when(
        F.col("is_trained"), F.struct("start", F.length("body").alias("length"))
    )
    return turns_df.groupBy(*branch_cols).agg(
        F.array_join(F.sort_array(F.collect_list(turn))["piece"], "").alias(
            "formatted"
        ),
        F.sort_array(F.collect_list(span)).alias("loss_mask"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role_and_text = F.split(F.substr(turn, F.lit(len(_OPEN) + 1)), "\n", 2)
        return F.struct(
            _unescape(role_and_text[0], _ROLE_ESCAPES).alias("role"),
            _unescape(role_and_text[1], _TEXT_ESCAPES).alias("text"),
        )

    return F.transform(F.array_remove(F.split(formatted, _CLOSE), ""), parse_turn)


def extract_masked_text(formatted: Column, loss_mask: Column) -> Column:
    """Return the unescaped text of all loss mask spans, concatenated without a separator.

    Indexing by code point requires a linear scan, so the text is first split into blocks.
    """

    def extract_spans(blocks: Column) -> Column:
        def extract_span(span: Column) -> Column:
            first_block, n_blocks = (
                F.floor(span[name] / _BLOCK_CHARS).cast("int")
                for name in ("start", "length")
            )
            block_text = F.array_join(
                F.slice(blocks, first_block + 1, n_blocks + 2), ""
            )
            escaped = F.substr(
                block_text, span["start"] % _BLOCK_CHARS + 1, span["length"]
            )
            return _unescape(escaped, _TEXT_ESCAPES)

        return F.array_join(F.transform(loss_mask, extract_span), "")

    blocks = F.regexp_extract_all(formatted, F.lit(f"(?s).{{1,{_BLOCK_CHARS}}}"), 0)
    # Bind the blocks to a lambda variable so they are computed once rather than per span.
    return F.transform(F.array(blocks), extract_spans)[0]


def _escape(text: Column, escapes: tuple[tuple[str, str], ...]) -> Column:
    text = F.coalesce(text, F.lit(""))
    for char, entity in escapes:
        text = F.replace(text, F.lit(char), F.lit(entity))
    return text


def _unescape(text: Column, escapes: tuple[tuple[str, str], ...]) -> Column:
    for char, entity in reversed(escapes):
        text = F.replace(text, F.lit(entity), F.lit(char))
    return text
