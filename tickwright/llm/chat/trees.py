"""Select the highest-scoring root-to-leaf paths in reply trees.

Uses pointer jumping (binary lifting): after ``k`` self-joins, each message has its ancestor
``2 ** k`` levels up and the total score in between. Scoring every branch therefore takes
O(log depth) joins. Branches are ranked first, and the same jump tables then expand only the
selected ones into messages, so the cost scales with the output size rather than leaves times depth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwright.llm.corpus import checkpoint_and_cleanup, written
from tickwright.operators.joins import look_up

_MESSAGE_KEY = ["conv_id", "message_id"]


def turns_to_messages(turns_df: DataFrame) -> DataFrame:
    """Convert ``conv_id, turn, role, text`` rows into messages, each replying to the previous one.

    Rows are ordered by turn (nulls last), with ties broken by role and text. Duplicates are kept.
    """
    sort_cols = [F.col(name).asc_nulls_last() for name in ("turn", "role", "text")]
    row_number = F.row_number().over(Window.partitionBy("conv_id").orderBy(*sort_cols))
    numbered_df = turns_df.select(
        "conv_id", row_number.alias("message_id"), "role", "text"
    )
    return numbered_df.selectExpr(
        "*", "nullif(message_id - 1, 0) AS parent_id", "0D AS score"
    )


def select_best_paths(
    messages_df: DataFrame, max_branches: int | None = 1
) -> DataFrame:
    """Return ``conv_id, leaf_id, branch_rank, branch_score, position, role, text`` along each path.

    ``messages_df`` has ``conv_id, message_id, parent_id, role, text, score``. The top
    ``max_branches`` paths per conversation are selected, or all for ``None``. Paths are ranked by
    descending mean score, then descending length, then ascending leaf id. The root has position 0.

    A null or NaN score is treated as 0, and null ``conv_id`` rows form one conversation. A message
    with a null or missing parent is a root. Messages with a null id, in a cycle or descended from
    one are excluded. Duplicate ids keep the highest-scoring row. Other columns are ignored.
    """
    score = F.nanvl(F.coalesce(F.col("score").cast("double"), F.lit(0.0)), F.lit(0.0))
    content = F.max(F.struct(score.alias("score"), "parent_id", "role", "text")).alias(
        "content"
    )
    messages_df = (
        messages_df.where("message_id IS NOT NULL").groupBy(*_MESSAGE_KEY).agg(content)
    )
    messages_df = checkpoint_and_cleanup(messages_df.select(*_MESSAGE_KEY, "content.*"))
    *jump_tables, path_totals_df = _build_jump_tables(messages_df)

    parents_df = messages_df.selectExpr("conv_id", "parent_id AS message_id").distinct()
    leaves_df = look_up(
        path_totals_df.where("ancestor IS NULL"), parents_df, _MESSAGE_KEY, "left_anti"
    )
    leaves_df = leaves_df.withColumn("branch_score", F.col("total") / F.col("length"))
    rank_window = Window.partitionBy("conv_id").orderBy(
        F.desc("branch_score"), F.desc("length"), "message_id"
    )
    leaves_df = leaves_df.withColumn("branch_rank", F.row_number().over(rank_window))
    if max_branches is not None:
        leaves_df = leaves_df.where(F.col("branch_rank") <= max_branches)

    branch_cols = ["conv_id", "leaf_id", "branch_rank", "branch_score"]
    paths_df = leaves_df.withColumn("leaf_id", F.col("message_id"))
    paths_df = paths_df.selectExpr(*branch_cols, "message_id", "length - 1 AS position")
    for level, jump_df in reversed(list(enumerate(jump_tables))):
        self_and_ancestor = f"""inline(array(struct(message_id, position),
            struct(ancestor AS message_id, position - {1 << level} AS position)))"""
        paths_df = look_up(
            paths_df, jump_df.select(*_MESSAGE_KEY, "ancestor"), _MESSAGE_KEY
        )
        paths_df = paths_df.selectExpr(*branch_cols, self_and_ancestor).where(
            "position >= 0"
        )
    content_df = messages_df.select(*_MESSAGE_KEY, "role", "text")
    return look_up(paths_df, content_df, _MESSAGE_KEY).select(
        *branch_cols, "position", "role", "text"
    )


def _build_jump_tables(messages_df: DataFrame) -> list[DataFrame]:
    """Build jump tables, where table ``k`` maps each message to its ancestor ``2 ** k`` levels up.

    ``ancestor`` is null beyond the root. ``length`` and ``total`` are the message count and score
    sum up to, but excluding, that ancestor. In the last table, only messages that cannot reach a
    root still have an ancestor.
    """
    parents_df = messages_df.selectExpr(
        "conv_id", "message_id AS parent_id", "message_id AS ancestor"
    )
    base_df = look_up(messages_df, parents_df, ["conv_id", "parent_id"], "left")
    tables = [
        written(
            base_df.selectExpr(
                *_MESSAGE_KEY, "ancestor", "1L AS length", "score AS total"
            )
        )
    ]
    prev_n_pending = None
    while (
        n_pending := tables[-1].where("ancestor IS NOT NULL").count()
    ) and n_pending != prev_n_pending:
        prev_n_pending, jump_df = n_pending, tables[-1]
        ancestors_df = jump_df.selectExpr(
            "conv_id",
            "message_id AS ancestor",
            "struct(ancestor, length, total) AS above",
        )
        updated_df = look_up(
            jump_df.where("ancestor IS NOT NULL"), ancestors_df, ["conv_id", "ancestor"]
        )
        updated_df = updated_df.selectExpr(
            *_MESSAGE_KEY,
            "above.ancestor",
            "length + above.length",
            "total + above.total",
        )
        tables.append(written(jump_df.where("ancestor IS NULL").union(updated_df)))
    return tables
