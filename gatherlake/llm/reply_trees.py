"""Build fine-tuning conversations from reply trees using only DataFrame functions.

Self-joins trace every leaf to its root by pointer doubling, so a depth of ``d`` takes ``log2(d)``
passes. These joins carry only ids and scores. Only the selected branches are expanded and joined
to their texts, so a tree is never collected in a single task, regardless of its size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatherlake.llm.chat_template import BOS_TOKEN, TURN_END, escape, role_header
from gatherlake.operators.frames import drop_nulls, union_all
from gatherlake.operators.joins import skew_safe_join
from gatherlake.scratch import materialize, new_scratch_path, write_with_metrics

_MESSAGE_KEY = ["conv_id", "message_id"]
_BRANCH_COLUMNS = ["conv_id", "branch_rank", "leaf_id", "branch_score"]


def turns_to_reply_trees(turns: DataFrame) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into single-branch trees.

    Every row, including duplicates, becomes a reply to the previous one. Null turns sort last, and
    ties are broken by role and text.
    """
    window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    filled = turns.select("conv_id", "turn", "role", "text").fillna(
        "", ["role", "text"]
    )
    return filled.withColumn("message_id", F.row_number().over(window)).selectExpr(
        *_MESSAGE_KEY,
        "nullif(message_id - 1, 0) AS parent_id",
        "role",
        "text",
        "0D AS score",
    )


def format_reply_trees(
    messages: DataFrame, max_branches: int | None = 1, loss_role: str = "assistant"
) -> DataFrame:
    """Format the top ``max_branches`` root-to-leaf paths of each conversation, or all if ``None``.

    ``messages`` has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``;
    other columns are ignored. Paths are ranked by highest mean score, then greatest length, then
    smallest leaf id. Each selected path yields a row of ``conv_id``, ``branch_rank`` (1-based),
    ``leaf_id``, ``branch_score``, ``text`` and ``loss_spans``: the 0-based ``start`` and ``end``
    code point offsets of each ``loss_role`` text.

    Texts are never truncated. A null role or text is treated as empty, and a null or NaN score as
    0. A message whose parent is null or unknown is a root. Messages that lack either id, are in a
    reply cycle or descend from one are excluded. Rows with the same ids are deduplicated by highest
    score, then by smallest parent id, role and text. Empty input produces empty output.
    """
    deduplicated = materialize(_deduplicate_messages(messages), "messages")
    paths, jump_tables = _compute_path_totals(deduplicated)
    parents = drop_nulls(
        deduplicated.selectExpr("conv_id", "parent_id AS message_id")
    ).distinct()
    leaves = skew_safe_join(paths, parents, _MESSAGE_KEY, "left_anti").selectExpr(
        "conv_id", "message_id AS leaf_id", "total / turns AS branch_score", "turns"
    )
    window = Window.partitionBy("conv_id").orderBy(
        F.desc("branch_score"), F.desc("turns"), "leaf_id"
    )
    branches = leaves.withColumn("branch_rank", F.row_number().over(window))
    if max_branches is not None:
        branches = branches.filter(F.col("branch_rank") <= max_branches)
    texts = deduplicated.select(*_MESSAGE_KEY, "role", "text")
    return _render_branches(
        skew_safe_join(_expand_branches(branches, jump_tables), texts, _MESSAGE_KEY),
        loss_role,
    )


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    filled = drop_nulls(messages, *_MESSAGE_KEY).selectExpr(
        *_MESSAGE_KEY,
        "parent_id",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
        "coalesce(nanvl(double(score), 0D), 0D) AS score",
    )
    window = Window.partitionBy(*_MESSAGE_KEY).orderBy(
        F.desc("score"), "parent_id", "role", "text"
    )
    return (
        filled.withColumn("place", F.row_number().over(window))
        .filter("place = 1")
        .drop("place")
    )


def _compute_path_totals(messages: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return the ``turns`` and ``total`` score from the root to each message, and the jump tables.

    Jump table ``k`` maps each message to its ``ancestor`` ``2**k`` levels up, if it has one.
    """
    state = messages.selectExpr(
        *_MESSAGE_KEY, "parent_id AS ancestor", "1L AS turns", "score AS total"
    )
    resolved = []
    jump_tables = []
    prev_unresolved_count = None
    while True:
        scratch_path = new_scratch_path(messages.sparkSession, "reply-paths")
        state, metrics = write_with_metrics(
            state, scratch_path, climbing=F.count("ancestor")
        )
        # If no message reaches a root during a pass, only cycles remain.
        if metrics["climbing"] in (0, prev_unresolved_count):
            return union_all([*resolved, state.filter("ancestor IS NULL")]), jump_tables
        ancestors = union_all([*resolved, state]).selectExpr(
            "conv_id",
            "message_id AS ancestor",
            "struct(ancestor, turns, total) AS above",
        )
        resolved.append(state.filter("ancestor IS NULL"))
        jump_tables.append(state.filter("ancestor IS NOT NULL"))
        prev_unresolved_count = metrics["climbing"]
        state = skew_safe_join(
            jump_tables[-1], ancestors, ["conv_id", "ancestor"], "left"
        ).selectExpr(
            *_MESSAGE_KEY,
            "above.ancestor AS ancestor",
            "turns + coalesce(above.turns, 0) AS turns",
            "total + coalesce(above.total, 0) AS total",
        )


def _expand_branches(branches: DataFrame, jump_tables: list[DataFrame]) -> DataFrame:
    """Expand each branch to one row per message, with the message's ``height`` above the leaf."""
    expanded = branches.selectExpr(
        *_BRANCH_COLUMNS, "leaf_id AS message_id", "0L AS height"
    )
    for level, table in reversed(list(enumerate(jump_tables))):
        ancestor_sql = f"struct(ancestor AS message_id, height + {2**level} AS height)"
        expanded = (
            skew_safe_join(
                expanded, table.select(*_MESSAGE_KEY, "ancestor"), _MESSAGE_KEY, "left"
            )
            .selectExpr(
                *_BRANCH_COLUMNS,
                f"inline(array(struct(message_id, height), {ancestor_sql}))",
            )
            .filter("message_id IS NOT NULL")
        )
    return expanded


def _render_branches(branch_messages: DataFrame, loss_role: str) -> DataFrame:
    body = escape(F.col("text"))
    turns = branch_messages.select(
        *_BRANCH_COLUMNS,
        (-F.col("height")).alias("place"),
        F.concat(role_header(F.col("role")), body, F.lit(TURN_END)).alias("turn"),
        F.when(F.col("role") == loss_role, F.length(body)).alias("loss_chars"),
    )
    window = Window.partitionBy(*_BRANCH_COLUMNS).orderBy("place")
    end = (F.sum(F.length("turn")).over(window) + len(BOS_TOKEN) - len(TURN_END)).cast(
        "int"
    )
    span_sql = "IF(loss_chars IS NULL, NULL, struct(end - loss_chars AS start, end))"
    return (
        turns.withColumn("end", end)
        .groupBy(*_BRANCH_COLUMNS)
        .agg(
            F.expr(
                f"sort_array(collect_list(struct(place, turn, {span_sql} AS span))) AS turns"
            )
        )
        .select(
            *_BRANCH_COLUMNS,
            F.concat(F.lit(BOS_TOKEN), F.array_join("turns.turn", "")).alias("text"),
            F.array_compact("turns.span").alias("loss_spans"),
        )
    )
