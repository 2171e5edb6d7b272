"""Reconstruct chat transcripts from messages that are linked only by quoted passages.

Mail and forum archives often lose their reply headers. A message is a row of ``message_id bigint``,
``role`` and ``text``, with ids increasing in send order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    expr,
    format_string,
    inline,
    isnotnull,
    lit,
    max_by,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
)

from reelrank.llm.columns import text_bytes
from reelrank.llm.quotations import VOTE_SCALE, PARSED_TYPE, parse_message
from reelrank.llm.row_functions import map_rows
from reelrank.llm.running_totals import RunningTotals
from reelrank.operators.relational import skew_aware_join
from reelrank.runtime import checkpoint, get_core_count, materialise

# ChatML tokens that delimit a turn.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
DEFAULT_ROLE = "user"


def link_messages(messages: DataFrame, min_share: float = 0.3) -> DataFrame:
    """Resolve each message's parent and assign the message to a conversation.

    Returns ``message_id``, ``role``, ``body`` (the text without quotations), ``parent_id``,
    ``conversation_id`` and a zero-based ``turn``. Each quoted passage votes for the latest earlier
    message that contains it unquoted. The parent is the message with the most votes, covering at
    least ``min_share`` of the quoted text, at the shallowest quote depth with such a candidate.
    Deeper quotes are thus a fallback for missing messages. The first reply continues its parent's
    conversation, and each later reply starts a new one. A conversation takes its first message's id.

    Ties go to the later message. Null text is treated as empty and a null role defaults to ``user``.
    Rows with a null id cannot be ordered and are dropped. Duplicate ids keep the first row by role
    and text. A message with no matching quotations has a null parent.
    """
    content = struct(coalesce("role", lit(DEFAULT_ROLE)).alias("role"), "text")
    parsed = checkpoint(
        messages.filter(isnotnull("message_id"))
        .groupBy("message_id")
        .agg(F.min(content).alias("content"))
        .select("message_id", "content.*")
        .withColumn(
            "parsed", map_rows(lambda: parse_message, PARSED_TYPE, text_bytes())
        )
        .select("message_id", "role", "parsed.*")
    )
    parents = materialise(
        _resolve_parents(parsed.select("message_id", inline("passages")), min_share)
    )
    return (
        parsed.drop("passages")
        .join(parents, "message_id", "left")
        .join(_assign_conversation_turns(parents), "message_id", "left")
        .withColumn("conversation_id", coalesce("conversation_id", "message_id"))
        .fillna(0, "turn")
    )


def format_chats(linked_messages: DataFrame, max_turns: int = 64) -> DataFrame:
    """Render the result of :func:`link_messages` as ChatML transcripts in reply order.

    Returns ``conversation_id``, ``part``, ``messages`` (``message_id``, ``role`` and ``content``)
    and ``text``. Long conversations are split into parts of ``max_turns`` turns. A conversation that
    branches off another is prefixed with its parent message, which does not count towards the limit.
    ChatML tokens in a role or body are escaped so that a message cannot inject a turn.
    """
    if max_turns < 1:
        raise ValueError("max_turns must be at least 1")
    linked_messages = checkpoint(linked_messages)
    branches = linked_messages.filter("turn = 0 AND parent_id IS NOT NULL").selectExpr(
        "parent_id AS message_id", "conversation_id", "-1L AS turn"
    )
    bodies = linked_messages.select("message_id", "role", "body")
    branch_parents = skew_aware_join(materialise(branches), bodies, "message_id")
    message = struct(
        "message_id",
        _escape_chatml_tokens("role").alias("role"),
        _escape_chatml_tokens("body").alias("content"),
    )
    sorted_turns = sort_array(collect_list(struct("turn", message.alias("message"))))

    def render_turn(turn: Column) -> Column:
        return format_string(
            f"{TURN_START}%s\n%s{TURN_END}\n", turn["role"], turn["content"]
        )

    return (
        linked_messages.select(branch_parents.columns)
        .union(branch_parents)
        .groupBy(
            "conversation_id", expr(f"greatest(turn, 0) div {max_turns}").alias("part")
        )
        .agg(sorted_turns["message"].alias("messages"))
        .withColumn("text", array_join(transform("messages", render_turn), ""))
    )


def _resolve_parents(passages: DataFrame, min_share: float) -> DataFrame:
    """Match quoted passages to their originals and pick each ``parent_id`` by weighted vote.

    The match is an as-of join: sort by passage and send order, then forward-fill the latest original.
    This yields one row per quotation even if millions of messages contain and quote a passage.
    """
    is_original = col("depth") == 0
    forward_fill = RunningTotals(
        passages,
        ["passage", "message_id", is_original],
        latest={"original": when(is_original, struct("passage", "message_id"))},
    )
    ranking_key = struct(-col("depth"), "votes", "parent_id")
    return (
        forward_fill.add_to(passages)
        .filter(~is_original & (col("original.passage") == col("passage")))
        .groupBy("message_id", "depth", col("original.message_id").alias("parent_id"))
        .agg(F.sum("vote").alias("votes"))
        .filter(col("votes") >= min_share * VOTE_SCALE)
        .groupBy("message_id")
        .agg(max_by("parent_id", ranking_key).alias("parent_id"))
    )


def _assign_conversation_turns(parents: DataFrame) -> DataFrame:
    """Return the ``conversation_id`` and ``turn`` of each first reply.

    Uses pointer jumping, so a chain of n messages converges in about log n iterations.
    """
    n_partitions = get_core_count(parents.sparkSession)
    pointers = materialise(
        parents.groupBy(col("parent_id").alias("earliest"))
        .agg(F.min("message_id").alias("message_id"))
        .selectExpr("message_id", "earliest", "1L AS turn", "false AS is_placed")
    )
    while not (unresolved := pointers.filter("NOT is_placed")).isEmpty():
        ancestors = pointers.select(
            col("message_id").alias("earliest"), struct("*").alias("next")
        )
        updated = unresolved.join(ancestors, "earliest", "left").selectExpr(
            "message_id",
            "coalesce(next.earliest, earliest) AS earliest",
            "turn + coalesce(next.turn, 0) AS turn",
            "coalesce(next.is_placed, true) AS is_placed",
        )
        pointers = materialise(
            pointers.filter("is_placed").union(updated).coalesce(n_partitions)
        )
    return pointers.selectExpr("message_id", "earliest AS conversation_id", "turn")


def _escape_chatml_tokens(column: str) -> Column:
    return regexp_replace(column, r"<\|(im_start|im_end)\|>", "< |$1| >")
