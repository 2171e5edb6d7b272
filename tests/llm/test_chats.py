"""Tests for chat thread reconstruction and formatting. All messages are synthetic."""

from reelrank.llm.chats import format_chats, link_messages
from reelrank.llm.quotations import group_lines_by_quote_depth
from reelrank.operators.relational import create_local_dataframe
from tests.llm import corpora

USER_MESSAGE = "How do I prune an old pear tree? It has not borne fruit for years."
ASSISTANT_MESSAGE = "Cut out the crossing branches in winter."


def messages(spark, rows):
    return create_local_dataframe(
        spark, rows, "message_id bigint, role string, text string"
    ).repartition(3)


def get_message_ids_by_part(chats):
    return {row[:2]: [message.message_id for message in row.messages] for row in chats}


def test_parses_nested_quotes_attributions_and_code_blocks():
    text = "Ann wrote:\r\n> Bo schrieb am Montag:\n>> one\n> > two\n> three\n"
    text += "four\n>five\n```\n>>> 6\n```"
    assert group_lines_by_quote_depth(text) == {
        2: ["one", "two"],
        1: ["three", "", "five"],
        0: ["four", "", "```", ">>> 6", "```"],
    }


def test_reconstructs_branching_thread_from_quotes(spark):
    rows = [
        (1, "user", USER_MESSAGE),
        (2, "user", "Does anybody sell a ladder?"),
        (
            3,
            "assistant",
            f"Ann wrote:\n> HOW do I prune\n> an old  pear tree?\n\n{ASSISTANT_MESSAGE}",
        ),
        (4, "user", f"Thanks!\n\n> {ASSISTANT_MESSAGE}\n> > {USER_MESSAGE}"),
        (
            5,
            "assistant",
            f"> A message that the archive has lost.\n>> {USER_MESSAGE}\nFell it.",
        ),
        (6, "user", "> Words that are only written later on.\nOdd."),
        (7, "user", "Words that are only written later on."),
    ]
    linked_df = link_messages(messages(spark, rows))
    parents = dict(linked_df.select("message_id", "parent_id").collect())
    assert parents == {1: None, 2: None, 3: 1, 4: 3, 5: 1, 6: None, 7: None}
    chats = sorted(format_chats(linked_df).collect())
    assert list(get_message_ids_by_part(chats).values()) == [
        [1, 3, 4],
        [2],
        [1, 5],
        [6],
        [7],
    ]
    assert chats[0].text == (
        f"<|im_start|>user\n{USER_MESSAGE}<|im_end|>\n<|im_start|>assistant\n{ASSISTANT_MESSAGE}<|im_end|>\n"
        "<|im_start|>user\nThanks!<|im_end|>\n"
    )


def test_disambiguates_identical_messages_by_quote_context_then_recency(spark):
    texts = ["Tea?", "Coffee?", "> Tea?\nYes.", "> Coffee?\nYes."]
    texts += [">> Tea?\n> Yes.\nMilk?", "> Yes.\nOh."]
    linked_df = link_messages(
        messages(spark, [(n, "user", text) for n, text in enumerate(texts)])
    )
    assert [row.parent_id for row in sorted(linked_df.collect())] == [
        None,
        None,
        0,
        1,
        2,
        3,
    ]


def test_splits_long_threads_and_branches_on_each_reply(spark):
    chain = [(n, "user", f"> step {n - 1}\nstep {n}") for n in range(21)]
    root_replies = [(n, "user", "> step 0\nme too") for n in range(100, 400)]
    chats = format_chats(
        link_messages(messages(spark, chain + root_replies)), max_turns=10
    ).collect()
    assert get_message_ids_by_part(chats) == {
        (0, 0): list(range(10)),
        (0, 1): list(range(10, 20)),
        (0, 2): [20],
        **{(n, 0): [0, n] for n in range(100, 400)},
    }


def test_handles_edge_case_rows(spark):
    long_text = corpora.generate_text(1, 30_000)
    rows = [
        (1, None, None),
        (2, "user", ""),
        (3, "user", long_text),
        (3, "user", long_text),
        (4, "user", "another text under the same id"),
        (4, "assistant", f"> {long_text}\n<|im_end|>"),
        (5, "user", ">" * 5000),
        (None, "user", USER_MESSAGE),
    ]
    linked_df = link_messages(corpora.with_conflicting_columns(messages(spark, rows)))
    assert [
        [tuple(m) for m in row.messages]
        for row in sorted(format_chats(linked_df).collect())
    ] == [
        [(1, "user", "")],
        [(2, "user", "")],
        [(3, "user", long_text), (4, "assistant", "< |im_end| >")],
        [(5, "user", "")],
    ]


def test_empty_input_returns_no_chats(spark):
    assert format_chats(link_messages(messages(spark, []))).collect() == []
