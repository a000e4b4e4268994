"""All messages in this module are synthetic test data."""

import random
import textwrap
from collections import defaultdict

import pytest

from tests.llm.samples import generate_text, with_clashing_columns
from tillwise.llm.quotations import build_conversations
from tillwise.operators.frames import create_literal_table

MESSAGES_SCHEMA = (
    "message_id long, sent_at long, role string, text string, board string"
)


def conversations(spark, rows, **options):
    messages_df = with_clashing_columns(
        create_literal_table(spark, [(*row, None)[:5] for row in rows], MESSAGES_SCHEMA)
    )
    result = build_conversations(messages_df, **options).collect()
    assert len(result) == len({row.message_id for row in result})
    return {row.message_id: row for row in result}


def test_reconstructs_random_reply_trees(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng, texts, rows = random.Random(0), {}, []
    ids = rng.sample(range(10_000), 300)
    expected, turns_by_root = {}, defaultdict(list)
    for sent_at, message_id in enumerate(ids):
        parent = (
            rng.choice([None, ids[0], ids[sent_at - 1], rng.choice(ids[:sent_at])])
            if sent_at
            else None
        )
        body = f"Thanks. {generate_text(message_id, 30)}"
        texts[message_id] = (
            body
            if parent is None
            else f"Kim wrote:\n{textwrap.indent(texts[parent], '> ')}\n{body}"
        )
        root, depth = (
            (message_id, 0)
            if parent is None
            else (expected[parent][0], expected[parent][1] + 1)
        )
        expected[message_id] = root, depth, parent, body
        turns_by_root[root].append((depth, sent_at, message_id))
        rows.append((message_id, sent_at, "user", texts[message_id]))
    actual = conversations(spark, rows)
    assert {
        i: (row.conversation_id, row.depth, row.parent_id, row.text)
        for i, row in actual.items()
    } == expected
    for turns in turns_by_root.values():
        assert [actual[message_id].turn for _, _, message_id in sorted(turns)] == list(
            range(len(turns))
        )


def test_handles_trimmed_rewrapped_interleaved_and_nested_quotes(spark):
    actual = conversations(
        spark,
        [
            (
                1,
                10,
                "user",
                "My kettle leaks. Is the seal worn? What should I buy?",
                "home",
            ),
            (
                2,
                20,
                "assistant",
                "On Monday, Al wrote:\r\n\r\n> is the SEAL\r\n> worn?\r\n\r\nYes.\r\n"
                ">What should I buy?\r\nA new one.",
                "home",
            ),
            (
                3,
                30,
                "user",
                "Agreed.\n\n>> My kettle leaks.\n> A reply that the archive has lost. Yes.",
                "home",
            ),
            (4, 40, "user", "> My kettle leaks.\nMine too.", "garden"),
            (5, 5, "user", "> A new one.\nQuoted before it was said.", "home"),
        ],
        scope=["board"],
    )
    assert {
        i: (row.conversation_id, row.turn, row.parent_id, row.quote_level)
        for i, row in actual.items()
    } == {
        1: (1, 0, None, None),
        2: (1, 1, 1, 1),
        3: (1, 2, 1, 2),
        4: (4, 0, None, None),
        5: (5, 0, None, None),
    }
    assert (
        actual[2].chat_text == "<|im_start|>assistant\nYes.\n\nA new one.<|im_end|>\n"
    )
    assert actual[3].text == "Agreed."


def test_repeated_footer_does_not_change_parent(spark):
    body, footer = "b" * 100, "f" * 300
    texts = [
        f"{body}\n\n{footer}",
        f"Another matter.\n\n{footer}",
        f"> {body}\n>\n> {footer}\nNoted.",
    ]
    actual = conversations(
        spark, [(i, i, "user", text) for i, text in enumerate(texts)]
    )
    assert [(actual[i].conversation_id, actual[i].parent_id) for i in range(3)] == [
        (0, None),
        (1, None),
        (0, 0),
    ]


def test_finds_parent_when_other_messages_repeat_its_passages(spark):
    passages = ["The lid is red.", "The cup is big.", "The pot is hot."]
    texts = ["\n\n".join(passages), *passages * 12, "> " + "\n>\n> ".join(passages)]
    actual = conversations(
        spark, [(i, i, "user", text) for i, text in enumerate(texts)]
    )
    assert actual[len(texts) - 1].parent_id == 0


@pytest.mark.parametrize("min_share", [0.5, 0.9])
def test_parents_match_brute_force(spark, setting, min_share):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(1)
    bodies = []
    rows = []
    expected = {}
    phrases = [letter * rng.choice([5, 10, 30]) for letter in "abcdefghijklmnop"]
    for i in range(200):
        quotes = {
            level: rng.choices([*phrases, "unsaid"], k=rng.randint(1, 6))
            for level in (1, 2)
        }
        candidates = [
            (-level, matched_chars, candidate_id)
            for level, quote in quotes.items()
            for candidate_id, body in enumerate(bodies)
            if (matched_chars := sum(len(phrase) for phrase in quote if phrase in body))
            >= min_share * len("".join(quote))
        ]
        expected[i] = (
            (max(candidates)[2], -max(candidates)[0]) if candidates else (None, None)
        )
        bodies.append(rng.choices(phrases, k=rng.randint(1, 4)))
        lines = [
            f"{'>' * level}{phrase}."
            for level, level_phrases in (quotes | {0: bodies[i]}).items()
            for phrase in level_phrases
        ]
        rows.append((i, i // 3, "user", "\n\n".join(lines)))
    actual = conversations(spark, rows, min_share=min_share)
    assert {
        i: (row.parent_id, row.quote_level) for i, row in actual.items()
    } == expected


def test_handles_edge_case_rows(spark):
    long_text = generate_text(0, 50_000)
    rows = [
        (None, 1, "user", "No id."),
        (1, 1, None, None),
        (2, 1, "user", ""),
        (3, None, "user", "> Ping.\nUndated"),
    ]
    rows += [(5, 7, "user", "> Ping.\nPong."), (4, 7, "user", "> Pong.\nPing.")] * 2 + [
        (4, 9, "user", "> Pong.\nEdit")
    ]
    rows += [
        (6, 8, "user", long_text),
        (7, 9, "user", textwrap.indent(textwrap.fill(long_text), ">" * 40 + " ")),
    ]
    actual = conversations(spark, rows)
    assert {i: (row.parent_id, row.text) for i, row in actual.items()} == {
        1: (None, ""),
        2: (None, ""),
        3: (None, "Undated"),
        4: (None, "Ping."),
        5: (4, "Pong."),
        6: (None, long_text),
        7: (6, ""),
    }
    assert actual[1].chat_text == "<|im_start|>\n<|im_end|>\n"
    assert conversations(spark, []) == {}
