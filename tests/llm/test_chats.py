"""Tests for deduplicating and formatting conversation snapshots. All chat turns are synthetic."""

import random

from pyspark.sql.functions import lit

from freightlens.llm.chats import format_chats


def turns(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return df.withColumns(
        {name: lit("extra") for name in ("position", "n_copies", "end")}
    )


def rendered(conversation):
    return "".join(
        f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in conversation
    )


def test_prefix_deduplication_matches_brute_force(spark):
    rng = random.Random(0)
    choices = [("user", "a"), ("assistant", "a"), ("assistant", "é🎉")]
    chats = [tuple(rng.choices(choices, k=rng.randint(1, 5))) for _ in range(400)]
    rows = [
        (n, 7 * i + n, *turn)
        for n, chat in enumerate(chats)
        for i, turn in enumerate(chat)
    ]
    rng.shuffle(rows)
    prefixes = {chat[:length] for chat in chats for length in range(len(chat))}

    result = format_chats(turns(spark, rows + rows[:50])).collect()
    assert sorted(row[:4] for row in result) == sorted(
        (chats.index(chat), len(chat), chats.count(chat), rendered(chat))
        for chat in set(chats) - prefixes
    )
    for row in result:
        responses = [
            f"{text}<|im_end|>"
            for role, text in chats[row.conv_id]
            if role == "assistant"
        ]
        assert [row.text[start:end] for start, end in row.trained_spans] == responses


def test_handles_nulls_ties_and_very_long_conversations(spark):
    long_chat = [("user", f"turn {n}") for n in range(5_000)] + [
        ("assistant", "x" * 500_000)
    ]
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
    ]
    rows += [
        (None, 0, "user", "lost"),
        *((2, i, *turn) for i, turn in enumerate(long_chat)),
    ]
    rows += [(3, i, *turn) for i, turn in enumerate(long_chat[:-1])]
    assert dict(format_chats(turns(spark, rows))["conv_id", "text"].collect()) == {
        1: rendered([("user", "a"), ("user", "b"), ("unknown", ""), ("user", "last")]),
        2: rendered(long_chat),
    }


def test_splits_long_conversations_and_deduplicates_across_parts(spark):
    long_chat = [(("user", "assistant")[n % 2], f"turn {n}") for n in range(95)]
    forked_chat = [("user", "another opening"), *long_chat[1:60]]
    rows = [(1, i - 20, *turn) for i, turn in enumerate(long_chat[:-1])] + [
        (1, None, *long_chat[-1])
    ]
    # One duplicate and two prefix snapshots, numbered so each splits at different turns or not at all.
    for conv_id, step, length in [(2, 3, 95), (3, 7, 60), (4, 1_000, 10)]:
        rows += [
            (conv_id, step * i, *turn) for i, turn in enumerate(long_chat[:length])
        ]
    rows += [(5, i, *turn) for i, turn in enumerate(forked_chat)]
    rows += [(6, 0, "user", "short"), (6, 500, "user", "but often logged")] * 200

    result = format_chats(turns(spark, rows), part_turns=10).orderBy("part").collect()
    parts = {
        n: [row for row in result if row.conv_id == n]
        for n in {row.conv_id for row in result}
    }
    assert {
        n: "".join(row.text for row in chat_parts) for n, chat_parts in parts.items()
    } == {
        1: rendered(long_chat),
        5: rendered(forked_chat),
        6: rendered([("user", "short"), ("user", "but often logged")]),
    }
    assert [(row.part, row.n_copies) for row in parts[1]] == [
        (part, 2) for part in range(11)
    ]
    assert len(parts[6]) == 1 and max(row.n_turns for row in result) == 10
    span_texts = [
        row.text[start:end] for row in parts[1] for start, end in row.trained_spans
    ]
    assert span_texts == [f"{text}<|im_end|>" for _, text in long_chat[1::2]]


def test_formatting_uses_single_shuffle(spark, capsys):
    format_chats(
        turns(spark, [(n, 0, "user", f"hello {n}") for n in range(20)])
    ).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
