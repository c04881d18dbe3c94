"""Conversations come back from their training texts unchanged, whatever they say."""

import hashlib
import random

import pytest

from formcast.llm.chat_format import MARKS, conversation_digests, format_conversations, parsed

SCHEMA = "conv_id long, turn int, role string, text string, start int, length int, piece string"


@pytest.fixture(scope="module")
def rows():
    """Made-up turns, many of them built from control strings, whole, broken and escaped."""
    draw = random.Random(7)
    parts = ["</s>", "[INST]", "[/INST]", "[\\INST]", "<\\\\/s>", "[ROLE]", "[/ROLE]", "[SYSTEM_PROMPT]", "[", "<", "\\", "\n", " ", "é", "😀", "word", "]", "$1"]
    roles = ["user", "assistant", "system", "tool", "", None, "[/ROLE]</s>", "User"]
    found = [(c, t, draw.choice(roles[:3] if c % 2 else roles), "".join(draw.choices(parts, k=draw.randint(0, 9))))
             for c in range(150) for t in range(draw.randint(1, 7))]
    found += [(900, 0, "user", None), (900, 0, "user", None), (900, None, "assistant", ""), (None, 1, "assistant", "no id"),
              (901, 0, "assistant", "long </s> " * 50_000)]
    return found


def source(rows):
    talks = {}
    for c, t, role, text in rows:
        talks.setdefault(c, []).append((t is not None, t or 0, role or "", text or ""))
    return {c: [x[2:] for x in sorted(own)] for c, own in talks.items()}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_turns_and_loss_come_back(spark, rows):
    found = {r.conv_id: r for r in conversation_digests(spark.createDataFrame([(*r, 1, 2, "x") for r in rows], SCHEMA)).collect()}
    want = source(rows)
    assert found.keys() == want.keys()
    for c, own in want.items():
        learned = "".join(text for role, text in own if role == "assistant")
        assert (found[c].n_turns, found[c].turns_sha256) == (len(own), sha("".join(f"{r}\n{t}\n" for r, t in own)))
        assert (found[c].loss_chars, found[c].loss_sha256) == (len(learned), sha(learned))


def test_only_conflicting_texts_are_escaped(spark):
    rows = [(1, 0, "user", "plain [text] </b>"), (1, 1, "assistant", "yes"), (2, 0, "user", "a [/INST] b"), (2, 1, "assistant", "<\\/s>")]
    found = {r.conv_id: r for r in format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    assert found[1].text == "[INST]plain [text] </b>[/INST]yes</s>"
    assert [found[1].text[s.start:s.start + s.length] for s in found[1].loss] == ["yes"]
    assert found[2].text == "[INST]a [\\/INST] b[/INST]<\\\\/s></s>"


def test_parser_marks_turns_that_no_role_writes(spark):
    texts = spark.createDataFrame([("[INST]a</s>",), ("a[/INST]",), ("",)], "text string")
    assert [[t.role for t in r[0]] for r in texts.select(parsed(texts.text)).collect()] == [[None], [None], []]


def test_no_conversations(spark):
    assert format_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert set(MARKS) == {"system", "user", "assistant"}
