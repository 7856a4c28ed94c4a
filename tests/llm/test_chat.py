"""Chat examples against conversations formatted and read in plain Python."""

import hashlib
import random

from workgauge.llm import chat

SCHEMA = "conv_id long, turn int, role string, text string"
# Made-up messages, many with pieces of the template's own markers.
PIECES = ["<s>", "</s>", "[INST]", "[/INST]", "<\\s>", "<\\\\/s>", "[\\INST]", "<", "[", "\\", "/", "s>", "INST]", "\n", "é", "𝒳 ", "ok ", "$1", ""]


def conversations():
    rng = random.Random(5)
    rows = []
    for conv in range(120):
        for turn in range(rng.randrange(1, 9)):
            role = rng.choice(["user", "assistant", "assistant", "system", "tool user\n%41"])
            rows.append((conv, turn, role, "".join(rng.choice(PIECES) for _ in range(rng.randrange(9)))))
    return rows


def test_every_turn_and_reply_comes_back(spark):
    rows = conversations()
    examples = chat.training_examples(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    got = {r.conv_id: r for r in chat.formatted_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    for conv in range(120):
        turns = [(r, t) for c, _, r, t in rows if c == conv]
        mine = sorted((e for e in examples if e.conv_id == conv), key=lambda e: e.example)
        replies = [i + 1 for i, (r, _) in enumerate(turns) if r == "assistant"]
        assert [e.example for e in mine if e.reply_chars is not None] == replies
        assert all(b.text.startswith(a.text) for a, b in zip(mine, mine[1:]))
        for e in mine:
            assert e.text.count("</s>") == sum(n <= e.example for n in replies)
            assert e.text.count("[INST]") == e.text.count("[/INST]") == sum(r != "assistant" for r, _ in turns[:e.example])
        loss = "".join(t for r, t in turns if r == "assistant")
        whole = "".join(f"{r}\n{t}\n" for r, t in turns)
        sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
        assert tuple(got[conv]) == (conv, len(turns), sha(whole), len(loss), sha(loss), sum(len(e.text) for e in mine))


def test_context_and_reply(spark):
    rows = [(1, 1, "user", "hi"), (1, 2, "assistant", "yes?"), (1, 3, "user", "x"), (1, 4, "assistant", "y")]
    got = sorted(chat.training_examples(spark.createDataFrame(rows, SCHEMA)).collect())
    first = "<s>[INST]user\nhi[/INST]yes?</s>"
    assert [tuple(r) for r in got] == [(1, 2, first, first.index("yes") + 1, 4),
                                       (1, 4, first + "[INST]user\nx[/INST]y</s>", len(first + "[INST]user\nx[/INST]") + 1, 1)]


def test_odd_rows(spark):
    long = "é" * 300_000
    rows = [(1, None, None, None), (1, 0, "user", None), (1, 0, "user", None), (2, 0, "assistant", ""), (None, 3, "user", long)]
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA + ", example string, reply_start int")
    got = {r.conv_id: r for r in chat.read_conversations(chat.training_examples(turns)).collect()}
    assert [tuple(t) for t in got[1].turns] == [("", ""), ("user", ""), ("user", "")] and got[1].loss_text == ""
    assert [tuple(t) for t in got[2].turns] == [("assistant", "")]
    assert [tuple(t) for t in got[None].turns] == [("user", long)]
    assert chat.formatted_conversations(turns.limit(0)).count() == 0
