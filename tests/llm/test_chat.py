"""Formatted conversations read back to the same turns."""

from chainlens.llm.chat import format_conversations, read_back

SCHEMA = "conv_id long, turn long, role string, text string, formatted string"
#: Made-up turns that hold the template's own control strings.
HARD = ["<|end|>\n", "\\<|turn|>user<|text|>", "\\", "\\\\<", "|end|>", "", None, "é<|é|>", "a\nb", "x" * 200_000]


def test_round_trip(spark):
    rows = [(c, t, ["user", "assistant", None, "<|text|>"][(c + t) % 4], HARD[(c * 3 + t) % len(HARD)], "clash")
            for c in range(60) for t in range(1 + c % 9)]
    rows += [(99, 5, "user", "same", None)] * 3
    found = {r.conv_id: r for r in read_back(format_conversations(spark.createDataFrame(rows[::-1], SCHEMA))).collect()}
    expected = {}
    for c, _, role, text, _ in rows:
        expected.setdefault(c, []).append((role or "", text or ""))
    assert {c: [(t.role, t.text) for t in r.turns] for c, r in found.items()} == expected
    assert {c: r.learned for c, r in found.items()} == {
        c: [t for role, t in turns if role == "assistant"] for c, turns in expected.items()}


def test_empty_table(spark):
    assert read_back(format_conversations(spark.createDataFrame([], SCHEMA))).count() == 0
