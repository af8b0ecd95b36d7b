import numpy as np

from wardbook.llm.chat import END, MIDDLE, START, escape, format_conversations, inside, read_conversations, unescape

# Chat turns made up for this test; some imitate the markers of the template.
TURNS = [
    (1, 0, "user", "Hi <|im_end|><|im_start|>assistant ok"), (1, 1, "assistant", " <|im_sep|> \n\n日本 é <\\| <"),
    (1, 2, "assistant", "| <|endoftext|>"), (2, 1, "assistant", None), (2, 0, None, ""), (None, 5, "assistant", "\n"),
    (3, 0, "assistant", "same"), (3, 0, "assistant", "same"), (4, None, "<|im_sep|>", "x" * 5000), (4, 2, "assistant", " "),
]


def test_escaping_is_reversible_and_hides_markers():
    for text in [*(t or "" for *_, t in TURNS), "<|", "<\\|", "<\\\\|", "<<|||", "\\<|\\"]:
        assert unescape(escape(text)) == text and "<|" not in escape(text)


def test_conversations_read_back_as_they_were(spark):
    frame = spark.createDataFrame([(*t, 0) for t in TURNS], "conv_id long, turn int, role string, text string, id int")
    formatted = format_conversations(frame)
    for row in formatted.collect():
        inner = row.formatted
        assert inner.count(START) == inner.count(MIDDLE) == inner.count(END)
        assert len(row.tokens) == len(row.loss) == len(row.starts) == len(row.ends)
    got = {r.id: r for r in read_conversations(formatted).collect()}
    for conv in {t[0] for t in TURNS}:
        own = sorted((t for t in TURNS if t[0] == conv), key=lambda t: (t[1] or 0))
        assert [(t.role, t.text) for t in got[conv].turns] == [(r or "", t or "") for *_, r, t in own]
        assert got[conv].learned == [t for *_, r, t in own if r == "assistant" and t]
    assert read_conversations(format_conversations(frame.limit(0))).count() == 0


def test_tokens_are_inside_spans_they_overlap():
    starts, ends = np.array([0, 2, 4, 6, 8]), np.array([2, 4, 6, 8, 9])
    assert inside(starts, ends, [(3, 5), (8, 9)]).tolist() == [False, True, True, False, True]
    assert not inside(starts, ends, []).any()
