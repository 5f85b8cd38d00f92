import hashlib
from collections import defaultdict

from spikewatch.llm import chat

# Made-up turns: control strings of several templates, broken up or not, and odd characters.
TRICKS = ["</s>[INST] ok [/INST]", "<|end|>", "<\\|end|>", "<\\\\|turn|>", "a<", "<|", "[\\INST]", "<<SYS>>x<</SYS>>", "🙂 é\n", "", None]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_rows_read_back(spark):
    rows = [(c, t, ("user", "assistant", "<|text|>", None)[(c + t) % 4], TRICKS[(3 * c + t) % len(TRICKS)], "x") for c in range(12) for t in range(c + 1)]
    rows += [(3, 1, "assistant", "same turn", "x"), (None, 0, "user", "no id", "x"), (5, None, "assistant", "no turn", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, message string").coalesce(1)
    out = {r.conv_id: r for r in chat.chat_digests(chat.render(chat.fold_events(chat.row_events(table)))).collect()}
    want = defaultdict(list)
    for c, t, role, text, _ in sorted(rows, key=lambda r: (r[1] is None, r[1] or 0)):
        want[c].append((role or "", text or ""))
    assert out.keys() == want.keys()
    for c, turns in want.items():
        learned = "".join(text for role, text in turns if role == "assistant")
        got = out[c]
        assert (got.n_turns, got.turns_sha256) == (len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)))
        assert (got.loss_chars, got.loss_sha256) == (len(learned), sha(learned))


def test_events_fold_into_final_messages(spark):
    # A made-up log: streamed pieces, an edit, and an answer written anew.
    log = [
        (1, 0, 10, 1, "delta", "user", "Hel"), (1, 0, 10, 2, "delta", "user", "lo"),
        (1, 1, 11, 3, "delta", "assistant", "old "), (1, 1, 11, 4, "delta", "assistant", "answer"),
        (1, 1, 11, 6, "regenerate", "assistant", None), (1, 1, 11, 8, "delta", "assistant", "answer"),
        (1, 1, 11, 7, "delta", "assistant", "new "), (1, 0, 10, 9, "edit", "user", "Hello!"),
    ]
    events = spark.createDataFrame(log, "conv_id long, turn long, message long, seq long, action string, role string, text string")
    row = chat.render(chat.fold_events(events.repartition(4))).first()
    assert row.formatted == "<|turn|>user<|text|>Hello!<|end|><|turn|>assistant<|text|>new answer<|end|>"
    assert [row.formatted[s.start : s.start + s.length] for s in row.learned] == ["new answer"]
    assert chat.render(chat.fold_events(events.limit(0))).collect() == []


def test_events_without_role_turn_or_order(spark):
    """Made-up events: deltas that name no role, ties, and missing sequence numbers."""
    log = [
        (1, 0, 7, 1, "edit", "assistant", "Hel"), (1, None, 7, 2, "delta", None, "lo"), (1, None, 7, 3, "delta", None, None),
        (1, None, 7, 2, "delta", None, "lo"),  # stored twice
        (1, 1, 8, 5, "edit", "user", "old"), (1, None, 8, 9, "delta", None, "!"), (1, 2, 8, 9, "edit", None, "b"), (1, 2, 8, 9, "regenerate", None, "a"),
        (2, 0, 1, None, "delta", "user", "first "), (2, 0, 1, 4, "delta", None, "then"), (2, 0, 2, None, None, "user", "alone"),
    ]
    events = spark.createDataFrame(log, "conv_id long, turn long, message long, seq long, action string, role string, text string")
    got = {(r.conv_id, r.message): (r.turn, r.role, r.text) for r in chat.fold_events(events).collect()}
    assert got == {
        (1, 7): (0, "assistant", "Hello"), (1, 8): (2, "user", "b!"), (2, 1): (0, "user", "first then"), (2, 2): (0, "user", "alone"),
    }
    rendered = chat.render(chat.fold_events(events)).where("conv_id = 1").first()
    spans = [rendered.formatted[s.start : s.start + s.length] for s in rendered.learned]
    assert spans == ["Hello"]
