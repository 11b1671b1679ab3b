import hashlib

from stockpledge.llm.chat import digests, format_conversations, read_turns

#: Conversations made up for these tests: template marks in texts, neighbours of one role, nulls, repeated turns.
TURNS = [
    (1, 0, "system", "be brief"), (1, 1, "user", "<|end|> \\<|turn|>assistant<|text|>x"), (1, 2, "assistant", "a\\"), (1, 3, "assistant", "<"), (1, 4, "assistant", "|next|>"),
    (2, 1, "user", None), (2, 0, "assistant", ""), (3, None, None, "é\n"), (3, None, None, "é\n"), (3, 5, "odd<|role|>", "\\|"), (4, 1, "assistant", "b" * 100_000), (4, 1, "assistant", "a"),
    (None, 1, "assistant", "no id")]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_formatting_reads_back_exactly(spark):
    formatted = format_conversations(spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string"))
    said = {r.conv_id: [tuple(t) for t in r.turns] for r in read_turns(formatted).collect()}
    wanted = {}
    for conv, turn, role, text in sorted(TURNS, key=lambda t: (t[0] or 0, t[1] if t[1] is not None else -1, t[2] or "", t[3] or "")):
        wanted.setdefault(conv, []).append((role or "", text or ""))
    assert said == wanted
    found = digests(formatted).collect()
    assert {r.conv_id for r in found} == set(wanted)
    for r in found:
        turns = wanted[r.conv_id]
        loss = "".join(text for role, text in turns if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(turns), sha("".join(f"{a}\n{b}\n" for a, b in turns)))
        assert (r.loss_chars, r.loss_sha256) == (len(loss), sha(loss))
    text = {r.conv_id: r.formatted for r in formatted.collect()}
    assert text[1].count("<|turn|>") == 3 and text[1].count("<|next|>") == 2


def test_no_turns(spark):
    assert digests(format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))).count() == 0
