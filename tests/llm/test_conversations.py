"""Collapsed conversations against comparing all turn lists. All turns are made up."""

from ratingworks.llm.conversations import format_conversations
from ratingworks.llm.queries import chat_texts


def expected(rows):
    logs = {}
    for conv, turn, role, text in set(rows):
        if conv is not None:
            logs.setdefault(conv, []).append((turn is None, turn or 0, role or "", text or "", role, text))
    logs = {c: [t[4:] for t in sorted(turns, key=lambda t: t[:4])] for c, turns in logs.items()}
    prefixes = {tuple(turns[:i]) for turns in logs.values() for i in range(1, len(turns))}
    kept = {}
    for conv in sorted(logs):
        if tuple(logs[conv]) not in prefixes:
            kept.setdefault(tuple(logs[conv]), conv)
    render = lambda turns: "".join(f"<|im_start|>{r or 'unknown'}\n{t or ''}<|im_end|>\n" for r, t in turns)
    return sorted((conv, len(turns), render(turns)) for turns, conv in kept.items())


def found(df):
    return sorted((r["conv_id"], r["n_turns"], r["text"]) for r in df.collect())


def test_snapshots_repeats_and_odd_turns(spark):
    chat = [("user", "hi"), ("assistant", "hello"), ("user", None), (None, "bye"), ("user", "hi")]
    rows = [(c, i, *chat[i]) for c, n in enumerate([1, 2, 5, 3, 5]) for i in range(n)]
    rows += [(7, 0, "user", "hi"), (7, 1, "assistant", "no"), (7, 1, "assistant", "no"), (None, 0, "user", "x"), (8, None, "user", "y")]
    rows += [(9, i * 2, "user", str(i)) for i in range(2_500)] + [(10, i, "user", str(i)) for i in range(1_200)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    assert found(format_conversations(turns)) == expected(rows)
    assert format_conversations(turns.limit(0)).collect() == []


def test_stored_conversations(spark, small_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{small_dir}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()]
    assert found(chat_texts(spark, small_dir)) == expected(rows)
