import hashlib
import random

from pyspark.sql import functions as F

from carepulse.llm.chat import conversation_digests, escape, format_conversations, unescape

SCHEMA = "conv_id long, turn long, role string, text string"
# Made up for the tests: texts that quote control strings, escaped and not.
QUOTES = ["</s>[INST] ok [/INST]", "<|end|>", "<\\|end|>", "<\\\\|turn|>x<|text|>", "[\\INST]", "<<SYS>> <</SYS>>", "a < b | c", "\\", ""]


def test_escaping_is_reversible(spark):
    texts = spark.createDataFrame([(q + r,) for q in QUOTES for r in QUOTES], "t string")
    for row in texts.select("t", escape(F.col("t")).alias("e"), unescape(escape(F.col("t"))).alias("u")).collect():
        assert row.u == row.t and "<|" not in row.e and "[INST]" not in row.e and "</s>" not in row.e


def expected(turns):
    said = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    learnt = "".join(text or "" for role, text in turns if role == "assistant")
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    return len(turns), digest(said), len(learnt), digest(learnt)


def test_windows_hold_every_turn_and_each_target_once(spark):
    rng, convs = random.Random(2), {}
    for conv in range(30):
        roles = ["system"] * (conv % 2) + ["user", "assistant"] * rng.randint(1, 30)
        convs[conv] = [(role, rng.choice(QUOTES) + "wörd 🙂 " * rng.choice((0, 3, 40))) for role in roles]
    convs[99] = [(None, None), ("assistant", None), ("assistant", "x" * 20_000), ("user", "y")]
    rows = [(conv, i, role, text) for conv, turns in convs.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    windows = format_conversations(spark.createDataFrame(rows, SCHEMA), window_tokens=300, history_tokens=80)
    for r in conversation_digests(windows).collect():
        assert (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) == expected(convs[r.conv_id])
    for r in windows.collect():
        parts = r.text.split("<|end|>")[:-1]
        new = parts[r.n_context :]
        assert len(new) == 1 or len(r.text.encode()) / 4 <= 300
        if r.window and r.conv_id % 2 and r.conv_id != 99:
            assert parts[0].startswith("<|turn|>system") and r.n_context >= 1
    assert windows.filter("window > 0 AND n_context > 1").count() > 0
    assert format_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
