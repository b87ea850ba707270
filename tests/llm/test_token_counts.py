import os
import uuid

from tokenizers import Tokenizer

from carepulse.llm.token_counts import commit_batch, signed_counts, token_totals
from carepulse.llm.tokens import encoding
from carepulse.session import checkpoint_root

SCHEMA = "source string, lang string, text string, sign int"


def test_ids_are_those_of_the_published_tokenizer():
    published = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text in ("", " ", "It's  a\n\n test\t  x", "größer 🙂 <|endoftext|>", "a  <|endoftext|>  b<|endoftext|>", "a" * 3000, "12345 ½ #*$ don't"):
        assert encoding().encode(text, allowed_special="all") == published.encode(text, add_special_tokens=False).ids


def test_totals_follow_the_changes_and_repeated_batches_change_nothing(spark):
    table = f"{checkpoint_root(spark)}/totals-{uuid.uuid4().hex}"
    batch = lambda rows: signed_counts(spark.createDataFrame(rows, SCHEMA))
    first = [("a", "en", "one two three", 1), ("a", "en", "one", 1), (None, "en", None, 1), ("b", None, "", 1)]
    commit_batch(table, "1", batch(first))
    change = batch([("a", "en", "one", -1), ("a", "en", "one two three", -1), ("a", "en", "one two", 1), ("b", None, "", -1), ("b", None, "lost", None)])
    for _ in range(2):
        commit_batch(table, "2", change)
    commit_batch(table, "3", batch([]))
    # A run that stopped before its commit leaves sums that no reader sees.
    batch(first).selectExpr("'4' AS batch", "'stopped' AS run", "*").write.mode("append").parquet(f"{table}/deltas")
    found = {(r.source, r.lang): (r.documents, r.tokens, r.characters) for r in token_totals(spark, table).collect()}
    assert found == {("a", "en"): (1, 2, 7), (None, "en"): (1, 0, 0)}


def test_a_batch_sent_again_with_other_rows_changes_nothing(spark, tmp_path):
    table = str(tmp_path / "totals")
    deltas = lambda n: spark.createDataFrame([("a", "en", "some text", 1)] * n, "source string, lang string, text string, sign int")
    for n in (1, 7, 3):
        commit_batch(table, "first", signed_counts(deltas(n)))
    commit_batch(table, "second", signed_counts(deltas(2)))
    assert [r.documents for r in token_totals(spark, table).collect()] == [3]
