"""Token ids equal the tokenizer library's for every text, however texts are batched."""

import os
import random

import pyarrow as pa
import pytest

from cartpulse.llm import token_files
from cartpulse.llm.queries import vocabulary_text

# Made up for the test: white space of all kinds, signs, scripts, and a special token's name.
PARTS = ["a", " ", "  ", "\n", "é", "à", "×", "÷", " ", "　", "\x85", "\x1c", "漢字", "😀", "don't", " the", "12", "...", "\t", "К", " ", "\r\n", "_", "\x7f", "'s"]


@pytest.mark.parametrize("known", [token_files.MAX_KNOWN_WORDS, 10])
def test_ids_equal_the_library(monkeypatch, known):
    monkeypatch.setattr(token_files, "MAX_KNOWN_WORDS", known)
    encoder, rng = token_files.WordEncoder(vocabulary_text()), random.Random(4)
    texts = ["".join(rng.choices(PARTS, k=rng.randrange(30))) for _ in range(3000)]
    texts += [None, "", " ", "a <|endoftext|> b", "word " * 50_000]
    for size in (1, 50, len(texts)):
        for at in range(0, len(texts), size):
            batch = texts[at : at + size]
            ids, sizes = encoder.encode(pa.array(batch, pa.string()))
            want = [encoder.tokenizer.encode(t or "", add_special_tokens=False).ids + [token_files.END_ID] for t in batch]
            assert sizes.tolist() == [len(w) for w in want] and ids.tolist() == [i for w in want for i in w]


def test_new_words_go_to_the_library_in_a_row():
    class Counting:
        """The library's tokenizer, counting the texts it is given."""

        def __init__(self, tokenizer):
            self.tokenizer, self.given = tokenizer, 0

        def encode_batch_fast(self, texts, **how):
            self.given += len(texts)
            return self.tokenizer.encode_batch_fast(texts, **how)

    encoder = token_files.WordEncoder(vocabulary_text())
    plain, encoder.tokenizer = encoder.tokenizer, Counting(encoder.tokenizer)
    # Made up for the test: words that differ only near their ends, some beyond the length that is remembered.
    names = ["".join(chr(97 + int(d)) for d in str(n)) for n in range(3000)]
    texts = [f"Ä {a} é{a}ß 漢{a}字 {'long' * 6}{a}" for a in names]
    for _ in range(2):  # the second time only words too long to be remembered are new
        encoder.tokenizer.given = 0
        ids, _ = encoder.encode(pa.array(texts))
        assert encoder.tokenizer.given <= 10
        assert ids.tolist() == [i for x in plain.encode_batch(texts, add_special_tokens=False) for i in [*x.ids, token_files.END_ID]]


def test_many_new_words_are_encoded_in_rows_of_bounded_length():
    class Measuring:
        """The library's tokenizer, noting the longest text it is given."""

        def __init__(self, tokenizer):
            self.tokenizer, self.longest = tokenizer, 0

        def encode_batch_fast(self, texts, **how):
            self.longest = max(self.longest, *map(len, texts), 0)
            return self.tokenizer.encode_batch_fast(texts, **how)

    encoder = token_files.WordEncoder(vocabulary_text())
    plain, encoder.tokenizer = encoder.tokenizer, Measuring(encoder.tokenizer)
    text = "".join(f" {n:05d}" for n in range(20_000))
    ids, _ = encoder.encode(pa.array([text]))
    assert encoder.tokenizer.longest <= 6 * token_files.WORDS_IN_ROW
    assert ids.tolist() == [*plain.encode(text, add_special_tokens=False).ids, token_files.END_ID]


def test_a_worker_remembers_words_from_task_to_task(spark):
    vocabulary, encoder_of_worker = vocabulary_text(), token_files.WordEncoder.of_worker

    def run(batches):
        for _ in batches:
            encoder = encoder_of_worker(vocabulary)
            known = len(encoder.keys)
            encoder.encode(pa.array(["some new words"]))
            yield pa.RecordBatch.from_pydict({"worker": [os.getpid()], "known": [known]})

    rows = spark.range(0, 40, 1, 40).mapInArrow(run, "worker long, known long").collect()
    workers = {r.worker for r in rows}
    assert len(workers) < len(rows) and sum(r.known == 1 for r in rows) <= len(workers)


def test_lengths_are_read_without_ids_and_pages_are_indexed(spark, scratch):
    import pyarrow.parquet as pq
    from pyspark.sql import functions as F

    docs = spark.createDataFrame([(n, f"text {n} " * 40) for n in range(500)], "doc_id long, text string")
    token_files.write_token_files(docs, vocabulary_text(), f"{scratch}/tokens")
    rows = token_files.read_token_files(spark, f"{scratch}/tokens")
    plan = rows.agg(F.sum("n_tokens"))._jdf.queryExecution().executedPlan().toString()
    assert "tokens:array" not in plan
    name = spark.read.parquet(f"{scratch}/tokens").inputFiles()[0].removeprefix("file://")
    column = pq.ParquetFile(name).metadata.row_group(0).column(4)
    assert column.has_offset_index and any("DICTIONARY" in e for e in column.encodings)
