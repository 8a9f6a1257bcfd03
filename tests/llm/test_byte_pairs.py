"""Byte-pair encoding and decoding against the ``tokenizers`` library."""

import hashlib
import random

import numpy as np
import pytest
from pyspark import cloudpickle

from folioflow.llm.byte_pairs import BytePairs, Vocabulary, encoded_documents, merge_pairs

# Texts made up for the test: other scripts, marks, runs of white space, a special token, characters newer than most libraries.
TEXTS = [
    "The cat sat on the mat.\nThen it left, didn't it?",
    "two  spaces and\ta tab \n and a line end \n\n",
    "élève, straße; 12 3's ½ ٣ 漢字 🙂  wide é",
    "before<|endoftext|><|endoftext|> after",
    "new letters \U000323b0\U000323b1x and ࢏.",
    "ab" * 30_000,
    "",
    None,
    " ",
]


@pytest.fixture(scope="module")
def pairs(tokenizer):
    return BytePairs(tokenizer.to_str())


def test_ids_and_texts_equal_the_library(pairs, tokenizer):
    rng = random.Random(5)
    letters = [*"aehst  \n'.", "é", "ß", "字", "́", " ", "7", "'s", "<|endoftext|>", "\U0001f642"]
    made = ["".join(rng.choices(letters, k=rng.randrange(40))) for _ in range(3000)]
    for text in TEXTS + made:
        ids = np.frombuffer(pairs.encode(text), "<i4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids
        assert pairs.decode(ids) == (text or "")
        cut = ids[1:-1]  # may begin or end inside a character
        assert pairs.decode(cut) == tokenizer.decode(cut, skip_special_tokens=False)
    assert pairs.decode([5, 10**6, 5]) == pairs.decode([5, 5])


def test_merges_go_by_rank_then_place():
    ranks, merged = {(1, 1): 1, (1, 2): 0, (4, 1): 2}, [3, 4, 5]
    assert merge_pairs([1, 1, 1, 1, 2], ranks, merged) == [5, 3]
    assert merge_pairs([1, 1, 1], ranks, merged) == [5]
    assert merge_pairs([2, 1], ranks, merged) == [2, 1]
    assert merge_pairs([], ranks, merged) == []


def test_columns_keep_nulls_apart(spark, make_docs):
    vocabulary = Vocabulary(spark)
    docs = make_docs(list(enumerate(TEXTS)))
    ids = docs.select("doc_id", "text", vocabulary.encode("text").alias("ids"))
    for row in ids.withColumn("back", vocabulary.decode("ids")).collect():
        assert row.back == (row.text or "")
    assert spark.sql("select cast(null as array<int>) ids").select(vocabulary.decode("ids")).first()[0] is None
    assert ids.limit(0).count() == 0


def test_instances_travel_without_the_package(pairs):
    import pickle

    assert b"folioflow.llm.byte_pairs\n" not in pickle.dumps(pairs, 0)
    assert pickle.loads(pickle.dumps(pairs)).encode("a cat") == pairs.encode("a cat")
    assert cloudpickle.loads(cloudpickle.dumps(pairs)).encode("a cat") == pairs.encode("a cat")


def test_every_document_is_encoded_whole(spark, odd, tokenizer):
    texts = dict(spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect())
    rows = encoded_documents(spark, odd).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((texts[row.doc_id] or "").encode()).hexdigest()
