"""Spelling variants against all edits of every word."""

import random
import re
from collections import Counter

import pytest

from folioflow.llm.spelling_variants import PositionIndex, near_words, spelling_variants


def edits(word, letters):
    """Everything one inserted, deleted or replaced letter away."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    less = {a + b[1:] for a, b in cuts if b}
    other = {a + c + b[1:] for a, b in cuts if b for c in letters}
    return (less | other | {a + c + b for a, b in cuts for c in letters}) - {word}


def plain_variants(texts, least_letters=6, least_count=5, ratio=5):
    """{word: (n, n_near, form, form_n, root)}"""
    counts = Counter()
    for text in texts:
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        counts.update(re.findall("[a-zÀ-ÿ]+", lower))
    counts = {w: n for w, n in counts.items() if len(w) >= least_letters and n >= least_count}
    letters, forms, near = set("".join(counts)), {}, {}
    for word, n in counts.items():
        near[word] = edits(word, letters) & counts.keys()
        best = min(near[word], key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= ratio * n else None
    rows = {}
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows[word] = (n, len(near[word]), forms[word], counts.get(forms[word]), root)
    return rows


def found(frame):
    return {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in frame.collect()}


def test_index_finds_words_one_edit_away():
    rng = random.Random(1)
    vocabulary = sorted({"".join(rng.choices("abc", k=rng.randrange(2, 8))) for _ in range(500)})
    index = PositionIndex(vocabulary)
    for word in vocabulary:
        near = 0
        for shorter in (len(word) - 1, len(word)):
            near |= index.near(word, shorter)[0]
        assert {w for i, w in enumerate(vocabulary) if near >> i & 1} == edits(word, "abc") & set(vocabulary)


@pytest.mark.parametrize("block", [4096, 20])
def test_blocks_change_nothing(spark, block):
    rng = random.Random(3)
    vocabulary = {"start" + "".join(rng.choices("abc", k=rng.randrange(1, 7))): rng.randrange(1, 9) for _ in range(400)}
    near = {r.word: (r.n_near, r.best.word) for r in near_words(spark.createDataFrame([*vocabulary.items()], "word string, n long"), block).collect()}
    for word in vocabulary:
        close = edits(word, "abcrst") & vocabulary.keys()
        best = min(close, key=lambda w: (-vocabulary[w], w), default=None)
        assert near.get(word, (0, None)) == (len(close), best)


def test_equals_trying_every_edit(spark, make_docs):
    rng = random.Random(4)
    # Made-up words with typing errors: each step of the chain is rarer than the one before.
    chain = ["anthems", "anthem", "anthemé", "bnthemé", "bnthmé", "Ünthmé"]
    texts = [" ".join([word] * 5 ** (6 - i)) for i, word in enumerate(chain)]
    texts += [" ".join("".join(rng.choices("xyÉ", k=rng.randrange(5, 8))) for _ in range(3000)), None, "", "Anthem5anthem_ANTHEM", "z" * 50_000]
    docs = make_docs([*enumerate(texts), (1, texts[1])])
    want = plain_variants([*texts, texts[1]])
    assert max(n for n, *_ in want.values()) > 10_000 and want["bnthmé"][4] == "anthems"
    assert found(spelling_variants(spark, docs.repartition(3))) == want
    assert spelling_variants(spark, docs.limit(0)).count() == 0


def test_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    assert found(spelling_variants(spark, docs)) == plain_variants([r.text for r in docs.select("text").collect()])
