"""Removed passages against a look-up of every window."""

import hashlib
import random

import numpy as np

from folioflow.llm.passage_dedup import WordHashes, least_in_each, repeated_passages, rolled


def plain(docs, window):
    seen, out = set(), {}
    for doc_id, text in sorted(docs):
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            if key in seen:
                gone.update(range(i, i + window))
            seen.add(key)
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        out[doc_id] = (len(words), len(gone), hashlib.sha256(kept).hexdigest())
    return out


def test_equals_a_look_up_of_every_window(spark, make_docs):
    rng = random.Random(8)
    passages = [" ".join(rng.choice(["a", "b", "ü", "D d"]) for _ in range(rng.randint(8, 40))) for _ in range(12)]
    docs = []
    for i in range(120):
        parts = [rng.choice(passages) if rng.random() < 0.5 else " ".join(str(rng.random()) for _ in range(15)) for _ in range(5)]
        docs.append((i, " \n".join(parts)))
    docs += [(200, None), (201, ""), (202, "same " * 500), (203, docs[0][1]), (204, " ".join(passages[0].split()[:19]))]
    want = plain(docs, 20)
    rng.shuffle(docs)
    frame = make_docs(docs)
    got = repeated_passages(spark, frame, block_bytes=5000).collect()
    assert len(got) == len(docs)
    for r in got:
        assert (r.n_words, sum(x.length for x in r.removed), r.kept_sha256) == want[r.doc_id], r.doc_id
    assert sum(w[1] > 0 for w in want.values()) > 50
    assert repeated_passages(spark, frame.limit(0)).count() == 0


def test_rows_that_share_an_id_or_have_none(spark, make_docs):
    text = " ".join(map(str, range(30)))
    got = repeated_passages(spark, make_docs([(None, text), (5, text), (5, text), (6, text)])).collect()
    assert sorted((r.doc_id or 0, sum(x.length for x in r.removed)) for r in got) == [(0, 0), (5, 0), (5, 0), (6, 30)]


def test_equal_windows_have_the_same_phrase():
    words = np.random.default_rng(1).integers(0, 3, 400)
    line = " ".join(map(str, words))
    hashes = rolled(WordHashes().read(line), 3)
    assert len(set(hashes.tolist())) == len({tuple(words[i : i + 3]) for i in range(398)})
    chosen = set(least_in_each(hashes, 6).tolist())
    for i in range(len(hashes) - 5):
        assert i + int(np.argmin(hashes[i : i + 6])) in chosen
