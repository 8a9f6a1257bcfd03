"""Encoding, token counts, token files and packing against the tokenizer itself."""

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from folioflow.llm.length_histogram import context_totals, length_histogram, truncated_totals
from folioflow.llm.sequence_packing import choose_patterns, pack
from folioflow.llm.token_files import compress, expand, read_span, read_token_files, symbol_lengths, write_token_files

TEXTS = [
    "The cat sat on the mat.\nThen it left, didn't it?",
    "two  spaces and\ta tab \n and a line end \n\n",
    "élève, straße; 12 3's ½ ٣ 漢字 🙂  wide",
    "<|endoftext|> is one id here",
    " lead and trail ",
    "a",
    "",
    None,
    "word " * 3000,
    "The cat sat on the mat.\nThen it left, didn't it?",
    "Words: a" + "\nélan\nbe.\nit's" * 1000 + "\n\n3\nx9\t\nend\n½\ni",
]


def plain_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_encoder_equals_the_tokenizer(encoder, tokenizer):
    for text in TEXTS:
        assert np.frombuffer(encoder.value(text), "<u4").tolist() == plain_ids(tokenizer, text)


def test_batches_equal_the_tokenizer(encoder, tokenizer):
    texts = [*TEXTS, " ", "a ", "b\u3000 c", "b \u3000c", "a \x1cb"]
    want = [[*plain_ids(tokenizer, text), 7] for text in texts]
    for most_bytes in (1, 50, 1 << 20):
        got = [ids for some in encoder.value.batches(pa.array(texts), 7, most_bytes) for ids in some.to_pylist()]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == want
    assert not list(encoder.value.batches(pa.array([], pa.string()), 7))


def test_histogram_answers_every_limit(make_docs, encoder, tokenizer):
    docs = make_docs([(i, t, "a" if i % 3 else None) for i, t in enumerate(TEXTS)])
    histogram = length_histogram(docs, encoder).cache()
    lengths = defaultdict(list)
    for i, text in enumerate(TEXTS):
        lengths["a" if i % 3 else None].append(len(plain_ids(tokenizer, text)))
    for row in context_totals(histogram).collect():
        own, limit = lengths[row.source], row.n_tokens
        assert row.documents == own.count(limit)
        assert row.documents_within == sum(n <= limit for n in own)
        assert row.total_tokens == sum(own)
        assert row.tokens_kept == sum(min(n, limit) for n in own)
    for row in truncated_totals(histogram, [5, 1000]).collect():
        assert (row.kept_5, row.kept_1000) == tuple(sum(min(n, k) for n in lengths[row.source]) for k in (5, 1000))
    assert context_totals(length_histogram(docs.limit(0), encoder)).count() == 0


@pytest.mark.parametrize("ids", [[], [5], [7] * 101, [1, 2, 3, 3, 3] * 200, list(np.random.default_rng(0).integers(0, 3, 5000))])
def test_grammar_round_trip(ids):
    ids = np.array(ids, np.uint32)
    body, pairs, first = compress(ids, min_count=2)
    assert expand(body, pairs, first).tolist() == ids.tolist()
    lengths = symbol_lengths(pairs, first)
    assert lengths.tolist() == [len(expand(np.array([first + i]), pairs, first)) for i in range(len(pairs))]
    blobs = {"pairs": pairs, "lengths": lengths, "body": body}
    shard = {k: v.astype("<u4").tobytes() for k, v in blobs.items()} | {"first_symbol": first}
    for start in range(0, len(ids), 37):
        stop = min(len(ids), start + 50)
        assert read_span(shard, start, stop).tolist() == ids[start:stop].tolist()


def test_long_rows_of_symbols_expand_each_symbol_once():
    pairs = np.array([[1, 2], [3, 9], [10, 10]])  # 9, 10 and 11 stand for 1 2, 3 1 2 and 3 1 2 3 1 2
    row = [11, 4, 9, 9, 10, 5, 5, 11]
    want = [3, 1, 2, 3, 1, 2, 4, 1, 2, 1, 2, 3, 1, 2, 5, 5, 3, 1, 2, 3, 1, 2]
    assert expand(np.array(row), pairs, 9).tolist() == want
    assert [i for symbol in row for i in expand(np.array([symbol]), pairs, 9).tolist()] == want


def test_token_files_round_trip(spark, make_docs, encoder, tokenizer, tmp_path):
    docs = make_docs(list(reversed(list(enumerate(TEXTS)))))
    write_token_files(docs, str(tmp_path / "ids"), encoder, end_id=2, shard_ids=40)
    rows = sorted(read_token_files(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.doc_id)
    start = 0
    for row, text in zip(rows, TEXTS, strict=True):
        ids = [*plain_ids(tokenizer, text), 2]
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)
    write_token_files(docs.limit(0), str(tmp_path / "none"), encoder)
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_reading_token_files_moves_no_shards(spark, make_docs, encoder, tmp_path):
    write_token_files(make_docs([*enumerate(TEXTS)]), str(tmp_path / "ids"), encoder)
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # as if the files were large
    try:
        read = read_token_files(spark, str(tmp_path / "ids"))
        assert len(read.collect()) == len(TEXTS)
        assert "SortMergeJoin" not in read._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, before)


def test_patterns_fill_sequences_within_the_counts():
    lengths = np.array([100, 200, 300, 412, 512, 724])
    counts = np.array([40, 30, 20, 9, 5, 8])
    patterns, times = choose_patterns(lengths, counts, 1024)
    assert (patterns @ lengths == 1024).all()
    assert (times @ patterns <= counts).all()
    assert times.sum() >= 15 - len(patterns)  # 15 is the most there can be; rounding costs under one per pattern


def test_packing_loses_nothing_and_pads_nothing(spark, make_docs, encoder, tokenizer):
    rng = np.random.default_rng(3)
    words = [("w%d " % i) * int(rng.integers(1, 60)) for i in range(300)]
    texts = [*TEXTS, *words]
    docs = make_docs([*enumerate(texts), (8, TEXTS[8])])  # one row twice
    pieces = pack(spark, docs, encoder, size=128).collect()
    sequences, held = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length
        sequences[p.sequence_id].append((p.offset, p.length))
        held[p.doc_id].append(p)
    for parts in sequences.values():
        parts.sort()
        assert [a for a, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        total = sum(n for _, n in parts)
        assert total <= 128 and total & (total - 1) == 0
    assert sum(len(s) == 1 or sum(n for _, n in s) == 128 for s in sequences.values()) >= len(sequences) - 7
    for doc_id, text in enumerate(texts):
        ids = np.array([*plain_ids(tokenizer, text), 0], "<u4").tobytes()
        own = sorted(held[doc_id], key=lambda p: p.start)
        if doc_id == 8:
            assert sum(p.length for p in own) == 2 * len(ids) // 4
            own = list({p.start: p for p in own if p.length == 128}.values())
            assert all(zlib.crc32(p.ids) == zlib.crc32(ids[4 * p.start : 4 * (p.start + p.length)]) for p in own)
        else:
            assert b"".join(p.ids for p in own) == ids
    assert pack(spark, docs.limit(0), encoder).count() == 0
