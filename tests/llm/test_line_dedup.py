"""Line removal against a word-by-word comparison of all pairs of lines."""

import random

from folioflow.llm.line_dedup import without_repeated_lines


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain(docs):
    seen, out = [], {}
    for doc_id, text in sorted(docs):
        if text is None:
            out[doc_id] = None
            continue
        kept = []
        for line in text.split("\n"):
            words = line.strip(" ").split(" ")
            again = line.strip(" ") and any(
                words == w or (min(len(words), len(w)) >= 10 and edits(words, w) <= 1) for w in seen
            )
            if line.strip(" "):
                seen.append(words)
            if not again:
                kept.append(line)
        out[doc_id] = "\n".join(kept)
    return out


def test_lines_equal_all_pairs(spark, make_docs):
    rng = random.Random(4)
    lines = [" ".join(rng.choice("abcdefghij") for _ in range(rng.randint(1, 14))) for _ in range(30)]
    for line in lines[:25]:  # edited copies, made up for this test
        words = line.split(" ")
        at = rng.randrange(len(words))
        for changed in (words[:at] + words[at + 1 :], words[:at] + ["new"] + words[at:], words[:at] + ["two", "more"] + words[at + 1 :]):
            lines.append(" ".join(changed))
        words[at] = "other"
        lines.append(" ".join(words))
    docs = [(i, "\n".join(rng.choices(lines + ["", " "], k=6))) for i in range(60)]
    docs += [(100, None), (101, ""), (102, "x " * 3000 + "end"), (103, "x " * 3000 + "y"), (104, docs[3][1]), (105, "  " + lines[0])]
    want = plain(docs)
    rng.shuffle(docs)
    frame = make_docs(docs)
    got = without_repeated_lines(spark, frame, removed="n_removed").collect()
    assert {r.doc_id: r.text for r in got} == want
    assert all(r.value == "kept as it is" for r in got) and len(got) == len(docs)
    assert without_repeated_lines(spark, frame.limit(0)).count() == 0


def test_every_near_equal_line_counts(spark, make_docs):
    line = "Posted on the front page by {} for all readers of this site today"
    names = ["Kelly Smith", "Anna Kelly", "Maria Kelly", "Joan Kelly", "Joan", "Smith", "Lee Ann Joan", "Lee Ann", "Ann Lee"]
    docs = [(i, line.format(name)) for i, name in enumerate(names)]
    docs += [(20, "a b a c a b a d a b a e"), (21, "a c a b a b a d a b a e"), (22, "a b a c a b a d a b a")]  # same neighbours
    got = without_repeated_lines(spark, make_docs(docs)).collect()
    assert {r.doc_id: r.text for r in got} == plain(docs)


def test_white_space_around_lines_does_not_count(spark, make_docs):
    docs = make_docs([(1, "Contents\r\n\r\nfirst part\r\n\t\r\n"), (2, "Contents\n\r\n\tsecond part\n\t\r\n"), (3, "second part\f\n\r\nend")])
    got = without_repeated_lines(spark, docs).collect()
    assert {r.doc_id: r.text for r in got} == {
        1: "Contents\r\n\r\nfirst part\r\n\t\r\n",
        2: "\r\n\tsecond part\n\t\r\n",
        3: "\r\nend",
    }


def test_texts_stay_where_they_are_when_lines_are_taken_out(spark, make_docs, capsys):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if many lines had to go
    try:
        got = without_repeated_lines(spark, make_docs([(1, "one\ntwo"), (2, "two\nthree"), (None, "two"), (4, "four")]))
        got.explain()
        assert capsys.readouterr().out.count("Exchange") == 1  # of the places to take out, not of the documents
        assert sorted((r.doc_id or 0, r.text) for r in got.collect()) == [(0, "two"), (1, "one\ntwo"), (2, "three"), (4, "four")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("folioflow_")]
