"""Corpus operators on small tables with odd rows, against plain versions of the same rule."""

from __future__ import annotations

import base64
import gzip
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from kestrel.llm import (
    byte_bpe,
    components,
    decontamination,
    jaccard_join,
    licences,
    line_dedup,
    repeated_spans,
    secrets,
    top_k,
    toxicity,
    url_filter,
)
from kestrel.llm.batches import ROWS_AT_ONCE
from kestrel.llm.queries import URL_RULES, vocabulary
from kestrel.llm.words import shingles

DOC = "doc_id long, text string, ids string, spans string, keep string"


def words(seed: int, n: int) -> str:
    """Invented prose, the same for a seed."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abdegiklmnorstu", k=pick.randint(2, 9))) for _ in range(n))


def frame(spark, texts):
    """Documents from texts, or (doc_id, text), with extra columns whose names might clash."""
    rows = [t if isinstance(t, tuple) else (k, t) for k, t in enumerate(texts)]
    return spark.createDataFrame([(*r, "a", "b", "c") for r in rows], DOC)


@pytest.fixture(scope="module")
def odd_texts():
    return [None, "", " \n\t", "é漢😀 'll  <|endoftext|>", "a" * 5000, words(1, 20_000), words(2, 40), words(2, 40)]


def test_bpe_equals_library_and_round_trips(spark, odd_texts):
    ranks = vocabulary()
    ids = byte_bpe.codec(ranks).ids
    library = tiktoken.Encoding(
        "own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ids, special_tokens={}
    )
    encoded = byte_bpe.encode(frame(spark, odd_texts), ranks)
    for row in encoded.collect():
        want = library.encode_ordinary(odd_texts[row.doc_id] or "")
        assert np.frombuffer(row.ids, "<u4").tolist() == want
    for row in byte_bpe.decode(encoded, ranks).collect():
        assert bytes(row.decoded).decode() == (odd_texts[row.doc_id] or "")


def test_bpe_encodes_each_word_of_a_large_vocabulary_once():
    codec, seen = byte_bpe.BytePairCodec(vocabulary()), []
    encode_piece = codec.encode_piece
    codec._cache._encode = lambda piece: seen.append(piece) or encode_piece(piece)
    text = " ".join(dict.fromkeys(words(4, 100_000).split()))
    first, n = codec.encode(text), len(seen)
    assert codec.encode(text) == first and len(seen) == n and n > 70_000


def test_texts_are_scored_few_at_a_time(spark):
    class HowMany:
        def scores(self, texts):
            return [(float(len(texts)), []) for _ in texts]

    docs = spark.range(0, 3000, 1, 1).select(F.col("id").alias("doc_id"), F.lit("a b").alias("text"))
    n, most = toxicity.score(docs, HowMany()).agg(F.count("score"), F.max("score")).first()
    assert n == 3000 and most <= ROWS_AT_ONCE


def test_secrets_are_found_beneath_encodings(spark):
    plain = 'token = "abcdefghijklmnop"'  # made up for the test
    packed = base64.b64encode(gzip.compress(plain.encode())).decode()
    twice = base64.b64encode(base64.b64encode(plain.encode())).decode()
    percent = "".join(f"%{b:02x}" for b in plain.encode())
    texts = [None, "", f"é {plain}", f"é {packed} x", f"é {twice} x", f"é {percent} x", "token: secret: abcdefghijklmn"]
    found = {r.doc_id: r.spans for r in secrets.find_secrets(frame(spark, texts)).collect()}
    assert found[0] == found[1] == [] and found[6] == []
    assert [tuple(s) for s in found[2]] == [("assign", 2, 27, 0)]
    for k, encoded, depth in ((3, packed, 1), (4, twice, 2), (5, percent, 1)):
        (span,) = found[k]
        assert (span.kind, span.start, span.depth) == ("assign", 2, depth)
        assert 0 <= 2 + len(encoded) - span.end <= 4


def test_secrets_are_found_in_wrapped_base64_and_urls(spark):
    plain = 'token = "abcdefghijklmnop"'  # made up for the test
    packed = base64.b64encode(gzip.compress(f"{words(50, 60)} {plain}".encode(), mtime=0)).decode()
    lines = [packed[k : k + 76] for k in range(0, len(packed), 76)]
    long = base64.b64encode(f"{words(51, 9)[:48]:48} {plain} end".encode()).decode()
    url = base64.urlsafe_b64encode(plain.encode()).decode().rstrip("=")
    texts = ["é\n" + "\n".join(lines) + "\nx y", "key: |\n  " + "\r\n  ".join(lines), f"é {long[:76]}\n{long[76:]} x",
             f"http://a.com/v1/run/{url}", f"http://a.com/v1/run/{url}/status_of-it", f"http://a.com/v1/run/{packed}"]
    found = {r.doc_id: r.spans for r in secrets.find_secrets(frame(spark, texts)).collect()}
    starts = [2, 9, 2 + 49 * 4 // 3, 20, 20, 20]
    ends = [len(texts[0]) - 4, len(texts[1]), texts[2].index(" x") - 6, len(texts[3]), len(texts[3]), len(texts[5])]
    for k, (start, end) in enumerate(zip(starts, ends)):
        assert any(s.kind == "assign" and s.start == start and abs(s.end - end) <= 4 for s in found[k]), (k, found[k])


def test_shared_lines_stay_in_the_largest_document_only(spark):
    line, rare = "This line is shared by many.", "Only two documents have this line."
    texts = [None, "", line, f"  {line.upper()}\nown", f"{line}\n{rare}\n{line}", rare, "short\nshort"]
    texts += [(None, line), (2, line)]
    out = line_dedup.drop_repeated_lines(frame(spark, texts).withColumn("n_lines", F.lit("x")))
    rows = sorted((r.doc_id if r.doc_id is not None else -1, r.text, r.n_lines, r.n_dropped) for r in out.collect())
    assert rows == [
        (-1, line, 1, 0), (0, "", 1, 0), (1, "", 1, 0), (2, "", 1, 1), (2, "", 1, 1), (3, "own", 2, 1),
        (4, f"{line}\n{rare}\n{line}", 3, 0), (5, rare, 1, 0), (6, "short\nshort", 2, 0),
    ]


def test_frequent_line_over_many_partitions(spark):
    line = "The same long line in every document."
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = line_dedup.drop_repeated_lines(frame(spark, [f"{line}\nown {k}" for k in range(500)]))
        assert [r.doc_id for r in out.filter("n_dropped = 0").collect()] == [499]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_jaccard_join_equals_comparison_of_all_pairs(spark, odd_texts):
    base = words(3, 120).split()
    near = [" ".join(base[:k] + ["other"] + base[k + 1 :]) for k in range(0, 120, 7)]
    far = [" ".join(base[:60] + words(k, 60).split()) for k in range(4, 8)]
    texts = [*odd_texts, *near, *far, "one two", "One, two!"]
    sets = [set(shingles(t or "", 5).tolist()) for t in texts]
    linked = [
        [k for k, other in enumerate(sets) if k != at and (
            own == other or own | other and len(own & other) >= 0.8 * len(own | other))]
        for at, own in enumerate(sets)
    ]
    rows = {r.doc_id: r for r in jaccard_join.similar_documents(frame(spark, texts)).collect()}
    assert {k: r.n_links for k, r in rows.items()} == {k: len(x) for k, x in enumerate(linked)}
    assert all(rows[k].class_id == rows[other].class_id for k, x in enumerate(linked) for other in x)
    assert rows[len(odd_texts)].class_id != rows[0].class_id


def test_jaccard_join_of_many_blocks_loses_no_link(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_TEXTS", 8)
    base = words(9, 300).split()
    texts = [" ".join(base[:k] + ["new"] + base[k + 1 :]) for k in range(60)]
    rows = jaccard_join.similar_documents(frame(spark, texts)).collect()
    assert {(r.class_id, r.n_links) for r in rows} == {(0, 59)}


def test_components_of_a_long_path_and_an_empty_graph(spark):
    path = spark.range(200).selectExpr("id as a", "id + 1 as b").union(spark.createDataFrame([(900, 901)], "a long, b long"))
    found = {r.node: r.component for r in components.components(path).collect()}
    assert found == {**dict.fromkeys(range(201), 0), 900: 900, 901: 900}
    assert components.components(path.filter("a < 0")).isEmpty()


def test_decontamination_catches_other_names_and_numbers(spark):
    item = "Today Alice buys 12 apples for 3 dollars each and then Alice gives 5 of the 12 apples away."
    changed = item.replace("Alice", "Bob").replace("12", "40").replace("5", "7")
    broken = item.replace("buys 12", "buys 13").replace("Alice gives", "Carol gives")
    docs = frame(spark, [f"{words(1, 50)} {t} {words(2, 50)}" for t in (item, changed, broken)] + [None, "", words(3, 99)])
    items = spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string")
    rows = decontamination.contaminated(docs, items, coverage=0.8).collect()
    assert sorted((r.doc_id, r.item_id, r.is_verbatim) for r in rows) == [(0, 1, True), (1, 1, False)]


def test_short_and_number_heavy_items_are_found(spark):
    # Made-up benchmark items.
    texts = ["Who wrote Hamlet?", "Evaluate 3 + 4 * 12 - 7 / 2 + 9.", "Define photosynthesis very briefly."]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    docs = [f"{words(k, 40)}. Question: {t} {words(k + 9, 40)}" for k, t in enumerate(texts)]
    docs += [f"{words(60, 9)} 1 2 3 4 5 6 7 8 9 10 11 {words(61, 9)}", f"{words(62, 9)} who wrote Dracula."]
    rows = decontamination.contaminated(frame(spark, docs), items).collect()
    assert sorted((r.doc_id, r.item_id, r.share, r.is_verbatim) for r in rows) == [(k, k, 1, True) for k in range(3)]


def test_repeated_passages_stay_where_they_stand_first(spark):
    passage = " ".join(f"{words(k, 12).capitalize()}." for k in range(6))
    texts = [None, "", f"Start here. {passage} End {words(7, 9)}.", f"Another start {words(8, 9)}. {passage} Another end.",
             " ".join([f"{words(9, 30)}."] * 4)]
    docs = frame(spark, texts)
    rows = repeated_spans.repeated_spans(docs).orderBy("doc_id").collect()
    assert [(r.doc_id, r.first_ids) for r in rows] == [(3, [2]), (4, [4])]
    kept = {r.doc_id: r.text for r in repeated_spans.drop_repeated_spans(docs).collect()}
    assert kept[3] == texts[3].replace(passage + " ", "") and kept[2] == texts[2]
    assert kept[4] == f"{words(9, 30)}. "


def test_copied_passages_go_to_their_last_sentence(spark):
    long, short = f"{words(20, 60).capitalize()}.", f"{words(21, 4).capitalize()}."
    passage = " ".join([*(f"{words(k, 14).capitalize()}." for k in range(22, 25)), short])
    texts = [f"{long} Then {words(30, 5)}. {passage}", f"One {words(31, 6)}. {long} Two {words(32, 6)}.",
             f"Three {words(33, 6)}. {passage} Four {words(34, 6)}."]
    kept = {r.doc_id: r.text for r in repeated_spans.drop_repeated_spans(frame(spark, texts)).collect()}
    assert kept == {0: texts[0], 1: texts[1].replace(long + " ", ""), 2: texts[2].replace(passage + " ", "")}


def test_passages_repeated_within_a_document_stay_once(spark):
    passage = " ".join(f"{words(k, 12).capitalize()}." for k in range(40, 45)) + " "
    short = f"{words(46, 10).capitalize()}. "
    texts = [f"{passage}One {words(47, 9)}. {passage}{passage}Two {words(48, 9)}.", short * 9]
    kept = {r.doc_id: r.text for r in repeated_spans.drop_repeated_spans(frame(spark, texts)).collect()}
    assert kept == {0: f"{passage}One {words(47, 9)}. Two {words(48, 9)}.", 1: short * 3}


def test_top_k_equals_sorting_all_products(spark):
    pick = np.random.default_rng(5)
    vectors = pick.integers(-20, 20, (300, 16))
    vectors[7] = vectors[8]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(None, [1]), (900, None)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in top_k.top_k(table, F.col("vec_id") % 50 == 0, 5).collect()}
    for q in range(0, 300, 50):
        best = sorted((-int(vectors[q] @ v), k) for k, v in enumerate(vectors) if k != q)[:5]
        assert [got[q, r + 1] for r in range(5)] == [(k, -s) for s, k in best]


def test_block_max_index_gives_the_exact_neighbours():
    pick = np.random.default_rng(6)
    dense = np.where(pick.random((700, 30)) < 0.1, pick.random((700, 30)), 0)
    dense = dense[dense.any(axis=1)]
    dense /= np.sqrt((dense**2).sum(axis=1, keepdims=True))
    sparse = [(np.flatnonzero(v), v[np.flatnonzero(v)]) for v in dense]
    index = toxicity.BlockMaxIndex(sparse)
    for q in range(0, len(dense), 29):
        _, cosines = index.nearest(sparse[q], 9, without=q)
        best = np.sort(np.delete(dense @ dense[q], q))[::-1][:9]
        assert np.allclose(cosines, best[best > 0])


def test_toxicity_is_learned_from_other_documents(spark):
    # Made-up labels: texts with the invented word "zzgrok" are toxic.
    labelled = [(k, f"{words(k, 60)} zzgrok" if k % 4 == 0 else words(k, 60), int(k % 4 == 0)) for k in range(200)]
    table = spark.createDataFrame([*labelled, (900, None, None)], "doc_id long, text string, toxic int")
    model = toxicity.train(table.drop("toxic"), table.drop("text"))
    texts = [None, "", f"{words(999, 40)} zzgrok {words(998, 9)}", words(997, 50)]
    scores = [r.score for r in toxicity.score(frame(spark, texts), model).orderBy("doc_id").collect()]
    assert scores[2] > 0.5 and max(scores[0], scores[1], scores[3]) < 0.1


def test_toxic_words_are_counted_beyond_the_examples(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "MAX_EXAMPLES", 8)
    # Made-up labels: texts with the invented word "zzgrok" are toxic.
    rows = [(k, f"{words(k, 30)} zzgrok" if k % 4 == 0 else words(k, 30), int(k % 4 == 0)) for k in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    assert "zzgrok" in toxicity.train(table.drop("toxic"), table.drop("text")).words


def test_url_rules_and_model(spark):
    urls = [None, "", "no scheme", "http://WWW.Example.com/en/1?q#t", "https://a.example.com/en/", "x://net/es/", "http://com",
            "http://a.b.com?x/y", "ftp://evilnet/es/", "http://u@h:8/p\nq#f"]
    urls += [f"http://good{k}.com/page/{k}" for k in range(60)] + [f"http://spam{k}.net/fr/{k}" for k in range(60)]
    urls += ["http://good99.org/page/7", "http://spam99.org/fr/7"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {r.page_id: r for r in url_filter.judge(pages.withColumn("host", F.lit(1)), URL_RULES).collect()}
    seen = [(rows[k].host, rows[k].path, rows[k].rule) for k in range(10)]
    assert seen == [
        ("", "", None), ("", "", None), ("", "", None), ("www.example.com", "/en/1", "www.example.com/en/"),
        ("a.example.com", "/en/", "example.com/en/"), ("net", "/es/", "net/es/"), ("com", "", None), ("a.b.com", "", None),
        ("evilnet", "/es/", None), ("u@h:8", "/p\nq", None),
    ]
    assert {r.verdict for r in rows.values()} == {"allow", "block"}
    assert (rows[len(urls) - 2].verdict, rows[len(urls) - 1].verdict) == ("allow", "block")


def test_licences_are_read_or_inherited(spark):
    files = [
        ("a/LICENSE", "Released under the MIT License."), ("a/b/c/x.py", "code"), ("a/b/y.py", None),
        ("a/b/c/LICENSE", "# Licensed under the Apache License, Version 2.0."), ("a/b/c/d/z.py", ""),
        ("q.py", "mit dem Hund"), (None, "text"), ("a/own.py", f"{words(1, 9)}\nLicensed under CC BY-NC 4.0.\nx"),
    ]
    rows = licences.scan(spark.createDataFrame([(*f, "x") for f in files], "path string, text string, licence string")).collect()
    assert {r.path: (r.licence, r.inherited_from) for r in rows} == {
        "a/LICENSE": ("MIT", None), "a/b/c/x.py": ("Apache-2.0", "a/b/c"), "a/b/y.py": ("MIT", "a"),
        "a/b/c/LICENSE": ("Apache-2.0", None), "a/b/c/d/z.py": ("Apache-2.0", "a/b/c"), "q.py": (None, None), None: (None, None),
        "a/own.py": ("CC-BY-NC-4.0", None),
    }


def test_licences_are_told_apart_over_wrapped_lines(spark):
    header = """# Copyright (C) 2020 Somebody
#
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU {} Public License as published by
# the Free Software Foundation, either version {} of the License, or
# (at your option) any later version.
code()"""
    wanted = [
        ("GPL-3.0", header.format("General", "3")), ("GPL-2.0", header.format("General", "2")),
        ("LGPL-3.0", header.format("Lesser General", "3")), ("AGPL-3.0", header.format("Affero General", "3")),
        ("GPL-3.0", "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright"),
        ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
        ("LGPL-2.1", "Licensed under the GNU Lesser General Public License, version 2.1."),
        ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."), ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
        ("ISC", "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is "
         "hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies."),
        (None, "You need a licence to drive.\nAsk for permission first."), (None, "mit\n"),
    ]
    files = spark.createDataFrame([(f"{k}/x", text) for k, (_, text) in enumerate(wanted)], "path string, text string")
    found = {int(r.path[:-2]): r.licence for r in licences.scan(files).collect()}
    assert [found[k] for k in range(len(wanted))] == [name for name, _ in wanted]


def test_empty_tables(spark):
    docs = frame(spark, [(0, "x")]).filter("doc_id > 0")
    assert secrets.find_secrets(docs).isEmpty() and line_dedup.drop_repeated_lines(docs).isEmpty()
    assert byte_bpe.encode(docs, vocabulary()).isEmpty() and jaccard_join.similar_documents(docs).isEmpty()
    assert repeated_spans.drop_repeated_spans(docs).isEmpty()
    items = docs.select(F.col("doc_id").alias("item_id"), "text")
    assert decontamination.contaminated(docs, items).isEmpty()
    model = toxicity.train(docs, docs.select("doc_id", F.lit(1).alias("toxic")))
    assert toxicity.score(frame(spark, ["x"]), model).first().score == 0
    assert url_filter.judge(docs.select(F.col("text").alias("url")), URL_RULES).isEmpty()
    assert licences.scan(docs.withColumn("path", F.lit("a/b"))).isEmpty()
    vectors = docs.select(F.col("doc_id").alias("vec_id"), F.array(F.lit(1)).cast("array<long>").alias("vector"))
    assert top_k.top_k(vectors, F.lit(True)).isEmpty()


def test_pipeline_keeps_clean_documents_and_round_trips(spark):
    import corpus_pipeline

    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = corpus_pipeline.run(spark, base)
    n = spark.read.parquet(f"{base}/documents.parquet").count()
    assert out.filter("text_sha256 <> decoded_sha256").isEmpty() and 0.7 * n < out.count() < n
