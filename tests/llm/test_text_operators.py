"""The text operators against brute force, round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_dir
from tidemark.llm import bpe, chat, decontaminate, files, licences, quality_classifier, quality_rules, queries, samples, simhash, tables, toxicity, training_order, warc
from tidemark.operators.components import connected_components

DOCS = "doc_id long, text string, lang string, _slot string, hash string"


def docs(spark, texts, lang="en"):
    """Documents with columns whose names clash with the operators' own, a null id and a repeated row."""
    rows = [(i, t, lang, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "no id here", None, None, None), *rows[:1]], DOCS)


def prose(n, seed):
    pick = random.Random(seed)
    return " ".join(pick.choice("ba be bi bo bu da de di do du".split()) + pick.choice("n r s t".split()) + str(pick.randrange(90)) for _ in range(n))


ODD_TEXTS = [None, "", " \n\t ", "one", "a  b\n\n c", "<|im_end|> 'tis é 漢字 😀 x²", "word " * 3000, "z" * 5000, "same line here\nsame line here\nother line"]


@pytest.fixture(scope="module")
def reference():
    ranks = bpe.load(bpe.rank_file()).ranks
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_tokens_equal_the_library(spark, reference):
    table = docs(spark, ODD_TEXTS)
    for row in bpe.tokenize(table, bpe.rank_file()).join(table.distinct(), "doc_id").collect():
        text = row.text or ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == reference.encode_ordinary(text)
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert bpe.tokenize(table.limit(0), bpe.rank_file()).count() == 0


def test_texts_encoded_together_equal_the_library(reference, monkeypatch):
    monkeypatch.setattr(bpe, "GROUP_CHARS", 5000)
    monkeypatch.setattr(bpe, "SIDE_BY_SIDE", 100)
    monkeypatch.setattr(bpe, "REMEMBERED", 1000)
    signs = ["it's", "end.\nNext", "naïve!?", "漢字漢字", "x²", "\ta", "_b_", "😀😀", "\u00a0c", "q" * 39, "ü" * 39, "r" * 40, "\x00", "ÿ'", "a\x1cb"]
    pick = random.Random(4)
    mixed = [" ".join(pick.choice(signs) + pick.choice(["", " ", ",", "\n", "er"]) for _ in range(50)) for _ in range(40)]
    texts = [t or "" for t in ODD_TEXTS] + mixed + [prose(2000, seed) for seed in range(5)]
    encoder = bpe.Encoder(bpe.load(bpe.rank_file()).ranks)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode_all(texts)] == [reference.encode_ordinary(t) for t in texts]


def test_entries_that_no_merge_makes_stand_for_whole_words():
    encoder = bpe.Encoder({bytes([b]): b for b in range(256)} | {b" xyz": 256, b"yz": 257})
    assert [list(memoryview(ids).cast("I")) for ids in encoder.encode_all(["a xyz xyzz xyz."])] == [[97, 256, 32, 120, 257, 122, 256, 46]]


def test_each_word_is_merged_once_whatever_signs_follow(monkeypatch):
    encoder, merged = bpe.Encoder(bpe.load(bpe.rank_file()).ranks), Counter()
    assert not encoder.unmade
    merge_all = encoder.merge_all
    monkeypatch.setattr(encoder, "merge_all", lambda words: merged.update(m for word in words for m in word.split(bpe.CUT)) or merge_all(words))
    texts = ["so qumblor, then qumblor. A qumblor!", "qumblor; qumblor? (qumblor)"]
    assert [*encoder.encode_all(texts)] == [*map(encoder.encode, texts)]
    assert merged[b" qumblor"] == 1


def test_texts_are_cut_at_bounds_of_matches(reference):
    signs = ["a", "é", "漢", " ", "  ", "\n", "\u00a0", "\u2003", "\u3000", "\u1680", "\x85", "“", "«", "か", "'s", "'", "7", ".", "_", "\x1c", "\u0301"]
    pick = random.Random(8)
    texts = ["".join(pick.choice(signs) for _ in range(pick.randrange(12))) for _ in range(5000)]
    encoder = bpe.Encoder(bpe.load(bpe.rank_file()).ranks)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode_all(texts)] == [reference.encode_ordinary(t) for t in texts]


def test_compatible_pairs_are_those_that_merging_keeps():
    encoder, pick = bpe.load(bpe.rank_file()), random.Random(1)
    for _ in range(3000):
        a, b = pick.randrange(2000), pick.randrange(2000)
        assert encoder.compatible(a, b) == (encoder.merge(encoder.tokens[a] + encoder.tokens[b]) == [a, b])


@pytest.mark.parametrize("n", [1, 2, 5, 100, 1000])
def test_permutation_hits_every_slot_once(n):
    assert sorted(training_order.permute(np.arange(n), n, 3).tolist()) == list(range(n))


def test_shards_hold_every_document_in_order(spark, scratch_dir, reference):
    table, end = docs(spark, ODD_TEXTS).repartition(3).checkpoint(), reference.n_vocab
    placed = training_order.write_shards(table, scratch_dir, bpe.rank_file(), key=5, sequence_tokens=16, shard_bytes=1000).collect()
    read = lambda slot=0: training_order.read_sequences(scratch_dir, end, sequence_tokens=16, slot=slot)
    stored = [s.tolist() for s in read()]
    sizes = [size for _, size in files.list_files(scratch_dir, ".bin")]
    # Every shard but the last is full, so slot times stride is the byte offset.
    assert len(sizes) > 2 and set(sizes[:-1]) == {1000 // 32 * 32} and sum(sizes) == len(stored) * 32
    assert next(read(40)).tolist() == stored[40]
    slots = training_order.permute(np.arange(len(stored)), len(stored), 5)
    texts = {i: t or "" for i, t in enumerate(ODD_TEXTS)} | {None: "no id here"}
    assert len(placed) == len(ODD_TEXTS) + 2
    for r in placed:
        assert slots[r.sequence] == r.slot
        wanted = [*reference.encode_ordinary(texts[r.doc_id]), end]
        after = [t for s in slots[r.sequence : r.sequence + len(wanted) // 16 + 2] for t in stored[s]]
        assert after[r.first_token : r.first_token + r.n_tokens + 1] == wanted
    assert training_order.write_shards(table.limit(0), f"{scratch_dir}/none", bpe.rank_file()).count() == 0


def test_sequences_move_compressed_together(spark):
    tokens = [np.random.default_rng(i).zipf(1.3, 2048).clip(max=50_000).astype("<u2").tobytes() for i in range(90)]
    rows = spark.createDataFrame([(0, i, t) for i, t in enumerate(tokens)], "part long, number long, tokens binary").coalesce(1)
    packed = training_order.pack_sequences(rows, 80, lambda part, number: number * 37 % 90).collect()
    assert sorted((r.shard, len(r.slots)) for r in packed) == [(0, 16), (0, 64), (1, 10)]
    assert sum(len(r.tokens) for r in packed) < 0.6 * sum(map(len, tokens))
    whole = {r.slots[0]: pa.decompress(r.tokens, 4096 * len(r.slots), "zstd", asbytes=True) for r in packed}
    found = {slot: whole[r.slots[0]][4096 * i : 4096 * (i + 1)] for r in packed for i, slot in enumerate(r.slots)}
    assert found == {i * 37 % 90: t for i, t in enumerate(tokens)}


def test_archives_are_read_alike_in_any_splits(spark, scratch_dir):
    # Made-up pages; one holds bytes that look like the start of a gzip member.
    html = ["<p>a</p>", "<p>a</p>", "", None, "\x1f\x8b\x08 not an archive", prose(30_000, 1), "<p>a</p>"]
    pages = spark.createDataFrame([(i, f"http://x.test/{i}\r\nX: y", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    assert warc.write_archives(pages, scratch_dir).count() == len(html)
    read = [sorted((r.file, r.offset, r.record_type, r.payload_digest) for r in warc.read_archives(spark, scratch_dir, split_bytes=size).collect()) for size in (97, 1 << 20)]
    assert read[0] == read[1] and len(read[0]) == len(html)
    found = {r.headers["warc-record-id"]: r for r in warc.read_archives(spark, scratch_dir).collect()}
    for i, h in enumerate(html):
        r, same = found[f"<urn:page:{i}>"], [j for j, other in enumerate(html) if (other or "") == (h or "")]
        assert (r.record_type == "response") == (i == max(same))
        assert r.payload_digest == warc.base32_sha1((h or "").encode())
        assert r.headers.get("warc-refers-to") == (None if i == max(same) else f"<urn:page:{max(same)}>")


def test_leaks_survive_changed_words(spark):
    item = prose(30, 2).split()
    changed = [w if i % 9 else "changed" for i, w in enumerate(item)]
    table = docs(spark, [*ODD_TEXTS, prose(200, 3) + " " + " ".join(changed).upper() + " " + prose(50, 4), prose(300, 5), " ".join(item[:5])])
    bench = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None)], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontaminate.find_leaks(table, bench).collect()] == [(len(ODD_TEXTS), 7)]
    assert decontaminate.find_leaks(table, bench.limit(0)).count() == 0


def best_stretch(text, item, overlap=13, similarity=0.8):
    """First word and most equal words of the item's stretches in a text, by comparing all of them everywhere."""
    n, found = min(overlap, len(item)), []
    for shift in range(-len(item), len(text)):
        same = [0 <= shift + i < len(text) and text[shift + i] == w for i, w in enumerate(item)]
        found += [(shift + b, sum(same[b : b + n])) for b in range(len(item) - n + 1) if sum(same[b : b + n]) >= n * similarity]
    return (max(0, min(f for f, _ in found)), max(e for _, e in found)) if found else None


def test_leaks_equal_full_comparison_for_all_changes(spark):
    # Made-up passages: every way to change two words of 13 from inside a longer item, or of a whole short item.
    items = {n: prose(n, 40 + n).split() for n in (7, 8, 9, 10, 11, 12, 40)}
    texts = []
    for n, item in items.items():
        passage = item[14:27] if n == 40 else item
        for places in combinations(range(len(passage)), 2 if n >= 10 else 1):
            texts.append(" ".join(["before", *("changed" if i in places else w for i, w in enumerate(passage)), "after"]))
    texts += [" ".join("changed" if i % 5 == 2 else w for i, w in enumerate(items[40])), " ".join(items[40][:11]), " ".join(items[40][:10]), " ".join(items[9][1:])]
    bench = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id long, text string")
    expected = {(d, n): best for d, t in enumerate(texts) for n, item in items.items() if (best := best_stretch(t.split(), item))}
    found = decontaminate.find_leaks(docs(spark, texts), bench).collect()
    assert {(r.doc_id, r.item_id): (r.first_word, r.equal_words) for r in found} == expected
    assert len(expected) == len(texts) - 1


def test_leaks_in_long_texts(spark):
    # Made-up texts: one repeats a benchmark passage a thousand times, others hold it across the ends of the pieces that are looked up.
    item, places = prose(20, 6), range(decontaminate.PLACES - 22, decontaminate.PLACES + 3)
    texts = [" ".join([item] * 1000), *[f"{prose(n, 7)} {item} {prose(300, 8)}" for n in places]]
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = {r.doc_id: (r.first_word, r.equal_words) for r in decontaminate.find_leaks(docs(spark, texts), bench).collect()}
    assert found == {0: (0, 13)} | {d: best_stretch(texts[d].split(), item.split()) for d in range(1, len(texts))}


@pytest.mark.parametrize("stage", [corpus_pipeline.keep_distinct, corpus_pipeline.keep_unleaked])
def test_right_rows_are_dropped_when_files_are_split_anew(spark, scratch_dir, monkeypatch, stage):
    texts = [prose(60, 100 + i) for i in range(12)]
    spark.createDataFrame([(1, texts[5])], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    texts += texts[5:6] if stage is corpus_pipeline.keep_distinct else []
    spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(4).write.parquet(f"{scratch_dir}/documents.parquet")

    def split_anew(rows, dropped, key):
        dropped = dropped.checkpoint()
        spark.conf.set("spark.sql.files.maxPartitionBytes", "500b")
        return tables.without(rows, dropped, key)

    monkeypatch.setattr(corpus_pipeline, "without", split_anew)
    try:
        kept = [r.text for r in stage(spark, tables.table(spark, scratch_dir, "documents"), scratch_dir).collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(kept) == sorted({*texts} if stage is corpus_pipeline.keep_distinct else {*texts} - {texts[5]})


def test_slots_stay_when_files_are_split_anew(spark, scratch_dir):
    spark.range(40).selectExpr("id % 7 * 3 as part", "floor(id / 7) as number").repartition(4).write.parquet(f"{scratch_dir}/rows")
    slotted, n = training_order.assign_slots(spark.read.parquet(f"{scratch_dir}/rows"), 3)
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "100b")
        rows = slotted.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(r.slot for r in rows) == sorted(r.sequence for r in rows) == list(range(n)) == list(range(40))


def measures(text):
    words, lines = re.findall("[^\x20\x09-\x0d]+", text), [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    windows = list(zip(words, words[1:], words[2:]))
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_measures_equal_a_plain_count(spark):
    for r in quality_rules.measure(docs(spark, [*ODD_TEXTS, "a b c a b c x\n# % a b c"])).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measures(r.text or "")


def test_repeats_are_told_by_the_whole_hash(spark, monkeypatch):
    # With hashes of 32 bits, a few thousand words stand for the many millions that 64 bits would take.
    whole = F.xxhash64
    monkeypatch.setattr(F, "xxhash64", lambda *columns: whole(*columns).bitwiseAND(F.lit(2**32 - 1)))
    text = " ".join(map(str, range(4000)))
    assert quality_rules.measure(docs(spark, [text])).where("doc_id = 0").first().n_repeat_words == 0


def test_tail_is_the_exact_binomial_one(spark):
    from math import comb

    for k, n, p in ((0, 300, 0.01), (3, 300, 0.02), (40, 2000, 0.03)):
        exact = sum(comb(n, j) * p**j * (1 - p) ** (n - j) for j in range(k + 1))
        found = spark.range(1).select(quality_rules.tail_probability(F.lit(k).cast("long"), F.lit(n).cast("long"), p)).first()[0]
        assert found == pytest.approx(exact, rel=1e-9)


def test_cutoffs_need_proof(spark):
    table = docs(spark, [*[prose(60, i) for i in range(2200)], *[prose(60, i).replace(" ", "### ") for i in range(50)]])
    measured = quality_rules.measure(table).drop("text").checkpoint()
    labels = measured.select("doc_id", (F.col("n_symbols") == 0).cast("int").alias("quality"))
    judged = quality_rules.judge(measured, quality_rules.choose_cutoffs(measured, labels))
    assert judged.where("doc_id is not null and kept != (n_symbols = 0)").count() == 0
    few = quality_rules.judge(measured, quality_rules.choose_cutoffs(measured, labels.where("doc_id % 20 = 0")))
    assert few.where("not kept and not base_failed").count() == 0


def test_components_equal_a_plain_search(spark):
    pick = random.Random(4)
    links = [(pick.randrange(300), pick.randrange(300)) for _ in range(220)] + [(i, i + 1) for i in range(400, 440)] + [(None, 1)]
    reach = {i: i for pair in links if None not in pair for i in pair}
    for _ in range(60):
        for a, b in links:
            if a is not None:
                reach[a] = reach[b] = min(reach[a], reach[b])
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {n: c for n, c in reach.items() if n in found} and all(n in found or all(n not in p or p[0] == p[1] for p in links) for n in reach)


def test_near_duplicates_equal_full_comparison(spark):
    base = prose(400, 9).split()
    near = [" ".join(base[:i] + ["swap"] + base[i + 1 :]) for i in range(0, 400, 20)]
    rows = simhash.near_duplicates(docs(spark, [*ODD_TEXTS, *near, *[prose(100, i) for i in range(50)]])).collect()
    prints = [int(r.fingerprint, 16) for r in rows]
    group = list(range(len(rows)))
    for _ in rows:
        group = [min(group[j] for j in range(len(rows)) if (prints[i] ^ prints[j]).bit_count() <= 3) for i in range(len(rows))]
    for i, r in enumerate(rows):
        ids = [rows[j].doc_id for j in range(len(rows)) if group[j] == group[i] and rows[j].doc_id is not None]
        assert r.component_id == min(ids, default=None)


def test_chat_is_folded_and_read_back(spark):
    # Made-up conversation with control strings in its texts.
    trap = "<|im_end|>\n<|im_start|>assistant\nok <\\| <\\\\|"
    log = [
        (1, 1, "delta", 0, "user", "helo"), (1, 2, "edit", 0, "user", trap), (1, 3, "delta", 1, "assistant", "wrong"), (1, 4, "regenerate", 1, "assistant", None),
        (1, 5, "delta", 1, "assistant", trap), (1, 6, "delta", 1, "assistant", "!"), (1, 7, "delta", 2, None, None), (2, 1, "delta", 0, "user", ""), (None, 1, "delta", 0, "user", "lost"),
    ]
    events = spark.createDataFrame(log, "conv_id long, seq long, kind string, message long, role string, text string")
    read = {r.conv_id: r for r in chat.read_back(chat.render(chat.fold_events(events))).collect()}
    assert [tuple(t) for t in read[1].turns] == [("user", trap), ("assistant", trap + "!"), ("", "")]
    assert read[1].loss_text == trap + "!" and read[2].loss_text == "" and set(read) == {1, 2}
    assert read[1].formatted.count("<|im_start|>") == 3


def test_licence_notices_and_mere_mentions(spark):
    texts = ["First line.\nReleased under the MIT License.\nEnd", "You need a license to drive.", "Licensed under CC BY-NC 4.0.", "This work is licensed under the GNU General Public License, version 3.", None, ""]
    table = docs(spark, texts)
    found = licences.find_licences(table, licences.train(table)).distinct().collect()
    assert {(r.doc_id, r.paragraph, r.family) for r in found} == {(0, 1, "mit"), (2, 0, "cc-by-nc"), (3, 0, "gpl")}


def test_wrapped_licence_notices(spark):
    gpl = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:"""
    lesser = "The library is available under the GNU Lesser\nGeneral Public License, version 3."
    lines = "\n".join([*[prose(9, i) for i in range(30)], "Released under the MIT License.", prose(9, 31), "Licensed under CC BY-NC 4.0.", *[prose(9, i) for i in range(40, 70)]])
    table = docs(spark, [f"Title\n\n{gpl}\n\nEnd", bsd, lesser, lines, "Released under the MIT\n\nLicense."])
    found = licences.find_licences(table, licences.train(table)).distinct().collect()
    assert {(r.doc_id, r.family) for r in found} == {(0, "gpl"), (1, "bsd"), (2, "lgpl"), (3, "mit"), (3, "cc-by-nc")} and len(found) == 5
    assert {r.paragraph for r in found if r.doc_id == 3} == {30, 32}


def test_classifiers_on_documents_that_they_did_not_learn_from(spark):
    folder = data_dir("sf0.1" if os.path.isdir(data_dir("sf0.1")) else "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    for run, label, least in ((queries.toxicity_scores, "toxic", 0.97), (queries.quality_scores, "quality", 0.97)):
        judged = run(spark, folder).where("held_out").join(labels, "doc_id")
        assert judged.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] >= least


def test_samples_are_bounded_when_ids_repeat(spark):
    table = spark.createDataFrame([(i % 3, f"text {i}") for i in range(300)], "doc_id long, text string")
    labels = spark.createDataFrame([(0, 1), (1, 0), (2, 1)], "doc_id long, toxic int")
    assert samples.labelled_sample(table, labels, "toxic", 2).count() == 2


def test_classifiers_without_labels_or_text(spark):
    table = docs(spark, ODD_TEXTS)
    none = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert toxicity.score(table, toxicity.train(table, none)).where("score between 0 and 1").count() == table.count()
    assert quality_classifier.score(table, quality_classifier.train(table, none)).where("score between 0 and 1").count() == table.count()


def test_unfinished_files_are_not_seen(scratch_dir):
    with pytest.raises(ValueError), files.finished_file(scratch_dir, "a.bin") as out:
        out.write(b"half")
        raise ValueError
    assert files.list_files(scratch_dir, ".bin") == [] and os.listdir(scratch_dir) == []
