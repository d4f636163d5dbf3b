"""Importance resampling, the word tokenizer and hard negatives against plain versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

from tidemark.llm import hard_negatives, importance, queries, word_bpe

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, score string, rank string, hashed string"


def words(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def made_up(spark, texts):
    """Documents with columns whose names clash with the operators' own, and a null id."""
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in enumerate(texts)] + [(None, "no id here", None, None, None)], DOCS)


@pytest.mark.parametrize("text", ["", "one", "Hello, the World é1 ab-c déjà 漢字 x", "a" * 70000 + " b " + "c" * 300, "x x x x"])
def test_ngram_crcs_follow_from_running_ones(text):
    found = words(text)
    n, crcs = importance.hash_ngrams(text.encode(), 3)
    assert n == len(found)
    assert crcs.tolist() == [crc32(" ".join(found[i : i + k]).encode()) for k in (1, 2, 3) for i in range(len(found) - k + 1)]


def sample_plainly(texts, target, longest, buckets, percent, min_words, key):
    """The definition of the sample, one document at a time."""
    hashed = lambda t: [crc32(" ".join(words(t)[i : i + k]).encode()) % buckets for k in range(1, longest + 1) for i in range(len(words(t)) - k + 1)]
    corpus, wanted = (Counter(b for t in ts for b in hashed(t)) for ts in (texts.values(), target))
    s_all, t_all = corpus.total(), wanted.total()
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (s_all + buckets) / ((corpus[b] + 1) * (t_all + buckets))))
    rows = {}
    for i, text in texts.items():
        found = hashed(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        part = int(hashlib.sha256(f"{key}:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows[i] = [i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((part + 0.5) / 2**32))), None]
    able = sorted((r for i, r in rows.items() if len(words(texts[i])) >= min_words), key=lambda r: (-r[3], r[0] is None, r[0]))
    for place, row in enumerate(able[: len(able) * percent // 100], 1):
        row[4] = place
    return sorted(map(tuple, rows.values()), key=str)


def test_sample_equals_its_definition(spark):
    pick = random.Random(4)
    texts = [None, "", "...", *[" ".join(pick.choice(["Zug", "bahn", "é", "x1", "the", "of"]) for _ in range(pick.randrange(1, 9))) for _ in range(60)]]
    target = spark.createDataFrame([("the of", 1), (None, 2)], "text string, hashed int")
    options = dict(longest=2, buckets=50, percent=30, min_words=3, key="k")
    got = importance.resample(made_up(spark, texts), target, **options)
    known = dict(enumerate(texts)) | {None: "no id here"}
    assert sorted(map(tuple, got.collect()), key=str) == sample_plainly(known, ["the of"], *options.values())
    assert importance.resample(made_up(spark, texts).limit(0), target).count() == 0
    assert importance.resample(made_up(spark, texts), target.limit(0), percent=100, min_words=0).where("rank is null").count() == 0


ODD_TEXTS = [
    None, "", " \n ", "Hello  World's 123 ab!! ", "a<|endoftext|>b<|startoftext|>", "<|endoftext|", "ΣΑΣ Σ İx ΟΔΟΣ", "é 漢字 😀 x²\u0085y\x1cz",
    "z" * 3000, "!?" * 500, "word " * 2000, "don't we'll I'M",
]


def test_words_are_encoded_as_the_library_does(spark):
    library = tokenizers.Tokenizer.from_file(word_bpe.vocabulary_file())
    texts = dict(enumerate(ODD_TEXTS)) | {None: "no id here"}
    rows = word_bpe.tokenize(made_up(spark, ODD_TEXTS), word_bpe.vocabulary_file()).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids and row.n_tokens == len(ids)
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
    assert word_bpe.tokenize(made_up(spark, []).limit(0), word_bpe.vocabulary_file()).count() == 0


def mine_plainly(rows, step, positives, negatives):
    """Every anchor scored against every row."""
    once = {}
    for i, vector, label in rows:
        if None not in (i, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            once[i] = min(once.get(i, (label, [math.inf])), (label, [math.floor(256 * x) for x in vector]))
    out = []
    for a, (label, vector) in once.items():
        if a % step:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, l) for i, (l, v) in once.items() if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [s for s in scored if s[2] != label and -50 * p <= -100 * s[0] <= -95 * p]
            out += [(a, positive, n, s[1], -p, -s[0]) for n, s in enumerate(fits[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_negatives_equal_a_full_comparison(spark, spread):
    pick = random.Random(7)
    centres = [[pick.gauss(0, 1) for _ in range(10)] for _ in range(6)]
    vector = lambda i: [c + pick.gauss(0, spread) for c in centres[i % 6]]
    rows = [(i, vector(i), pick.randrange(3)) for i in range(300)]
    rows += [(500 + i, rows[6][1], i % 2) for i in range(40)]  # copies, so scores tie
    rows += [(5, [9.0] * 10, 2), (None, [1.0], 1), (901, None, 1), (902, [1.0], None), (903, [math.nan] * 10, 1), (904, [None] * 10, 1), (905, [], 1), (906, [3.0, 1.0], 0), (910, [math.inf], 0)]
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], "vec_id long, embedding array<double>, label int, row string, id string")
    got = hard_negatives.mine(table, F.col("vec_id") % 5 == 0, positives=4, negatives=2)
    assert sorted(map(tuple, got.collect())) == mine_plainly(rows, 5, 4, 2)
    assert hard_negatives.mine(table.limit(0), F.col("vec_id") % 5 == 0).count() == 0


def test_summaries_rule_out_rows_before_scoring():
    """Among well-parted groups, only rows of the anchor's own group are scored."""
    pick = np.random.default_rng(1)
    centres = np.repeat(np.eye(8) * 1000, 8, axis=1)
    vectors = np.floor(np.repeat(centres, 50, axis=0) + pick.normal(0, 5, (400, 64)))
    block = hard_negatives.Block(np.arange(400), np.zeros(400, dtype=int), vectors)
    summaries = [hard_negatives.summarise(vectors[:1], s) for s in hard_negatives.SEGMENTS]
    left = block.possible(np.arange(400), summaries, np.array([5e6]), np.array([np.inf]))
    assert left.tolist() == list(range(50))


def test_ready_made_runs_name_their_columns(spark, tmp_path):
    made_up(spark, ["some words " * 20, "x"]).select("doc_id", "text").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, "some words")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert queries.benchmark_like_sample(spark, str(tmp_path)).columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert queries.word_token_digests(spark, str(tmp_path)).columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
