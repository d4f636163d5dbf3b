"""Near-duplicate texts by SimHash.

A text's fingerprint has 64 bits.  Each run of ``shingle`` words is hashed, and a
bit is set where more than half of the hashes have it, so texts that share most of
their wording differ in few bits.  Texts whose fingerprints differ in at most
``radius`` bits are linked, and linked texts form groups.

Only distinct fingerprints are compared, so exact copies cost nothing.  Split into
``radius + 2`` blocks, two fingerprints within the radius agree in two blocks at
least.  Fingerprints that agree in two blocks form tiles by their number of set bits,
which differs by at most the radius as well; tiles further apart are never
paired.  A pair of tiles is compared in full with exclusive-or and bit counts.
Large tiles are cut into parts of bounded size, whose pairs are dealt out over
the tasks, and only as many links leave a pair of tiles as its groups need.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.components import connected_components
from tidemark.sources.storage import cut_lineage

SEED = 42
TILE = 4096


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a text: A-Z lower-cased, words parted by ASCII white space, 64-bit XXH64 of each shingle."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda a, b: a + b + 1))
    last = ends[min(shingle, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip([0, *(e + 1 for e in ends)], last)), dtype=np.uint64, count=len(last))
    counts = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), TILE):
        block = hashes[i : i + TILE].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``fingerprint`` (the 64 bits as a signed long) of every whole text; null and empty texts have zero."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column(1)), dtype=np.uint64, count=batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=[id_col, "fingerprint"])

    schema = T.StructType([docs.schema[id_col], T.StructField("fingerprint", T.LongType())])
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(run, schema)


def forest(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Compares every fingerprint of ``left`` with every one of ``right``; returns links that join the same groups, without spare ones."""
    links, group, nodes = [], None, None
    rows = max(1, (1 << 20) // max(1, len(right)))
    for i in range(0, len(left), rows):
        apart = left[i : i + rows, None] ^ right[None, :]
        near = (np.bitwise_count(apart) <= radius) & (apart != 0)
        if not near.any():
            continue
        if group is None:
            nodes, at = np.unique(np.concatenate([left, right]), return_inverse=True)
            a, b, group = at[: len(left)], at[len(left) :], np.arange(len(nodes))
        for r in np.flatnonzero(near.any(axis=1)):
            own, found = a[i + r], b[near[r]]
            groups, first = np.unique(group[found], return_index=True)
            other = groups != group[own]
            if other.any():
                links += [(own, found[f]) for f in first[other]]
                group[np.isin(group, groups)] = group[own]
    if not links:
        return left[:0], right[:0]
    u, v = np.array(links).T
    return nodes[u], nodes[v]


def link_fingerprints(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links (a, b) that join all distinct values of ``fingerprint`` within ``radius`` bits of each other, directly or through others."""
    blocks = radius + 2
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    bits = [F.shiftrightunsigned("fingerprint", a).bitwiseAND((1 << (b - a)) - 1) for a, b in zip(edges, edges[1:])]
    distinct = prints.select("fingerprint").where("fingerprint is not null").distinct()
    buckets = F.array(*[F.xxhash64(F.lit(i), F.lit(j), bits[i], bits[j]) for i, j in combinations(range(blocks), 2)])
    keyed = distinct.select("fingerprint", F.bit_count("fingerprint").cast("int").alias("ones"), F.explode(buckets).alias("bucket"))
    shared = keyed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket")
    keyed = cut_lineage(keyed.join(shared, "bucket"))
    tile = ["bucket", "ones"]
    sizes = keyed.groupBy(*tile).agg(F.count(F.lit(1)).alias("size")).withColumn("parts", F.ceil(F.col("size") / TILE).cast("int"))
    # A tile meets itself and the tiles with up to ``radius`` more set bits.
    pairs = (
        sizes.select("bucket", F.col("ones").alias("low"), F.col("parts").alias("low_parts"), F.explode(F.sequence("ones", F.col("ones") + radius)).alias("ones"))
        .join(sizes, tile)
        .where("low < ones or size > 1")
        .select("bucket", "low", F.col("ones").alias("high"), "low_parts", F.col("parts").alias("high_parts"))
    )
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    sides = []
    for side, other in (("low", "high"), ("high", "low")):
        own = pairs.select("bucket", F.col(side).alias("ones"), F.col(f"{side}_parts").alias("parts"), "low", "high", F.explode(F.sequence(F.lit(0), F.col(f"{other}_parts") - 1)).alias("met"))
        met = keyed.join(own, tile)
        low_part, high_part = (part, F.col("met")) if side == "low" else (F.col("met"), part)
        sides.append(met.select("bucket", "low", "high", low_part.alias("i"), high_part.alias("j"), F.lit(side == "low").alias("left"), "fingerprint"))
    # Pairs whose hashes clash meet in one group, which only compares a little more.
    pair = F.xxhash64("bucket", "low", "high", "i", "j").alias("pair")
    dealt = sides[0].unionByName(sides[1]).where("low < high or i <= j").select(pair, "left", "fingerprint")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for left, prints in _whole_groups(batches):
            a, b = forest(prints[left], prints[~left], radius)
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    return dealt.repartition("pair").sortWithinPartitions("pair").mapInArrow(compare, "a long, b long")


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Side and fingerprint of the rows of each pair of tiles, from a stream sorted by pair."""
    held = None
    for batch in batches:
        rows = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        if held is not None:
            rows = [np.concatenate(c) for c in zip(held, rows)]
        pair, left, prints = rows
        cuts = [0, *(np.flatnonzero(pair[1:] != pair[:-1]) + 1).tolist()]
        for a, b in zip(cuts, cuts[1:]):
            yield left[a:b], prints[a:b].view(np.uint64)
        held = [c[cuts[-1] :] for c in rows]
    if held is not None:
        yield held[1], held[2].view(np.uint64)


def near_duplicates(docs: DataFrame, *, shingle: int = 3, radius: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest id in its group.

    A text without words has the fingerprint zero and is linked like any other;
    a text shorter than a shingle is hashed whole.  Repeated ids give a row each.  Null ids
    give a row, too, and never name a group that has another id.  An empty table
    gives no rows; other columns are ignored.
    """
    prints = cut_lineage(fingerprints(docs, shingle, id_col, text_col))
    groups = connected_components(link_fingerprints(prints, radius))
    least = prints.groupBy("fingerprint").agg(F.min(id_col).alias("least"))
    linked = least.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    linked = linked.withColumn("component", F.coalesce("component", "fingerprint"))
    named = linked.groupBy("component").agg(F.min("least").alias("component_id"))
    named = linked.join(named, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(id_col, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
