"""Near-duplicate documents by SimHash fingerprints and a pigeonring search.

A fingerprint is cut into ``segments`` equal parts on a ring. If two fingerprints differ in at most
``d`` bits, then from some part on every chain of the next ``l`` parts differs in at most
``l * d / segments`` bits. Rounded down, these budgets are 0 for the first parts and 1 for some
more: those parts, all but any one of the latter, are equal and form a join key far longer than
one part. The remaining budgets prune within a key before the last one, the whole distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.components import connected_components
from stratus.llm.storage import free_name, stored
from stratus.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEGMENTS = 8
HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 14


def fingerprint(text: bytes, width: int = SHINGLE_WORDS) -> int:
    """SimHash of the XXH64 values of all word shingles, repeats included; 0 without words."""
    words = text.lower().split()  # on bytes, both touch ASCII only
    if not words:
        return 0
    n = max(1, len(words) - width + 1)
    shingles = map(b" ".join, zip(*(islice(words, k, None) for k in range(width)))) if len(words) >= width else iter([b" ".join(words)])
    ones = np.zeros(64, np.int64)
    while (hashes := np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in islice(shingles, SHINGLES_AT_ONCE)), "<u8")).size:
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = SHINGLE_WORDS) -> DataFrame:
    """``(id, fingerprint)`` per row; a null text has no words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", width) for t in batch.column(1).cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long")


def chain_budgets(max_distance: int, segments: int) -> list[int]:
    """Most bits in which the first 1, 2, ... parts of a chain may differ."""
    return [length * max_distance // segments for length in range(1, segments + 1)]


def _key_masks(budgets: list[int], bits: int) -> list[int]:
    """Masks of the parts that are equal in any chain within the budgets: those before the first
    difference is allowed, and all but one of those where one is."""
    exact, one = budgets.count(0), sum(b <= 1 for b in budgets)
    if not exact:
        raise ValueError("segments must outnumber max_distance")
    part = (1 << bits) - 1
    whole = (1 << bits * one) - 1
    return [whole & ~(part << bits * k) for k in range(exact, one)] or [whole]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def near_links(prints: DataFrame, max_distance: int = MAX_DISTANCE, segments: int = SEGMENTS) -> DataFrame:
    """Edges ``(a, b)`` that connect all distinct ``fingerprint`` values within ``max_distance`` bits.

    Within a key, members that are linked, directly or through others, are tied to one of them:
    the edges grow with the members, not with their pairs, and join the same components.
    """
    bits = 64 // segments
    budgets = chain_budgets(max_distance, segments)
    tests = [(np.uint64((1 << bits * (k + 1)) - 1), b) for k, b in enumerate(budgets) if b and (k + 1 == segments or budgets[k + 1] > b)]
    masks = _key_masks(budgets, bits)

    def turned(start: int):
        return F.col("fingerprint") if not start else F.shiftrightunsigned("fingerprint", start * bits).bitwiseOR(F.shiftleft("fingerprint", 64 - start * bits))

    keys = [F.struct(F.lit(start * len(masks) + k).alias("chain"), turned(start).bitwiseAND(F.lit(_signed(mask))).alias("part"), turned(start).alias("turned"))
            for start in range(segments) for k, mask in enumerate(masks)]
    spread = prints.repartition(int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")))  # each print makes many keys
    buckets = (spread.select(F.explode(F.array(*keys)).alias("k")).select("k.*")
               .groupBy("chain", "part").agg(F.collect_list("turned").alias("members")).filter(F.size("members") > 1))

    def ties(members: np.ndarray) -> Iterator[tuple[int, int]]:
        """Walk the links from one member to the next; whoever is reached isn't compared again."""
        while members.size > 1:
            centre, members = members[0], members[1:]
            reached = [centre]
            while reached and members.size:
                apart = members ^ reached.pop()
                near = np.ones(members.size, bool)
                for mask, budget in tests:
                    near[near] = np.bitwise_count(apart[near] & mask) <= budget
                yield from ((centre, m) for m in members[near])
                reached.extend(members[near])
                members = members[~near]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(a, b, chain // len(masks) * bits) for chain, members in zip(batch.column(0).to_pylist(), batch.column(1))
                     for a, b in ties(members.values.to_numpy(zero_copy_only=False).view(np.uint64))]
            a, b, back = (np.array([f[k] for f in found], np.uint64) for k in range(3))
            unturned = [(x << back | x >> (np.uint64(64) - back) % np.uint64(64)) if x.size else x for x in (a, b)]
            yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in unturned], ["a", "b"])

    return buckets.select("chain", "members").mapInArrow(run, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = SHINGLE_WORDS,
                    max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``(id, fingerprint, component_id)`` per row of ``docs``, the component being the smallest id
    reachable over fingerprints that differ in at most ``max_distance`` bits.

    Equal fingerprints are one node of the graph, so thousands of copies cost one search. Null and
    blank texts share the fingerprint 0. Null ids get a component too, but none is named after
    them unless it has no other. An empty table gives an empty result; other columns are ignored.
    """
    prints = stored(fingerprints(docs, id_col, text_col, width), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("first"))
    roots = connected_components(near_links(distinct, max_distance))
    nodes = (distinct.join(roots, distinct.fingerprint == roots.node, "left")
             .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    named = nodes.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = stored(nodes.join(named, "root").select("fingerprint", "component_id"), "classes")
    return prints.join(classes, "fingerprint").select("id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, width: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` without near-duplicates: of each component the document with the smallest ``doc_id``
    stays. Rows that share a ``doc_id`` are one document; rows without one all stay."""
    first = near_duplicates(docs, width=width, max_distance=max_distance).filter("id = component_id")
    kept = free_name("kept", docs.columns)
    with_id = docs.filter("doc_id is not null").join(first.select(F.col("id").alias(kept)).distinct(), F.col("doc_id") == F.col(kept), "left_semi")
    return with_id.unionAll(docs.filter("doc_id is null"))


def run_simhash_near_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate component of every document."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
