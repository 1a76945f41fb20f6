"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

A fingerprint has 64 bits; a bit is set if more than half of the hashes of the
text's word shingles have it set. Documents are linked if their fingerprints
differ in at most ``distance`` bits, and groups are the connected components.

Pairs are found through structured bit masks. Every bit position gets a non-zero
code of ``distance`` + 1 bits, and the mask of table v keeps the positions whose
code has odd overlap with v. The codes of at most ``distance`` differing positions
cannot span all codes, so some v has even overlap with each of them: in that
table the two fingerprints agree on every kept bit. Every pair within the distance
therefore meets in some table, with no chance involved.

Equal fingerprints are merged first, so exact copies cost nothing. In one bucket a
walk over still unlinked fingerprints emits one link per fingerprint, never all
pairs. A bucket with more than ``most`` different fingerprints is split over tasks:
two fingerprints within the distance share a centre at half the distance from
both, so grouping by all such centres finds the same groups. For an odd distance
one of the two is a bit closer to the centre, and only such pairs are linked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import components
from .flat_text import as_binary
from .shared_tables import free_name, stored

SEED = 42
BITS = 64
HASHES_AT_ONCE = 1 << 15


def shingle_hashes(text: bytes, shingle: int) -> np.ndarray:
    """XXH64 of every run of ``shingle`` lower-cased words; a shorter text is one shingle, no word none."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    size = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[:len(words) - size + 1].tolist(), (ends[size - 1:] - 1).tolist())
    return np.fromiter((digest(joined[a:b], SEED) for a, b in spans), np.uint64, len(words) - size + 1)


def fingerprint_of(hashes: np.ndarray) -> int:
    """The bits set in more than half of the hashes, as an unsigned number."""
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[i:i + HASHES_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: str = "text", shingle: int = 4) -> Column:
    """The 64-bit fingerprint of a text as a long; null and word-less texts have 0."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        prints = (fingerprint_of(shingle_hashes(t.as_py(), shingle)) for t in as_binary(texts))
        return pa.array(np.fromiter(prints, np.uint64, len(texts)).view(np.int64))

    return simhash(F.col(text))


def covering_masks(distance: int) -> list[int]:
    """One 64-bit mask per table, as signed longs."""
    codes = [1 + i % (2 ** (distance + 1) - 1) for i in range(BITS)]
    masks = [sum(1 << i for i, code in enumerate(codes) if (code & v).bit_count() % 2)
             for v in range(1, 2 ** (distance + 1))]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def bucket_links(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (member, root) that join all fingerprints of a bucket connected by steps within the distance."""
    members, roots, rest = [], [], prints
    while len(rest) > 1:
        root, rest = rest[0], rest[1:]
        reached = [root]
        while reached and len(rest):
            near = np.bitwise_count(rest ^ reached.pop()) <= distance
            found, rest = rest[near], rest[~near]
            reached.extend(found)
            members.append(found)
            roots.append(np.full(len(found), root))
    empty = np.zeros(0, np.uint64)
    return np.concatenate(members or [empty]), np.concatenate(roots or [empty])


def _scan_buckets(distance: int, most: int):
    """Links within buckets, for rows sorted by (place, kept); too large buckets come out as they are."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple[np.ndarray, ...]] = []
        open_, held, large = None, [], False

        def large_rows(prints: np.ndarray) -> None:
            out.append((prints, np.zeros(len(prints), np.uint64), np.full(len(prints), open_[0], np.int32)))

        def close() -> None:
            nonlocal held
            if held and large:
                large_rows(np.concatenate(held))
            elif held:
                a, b = bucket_links(np.concatenate(held), distance)
                out.append((a, b, np.full(len(a), -1, np.int32)))
            held = []

        def flush() -> pa.RecordBatch:
            a, b, place = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (zip(*out) if out else ([], [], [])))
            out.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(a.astype(np.uint64).view(np.int64)), pa.array(b.astype(np.uint64).view(np.int64)),
                 pa.array(place.astype(np.int32))], ["a", "b", "place"])

        for batch in batches:
            place, kept, prints = (batch.column(c).to_numpy() for c in ("place", "kept", "print"))
            prints = prints.view(np.uint64)
            cuts = np.flatnonzero((np.diff(place) != 0) | (np.diff(kept) != 0)) + 1
            starts, stops = np.append(0, cuts), np.append(cuts, len(place))
            sizes = stops - starts
            whole = np.flatnonzero(sizes[1:-1] == 2) + 1
            a, b = prints[starts[whole]], prints[starts[whole] + 1]
            near = np.bitwise_count(a ^ b) <= distance
            out.append((b[near], a[near], np.full(int(near.sum()), -1, np.int32)))
            ends = {0, len(starts) - 1}
            for i in np.union1d(np.flatnonzero(sizes > 2), list(ends)):
                key = (int(place[starts[i]]), int(kept[starts[i]]))
                if key != open_:
                    close()
                    open_, large = key, False
                held.append(prints[starts[i]:stops[i]])
                if large or sum(map(len, held)) > most:
                    large = True
                    close()
            yield flush()
        close()
        yield flush()

    return scan


def _centre_links(rows: DataFrame, masks: list[int], distance: int) -> DataFrame:
    """Links for buckets that are too large to walk: fingerprints whose flips to a shared centre add up to at most the distance."""
    flips = [(v, sum(1 << i for i in bits)) for v, mask in enumerate(masks) for r in range((distance + 1) // 2 + 1)
             for bits in combinations([i for i in range(BITS) if not mask >> i & 1], r)]
    steps = rows.sparkSession.createDataFrame(
        [(v, f - (1 << BITS) if f >> (BITS - 1) else f) for v, f in flips], "place int, flip long")
    centred = rows.join(F.broadcast(steps), "place").select(
        "place", F.col("print").bitwiseAND(F.element_at(F.array(*map(F.lit, masks)), F.col("place") + 1)).alias("kept"),
        F.col("print").bitwiseXOR(F.col("flip")).alias("centre"), F.col("print").alias("a"),
        F.when(F.bit_count("flip") <= distance // 2, F.col("print")).alias("close"))
    shared = centred.groupBy("place", "kept", "centre").agg(F.min("close").alias("b"), F.count("*").alias("n")).where("n > 1")
    return centred.join(shared, ["place", "kept", "centre"]).select("a", "b").where("a <> b").distinct()


def links(prints: DataFrame, distance: int = 4, most: int = 50_000) -> DataFrame:
    """Links (a, b) that connect all distinct ``print`` values within ``distance`` bits of one another."""
    masks = covering_masks(distance)
    tables = F.explode(F.array(*[F.struct(F.lit(v).alias("place"), F.col("print").bitwiseAND(F.lit(m)).alias("kept"))
                                 for v, m in enumerate(masks)])).alias("t")
    buckets = (prints.select("print", tables).select("t.place", "t.kept", "print")
               .repartition("place", "kept").sortWithinPartitions("place", "kept", "print"))
    found = stored(buckets.mapInArrow(_scan_buckets(distance, most), "a long, b long, place int"), "simhash-links")
    near = found.where("place < 0").select("a", "b")
    large = found.where("place >= 0").select("place", F.col("a").alias("print"))
    return near if large.isEmpty() else near.unionByName(_centre_links(large, masks, distance))


def group_prints(prints: DataFrame, distance: int = 4, most: int = 50_000) -> DataFrame:
    """(print, root) for every distinct non-null ``print``: fingerprints of one group share the root."""
    prints = prints.select("print").distinct()
    roots = components(links(prints, distance, most)).withColumnRenamed("node", "print")
    return prints.join(roots, "print", "left").select("print", F.coalesce("root", "print").alias("root"))


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Every document's ``doc_id``, ``print`` and ``component_id``, the smallest doc_id of its group.

    Null and word-less texts have fingerprint 0 and are linked like any other.
    Documents without a doc_id take part; a group that has only such documents has
    a null component_id. Repeated rows come out as often as they went in.
    """
    prints = stored(docs.select("doc_id", fingerprint("text", shingle).alias("print")), "simhash")
    roots = stored(group_prints(prints, distance), "simhash-groups")
    first = prints.join(roots, "print").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return prints.join(roots.join(first, "root").drop("root"), "print").select("doc_id", "print", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Keep one document of every group: that with the smallest doc_id (nulls last), then content hash.

    All columns of the kept document stay as they are, whatever their names. Of
    rows equal in every column one stays.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns]
    keys = {free_name(docs, "_own"): F.xxhash64(*columns), free_name(docs, "_own_2"): F.xxhash64(F.lit(1), *columns)}
    slim = stored(docs.select("doc_id", fingerprint("text", shingle).alias("print"),
                              *[value.alias(name) for name, value in keys.items()]), "simhash")
    rank = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", *keys)
    best = (slim.join(group_prints(slim, distance), "print").groupBy("root").agg(F.min(rank).alias("best"))
            .select(*[F.col(f"best.{name}") for name in keys]))
    return docs.withColumns(keys).join(best, list(keys), "left_semi").dropDuplicates(list(keys)).drop(*keys)
