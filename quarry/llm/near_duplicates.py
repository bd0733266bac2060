"""Exact Jaccard join of word n-gram sets by partitioning the universe.

Sets that are similar differ in few members.  Members are dealt into segments
by hash, so two similar sets must agree in one of enough segments (pigeonhole),
or differ in a single member of a segment that also lists its one-deletion
neighbours.  Agreeing pairs are then verified exactly on the texts.

Sets are grouped into size bands.  A scheme, one for each band, covers the pairs
whose larger set lies in it.  Its cheapest split into plain segments and
segments with neighbours depends on how many documents the band has.

The universe of a band of long sets is first cut into slices of some hundred members.
Similar sets differ in one of them by no more than their average, so each slice has
segments for that many differences only, and a sketch of fixed size that screens pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.textbytes import LOWER, WHITE_SPACE, SpanHasher, mix, pieces, word_spans
from quarry.sources.tables import read_table
from quarry.workspace import durable, passing_tables


@dataclass
class Shingler:
    """Sets of hashed ``words``-word shingles; a shorter text is one shingle."""

    words: int

    def sets(self, hasher: SpanHasher, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(members, bounds): row ``i`` has the distinct members ``bounds[i]`` up to ``bounds[i + 1]``."""
        starts, ends, bounds = word_spans(data, offsets, WHITE_SPACE)
        counts = np.diff(bounds)
        if not len(starts):
            return np.zeros(0, np.uint64), bounds
        word = hasher.spans(LOWER[data], starts, ends)
        row = np.repeat(np.arange(len(counts)), counts)
        at = np.arange(len(word))
        length = np.minimum(self.words, counts)[row]
        whole = at + length <= bounds[1:][row]
        at, row, length = at[whole], row[whole], length[whole]
        member = word[at]
        for j in range(1, self.words):
            more = length > j
            member[more] = mix(member[more]) + word[at[more] + j]
        member = mix(member + length.astype(np.uint64))
        _, first = np.unique(member ^ mix(row.astype(np.uint64)), return_index=True)
        first.sort()
        return member[first], np.searchsorted(row[first], np.arange(len(counts) + 1))


def sums_by(slot: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    out = np.zeros(size, np.uint64)
    np.add.at(out, slot, values)
    return out


@dataclass
class Scheme:
    """In each of ``slices`` slices ``near`` segments with one-deletion neighbours, which
    count double, then ``plain`` ones.  Similar sets agree in more than ``SLACK`` of them
    in some slice, so a set may spare that many matches in each: those on empty segments,
    then those on common ones."""

    near: int
    plain: int
    slices: int = 1


SLACK = 3
#: Members of a slice at most, on average.
SLICE = 700


def cheapest_scheme(largest: int, percent: int, documents: int, slices: int = 1, overlap: float = 0.1) -> Scheme | None:
    """The split with the fewest signatures plus expected false partners.

    Sets up to size ``largest`` that reach the similarity differ in at most
    ``apart`` members; if that is 0 only equal sets do, which need no index.
    ``overlap`` is the assumed chance that two documents of a band share a member.
    """
    most = 2 * (100 - percent) * largest // (100 + percent)
    apart, best = most // slices, None
    for near in range((min(apart, 8) + 1 + SLACK) // 2 + 1) if most else ():
        plain = max(0, apart + 1 + SLACK - 2 * near)
        size = largest / slices / (near + plain)
        rows = plain + near * (1 + size)
        partners = documents * (plain * overlap**size + near * (1 + size) * overlap ** max(0, size - 1))
        if best is None or rows + partners < best[0]:
            best = (rows + partners, Scheme(near, plain, slices))
    return best and best[1]


def slice_of(members: np.ndarray, slices: int) -> np.ndarray:
    return (mix(members + np.uint64(33)) % np.uint64(slices)).astype(np.int64)


@dataclass
class Bands:
    """Size bands, so wide that a partner lies in the same band or the next."""

    percent: int

    @property
    def ratio(self) -> float:
        return max(1.4, 100 / self.percent + 1e-9)

    def slices(self, band: int) -> int:
        return math.ceil(self.ratio ** (band + 1) / SLICE)

    def split(self, members: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """(band, sets, members, set of each member) for all bands where a set may be half of
        a similar pair: its own and, if larger partners may lie there, the next."""
        sizes = np.diff(bounds)
        band, top = (np.floor(np.log(np.maximum(n, 1)) / math.log(self.ratio) + 1e-9).astype(int) for n in (sizes, sizes * 100 / self.percent))
        row = np.repeat(np.arange(len(sizes)), sizes)
        for number in np.unique(np.concatenate([band, top])).tolist():
            own = (sizes > 0) & ((band == number) | (top == number))
            inside = own[row]
            yield number, np.flatnonzero(own), members[inside], (np.cumsum(own) - 1)[row[inside]]


def part(band: int, slices: np.ndarray) -> np.ndarray:
    """One number for a band and a slice of it."""
    return slices * 64 + band


@dataclass
class Index:
    bands: Bands
    schemes: dict[int, Scheme | None]

    def signatures(self, members: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(signatures, rows, notes) of all sets.  A note packs the part, how many
        matches the set may still spare there, and how many this one counts for."""
        found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for band, sets, own, row in self.bands.split(members, bounds):
            scheme = self.schemes.get(band)
            if scheme and len(sets):
                signature, at, at_slice, note = self.of_scheme(own, row, len(sets), scheme)
                found.append((mix(signature + np.uint64(band)), sets[at], note + 16 * part(band, at_slice)))
        return tuple(map(np.concatenate, zip(*found)))

    @staticmethod
    def of_scheme(members: np.ndarray, row: np.ndarray, rows: int, scheme: Scheme) -> tuple[np.ndarray, ...]:
        width = scheme.near + scheme.plain
        segment = (mix(members + np.uint64(77)) % np.uint64(width)).astype(np.int64)
        slot, size = (row * scheme.slices + slice_of(members, scheme.slices)) * width + segment, rows * scheme.slices * width
        sums, count = sums_by(slot, members, size), np.bincount(slot, minlength=size)
        near = np.arange(size) % width < scheme.near
        salt = mix((np.arange(size) % (width * scheme.slices)).astype(np.uint64))
        bare = np.where(near, 2 * (count <= 1), count == 0).reshape(-1, width).sum(axis=1)
        spared = np.repeat(bare <= SLACK, width)
        own = np.flatnonzero((count > 0) | ~spared)
        less = np.flatnonzero(near[slot] & ((count[slot] > 1) | ~spared[slot]))
        signature = np.concatenate([sums[own] ^ salt[own], (sums[slot[less]] - members[less]) ^ salt[slot[less]]])
        at = np.concatenate([own, slot[less]])
        room = np.maximum(0, SLACK - bare)[at // width]
        return signature, at // width // scheme.slices, at // width % scheme.slices, room * 4 + 1 + near[at]


def fingerprints(members: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One number for each set; 0 for the empty one."""
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    return mix(sums_by(row, mix(members + np.uint64(5)), len(bounds) - 1)).view(np.int64)


#: Long columns of a parity sketch.
SKETCH = [f"k{i}" for i in range(8)]


def parities(members: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """A row of bits for each group of members: a bit tells if an odd number of them falls on it.

    A member that only one of two groups has turns one bit, so the groups differ in at
    least as many members as their sketches in bits.
    """
    bits = 64 * len(SKETCH)
    slot = row * bits + (mix(members + np.uint64(9)) % np.uint64(bits)).astype(np.int64)
    odd = np.bincount(slot, minlength=rows * bits).reshape(rows, bits) & 1
    return np.packbits(odd.astype(np.uint8), axis=1).view(np.int64)


def sketches(bands: Bands, members: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(rows, counts): part, slices of its band, and parity sketch, for every set one after the other."""
    at, found = [np.zeros(0, np.int64)], [np.zeros((0, 2 + len(SKETCH)), np.int64)]
    for band, sets, own, row in bands.split(members, bounds):
        slices = bands.slices(band)
        number = np.tile(np.arange(slices), len(sets))
        bits = parities(own, row * slices + slice_of(own, slices), len(number))
        found.append(np.column_stack([part(band, number), np.full(len(number), slices), bits]))
        at.append(np.repeat(sets, slices))
    place = np.concatenate(at)
    return np.concatenate(found)[np.argsort(place, kind="stable")], np.bincount(place, minlength=len(bounds) - 1)


def describe_sets(words: int, bands: Bands):
    names = ["part", "slices", *SKETCH]

    def describe(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher, shingler = SpanHasher(), Shingler(words)
        for text in texts:
            prints, sizes, rows, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros((0, len(names)), np.int64)], [np.zeros(1, np.int64)]
            for data, offsets in pieces(text):
                members, bounds = shingler.sets(hasher, data, offsets)
                prints.append(fingerprints(members, bounds))
                sizes.append(np.diff(bounds))
                for kept, new in zip((rows, counts), sketches(bands, members, bounds)):
                    kept.append(new)
            values = pa.StructArray.from_arrays([pa.array(x) for x in np.concatenate(rows).T], names)
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)), pa.int32()), values)
            yield pa.StructArray.from_arrays([pa.array(np.concatenate(prints)), pa.array(np.concatenate(sizes)), lists], ["set_id", "n", "sketches"])

    return F.arrow_udf(describe, f"struct<set_id:long,n:long,sketches:array<struct<{','.join(f'{k}:long' for k in names)}>>>")


def list_signatures(words: int, index: Index):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, shingler, seen = SpanHasher(), Shingler(words), set()
        for batch in batches:
            for data, offsets in pieces(batch["text"]):
                members, bounds = shingler.sets(hasher, data, offsets)
                signature, row, note = index.signatures(members, bounds)
                prints = fingerprints(members, bounds)
                new = np.array([p not in seen and not seen.add(p) for p in prints.tolist()], bool)[row]  # copies say nothing new
                columns = signature.view(np.int64)[new], prints[row][new], note.astype(np.int32)[new]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["signature", "set_id", "note"])

    return emit


def list_members(words: int):
    def members(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher, shingler = SpanHasher(), Shingler(words)
        for text in texts:
            found = [shingler.sets(hasher, data, offsets) for data, offsets in pieces(text)]
            sizes = np.concatenate([[0], *[np.diff(bounds) for _, bounds in found]])
            values = np.concatenate([np.zeros(0, np.uint64), *[own for own, _ in found]]).view(np.int64)
            yield pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), pa.array(values))

    return F.arrow_udf(members, "array<long>")


def may_match(a: str, b: str, percent: int) -> str:
    """SQL condition on the columns ``a`` and ``b`` (patterns) that every similar pair meets in some slice."""
    apart = " + ".join(f"bit_count({a.format(k)} ^ {b.format(k)})" for k in SKETCH)
    n, m = a.format("n"), b.format("n")
    few = f"({apart}) * {a.format('slices')} * {100 + percent} <= {100 - percent} * ({n} + {m})"
    return f"100 * {n} >= {percent} * {m} and 100 * {m} >= {percent} * {n} and {few}"


#: Up to so many rows of two keys and a size (64 MB) are sent to every executor.
BROADCAST_ROWS = 2_000_000


def link_documents(documents: DataFrame, words: int = 5, percent: int = 80, common_from: int = 20) -> DataFrame:
    """Group ``documents`` (``doc_id``, ``text``) whose shingle sets have a Jaccard
    similarity of ``percent`` or more, directly or through others.

    Returns ``doc_id``, ``text_key`` (hash of id and text), ``n_shingles`` and
    ``component_id``, the smallest id of the group.  White space parts words and
    A to Z count as small letters.  Null and blank texts have no shingles and
    stay alone.  Equal sets are one node, so copies never form pairs.  Signatures
    of more than ``common_from`` documents are left out where that loses no link.
    """
    key, bands = F.xxhash64("doc_id", "text"), Bands(percent)
    sets = documents.select("doc_id", key.alias("text_key"), describe_sets(words, bands)("text").alias("s"))
    sets = durable(sets.select("doc_id", "text_key", "s.set_id", F.col("s.n").alias("n_shingles"), "s.sketches"))
    band = F.floor(F.log("n_shingles") / math.log(bands.ratio) + 1e-9)
    sizes = sets.where("n_shingles > 0").groupBy(band.alias("band")).agg(F.count("*").alias("n"), F.max("n_shingles").alias("largest"))
    schemes = {r.band: cheapest_scheme(r.largest, percent, r.n, bands.slices(r.band)) for r in sizes.collect()}
    signatures = documents.select("text").mapInArrow(list_signatures(words, Index(bands, schemes)), "signature long, set_id long, note int")

    with passing_tables(documents.sparkSession) as passing:
        group = Window.partitionBy("signature")
        shared = signatures.select("*", F.min("set_id").over(group).alias("low"), F.max("set_id").over(group).alias("high"), F.count("*").over(group).alias("n"))
        shared = shared.where("low < high").drop("low", "high").distinct()
        shared = passing(shared.withColumn("part", F.expr("note div 16")).withColumn("common", F.col("n") > common_from), free=True)
        # A set whose common signatures are few enough to spare does without them.
        spare = (
            shared.where("common")
            .groupBy("set_id", "part")
            .agg(F.sum(F.expr("note % 4")).alias("units"), F.max(F.expr("note div 4 % 4")).alias("room"))
            .where("units <= room")
            .select("set_id", "part", F.lit(True).alias("common"))
        )
        shared = passing(shared.join(spare, ["set_id", "part", "common"], "left_anti").select("signature", "set_id", "part", F.col("n").alias("holders")), free=True)
        nodes = sets.where("n_shingles > 0").groupBy("set_id").agg(F.min("text_key").alias("text_key"), F.first("n_shingles").alias("n"))
        marks = sets.select("set_id", F.col("n_shingles").alias("n"), F.inline("sketches")).groupBy("set_id", "part")
        marks = passing(marks.agg(*[F.first(c).alias(c) for c in ("n", "slices", *SKETCH)]), free=True)

        def marked(rows: DataFrame, x: str) -> DataFrame:
            """``rows`` with size and sketch of set ``x`` in their part; the names end in ``x``."""
            own = [F.col(c).alias(f"{c}_{x}") for c in ("n", "slices", *SKETCH)]
            return rows.join(marks.select(F.col("set_id").alias(x), "part", *own), [x, "part"])

        def verified(pairs: DataFrame) -> DataFrame:
            """The pairs (``a``, ``b``) of sets that are similar enough, tested on their members."""
            with passing_tables(documents.sparkSession) as passing:
                pairs = passing(pairs, free=True)
                wanted = passing(pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct().join(nodes.select("set_id", "text_key", "n"), "set_id"))
                few = F.broadcast(wanted) if wanted.count() <= BROADCAST_ROWS else wanted
                held = documents.select(key.alias("text_key"), "text").join(few, "text_key")
                held = passing(held.select("set_id", "n", list_members(words)("text").alias("members")).dropDuplicates(["set_id"]))
                left, right = (held.select(F.col("set_id").alias(x), F.col("n").alias(f"n_{x}"), F.col("members").alias(f"members_{x}")) for x in "ab")
                both = F.size(F.array_intersect("members_a", "members_b"))
                tested = pairs.join(right, "b").join(left, "a").where(100 * both >= percent * (F.col("n_a") + F.col("n_b") - both))
                return durable(tested.select("a", "b"))

        # The more partners a set meets over all its signatures, the less it was edited.
        met = shared.groupBy("set_id").agg(F.sum("holders").alias("met"))
        shared = passing(shared.drop("holders").join(met, "set_id"), free=True)

        # Link each set with a leader, the least edited of those it shares a signature
        # with, and what that leaves apart with a second one.  That joins nearly all of a
        # large group without forming its pairs.
        leader = F.max(F.struct("met", "set_id", "root")).alias("top")
        rest, links = shared.withColumn("root", F.col("set_id")), None
        for last in (False, True):
            votes = rest.join(rest.groupBy("signature").agg(leader), "signature").where("root != top.root")
            votes = votes.groupBy(F.col("set_id").alias("a"), F.col("top.set_id").alias("b"), "part").count()
            votes = marked(marked(votes, "a"), "b").where(may_match("{}_a", "{}_b", percent))
            votes = votes.groupBy("a", "b").agg(F.sum("count").alias("count"))
            found = verified(votes.groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b")))
            links = found if links is None else links.union(found)
            roots = connected_components(links)
            member = shared.join(roots, F.col("set_id") == F.col("node"), "left").withColumn("root", F.coalesce("root", "set_id")).drop("node")
            apart = member.groupBy("signature").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
            member = passing(member.join(apart.select("signature"), "signature"), free=True)
            if not last:
                first = member.groupBy("signature").agg(F.max(F.struct("met", "set_id", "root")).alias("top"))
                rest = passing(member.join(first, "signature").where("root != top.root").drop("top"), free=True)

        # Then test what shares a signature and is still apart.
        left, right = (marked(member.select("signature", "part", F.col("set_id").alias(x), F.col("root").alias(f"root_{x}")), x).drop("part") for x in "ab")
        apart = left.join(right, "signature").where("root_a < root_b").where(may_match("{}_a", "{}_b", percent))
        roots = connected_components(links.union(verified(apart.select("a", "b").distinct())))

    placed = sets.join(roots, F.col("set_id") == F.col("node"), "left").withColumn(
        "group", F.when(F.col("n_shingles") > 0, F.coalesce("root", "set_id"))
    )
    first = placed.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("first"))
    return placed.join(first, "group", "left").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("first", "doc_id").alias("component_id")
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return link_documents(read_table(spark, root, "documents"), words=3, percent=90).drop("text_key")
