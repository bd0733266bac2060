"""Mix sources to target weights by Sainte-Laguë apportionment.

The mix is counted out in blocks of equally many words.  They go to sources, and
then to the shards of each source, by highest quotient; what is less than a block
follows in words.  A shard lays its documents out in a seeded order and takes its
blocks from the front, starting over when it has given everything.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.textbytes import WHITE_SPACE, pieces, word_spans
from quarry.sources.tables import read_table
from quarry.workspace import durable


MIX_COLUMNS = ("size", "source_size", "target", "taken")


def count_words(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for text in texts:
        counts = [np.diff(word_spans(data, offsets, WHITE_SPACE)[2]) for data, offsets in pieces(text)]
        yield pa.array(np.concatenate([np.zeros(0, np.int64), *counts]), pa.int64())


def target_sizes(sizes: list[int], weights: list[float], max_repeats: float) -> list[float]:
    """Shares of the summed sizes by weight, none above ``max_repeats`` times its
    size; what a full source can't take is shared among the others by weight."""
    full: set[int] = set()
    while True:
        rest = sum(sizes) - sum(max_repeats * sizes[i] for i in full)
        open_weight = sum(w for i, w in enumerate(weights) if i not in full)
        share = [max_repeats * s if i in full else rest * w / open_weight for i, (s, w) in enumerate(zip(sizes, weights))]
        over = {i for i, s in enumerate(sizes) if i not in full and share[i] > max_repeats * s}
        if not over:
            return share
        full |= over


def apportion(seats: int, claims: list[float], ceilings: list[int]) -> list[int]:
    """Give each seat to the highest quotient claim / (2 * given + 1), ties to the
    first claim; nobody gets more than their ceiling.

    Seats that are certain go out at once, so the time depends on the claims only.
    """
    given = [0] * len(claims)
    still_open = [i for i, c in enumerate(claims) if c > 0 and ceilings[i] > 0]
    left = seats
    while still_open and (certain := left - len(still_open) / 2 - 1) > 0:
        scale = certain / sum(claims[i] for i in still_open)
        for i in still_open:
            given[i] = min(ceilings[i], int(claims[i] * scale + 0.5))
        full = [i for i in still_open if given[i] == ceilings[i]]
        if not full:
            break
        left -= sum(given[i] for i in full)
        still_open = [i for i in still_open if given[i] < ceilings[i]]
    seats -= sum(given)
    queue = [(-claims[i] / (2 * given[i] + 1), i) for i in still_open]
    heapq.heapify(queue)
    while seats and queue:
        i = queue[0][1]
        given[i] += 1
        seats -= 1
        if given[i] < ceilings[i]:
            heapq.heapreplace(queue, (-claims[i] / (2 * given[i] + 1), i))
        else:
            heapq.heappop(queue)
    return given


def apportion_blocks(words: int, claims: list[float], ceilings: list[int], block: int) -> list[int]:
    """Apportion ``words`` in whole blocks, then the rest in words to those who lack most."""
    given = [block * n for n in apportion(words // block, claims, [c // block for c in ceilings])]
    scale = words / max(1, sum(claims))
    lacking = [max(c * scale - g, 1e-9) if c > 0 else 0 for c, g in zip(claims, given)]
    rest = apportion(words - sum(given), lacking, [c - g for c, g in zip(ceilings, given)])
    return [g + r for g, r in zip(given, rest)]


def mix_sources(
    documents: DataFrame,
    weights: tuple[float, ...] = (1, 2, 3),
    max_repeats: int = 3,
    shard_words: int = 2_000_000,
    max_shards: int = 10_000,
    seed: int = 0,
    whole_rows: bool = False,
) -> DataFrame:
    """How many words the mix takes of each document (``doc_id``, ``text``, ``source``).

    Sources in code point order, null last, weigh ``weights`` in turn.  Returns
    ``doc_id``, ``size`` (words), ``source_size``, ``target`` (words wanted of the
    source) and ``taken`` (words taken, repeats counted, at most ``max_repeats``
    times the size).  Null and empty texts have size 0 and give nothing; rows
    that repeat count one by one; no rows give no rows.  Equal input gives an
    equal mix whatever its partitioning.

    A block has a thousandth of the words wanted of the smallest source.  With
    ``whole_rows`` the result has all columns of ``documents``, but for those that
    share a name with one of its own.

    The driver sees one row per source and at most ``max_shards`` rows more.
    """
    spark = documents.sparkSession
    counted = F.arrow_udf(count_words, "long")
    draw = F.xxhash64(F.lit(seed), "doc_id", "source", "text").alias("draw")
    sized = durable(documents.select("doc_id", "source", draw, counted("text").alias("size")))
    found = [(r.source, r.n) for r in sized.groupBy("source").agg(F.sum("size").alias("n")).collect()]
    found.sort(key=lambda s: (s[0] is None, s[0] or ""))
    sizes = [n for _, n in found]
    total = sum(sizes)
    targets = target_sizes(sizes, [weights[i % len(weights)] for i in range(len(found))], max_repeats) if found else []
    per_shard = max(shard_words, total // max_shards, 1)
    sources = spark.createDataFrame(
        [(i, name, n, float(t), -(-n // per_shard) or 1) for i, ((name, n), t) in enumerate(zip(found, targets))],
        "source_no int, name string, source_size long, target double, shards long",
    )
    dealt = sized.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name"))).withColumn(
        "shard", F.expr("pmod(draw, shards)")
    )

    shards: dict[int, list[tuple[int, int]]] = {}
    for r in dealt.groupBy("source_no", "shard").agg(F.sum("size").alias("n")).orderBy("source_no", "shard").collect():
        shards.setdefault(r.source_no, []).append((r.shard, r.n))
    quotas = []
    block = max(1, int(min((t for t in targets if t > 0), default=0)) // 1000)
    seats = apportion_blocks(total, targets, [max_repeats * n for n in sizes], block)
    for i, own in shards.items():
        given = apportion_blocks(seats[i], [n for _, n in own], [max_repeats * n for _, n in own], block)
        quotas += [(i, shard, n, g) for (shard, n), g in zip(own, given)]
    quota = spark.createDataFrame(quotas, "source_no int, shard long, shard_size long, quota long")

    line = Window.partitionBy("source_no", "shard").orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = dealt.join(F.broadcast(quota), ["source_no", "shard"]).withColumn("end", F.sum("size").over(line))
    rounds = F.expr("quota div greatest(shard_size, 1)")
    left_over = F.col("quota") % F.greatest("shard_size", F.lit(1))
    begun = F.greatest(F.lit(0), F.least("end", left_over) - (F.col("end") - F.col("size")))
    taken = (rounds * F.col("size") + begun).alias("taken")
    mixed = placed.select("draw", "doc_id", "size", "source_size", "target", taken)
    if not whole_rows:
        return mixed.drop("draw")
    # Rows that repeat have one draw; each copy gets one of its results.
    results = durable(mixed.groupBy("draw").agg(F.sort_array(F.collect_list(F.struct(*MIX_COLUMNS))).alias("results")))
    own = F.struct(*[c for c in documents.columns if c not in MIX_COLUMNS]).alias("row")
    copies = documents.select(own, draw).withColumn("copy", F.row_number().over(Window.partitionBy("draw").orderBy("draw")))
    return copies.join(results, "draw").withColumn("result", F.get("results", F.col("copy") - 1)).select("row.*", "result.*")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The mix of the ``documents`` table, sources weighing 1, 2, 3 in turn."""
    return mix_sources(read_table(spark, root, "documents"))
