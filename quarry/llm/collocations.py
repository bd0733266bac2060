"""Find phrases whose words belong together, from exact counts over all texts.

Every word begins a suffix: itself and the words after it, up to the longest
phrase.  Suffixes are routed by their leading words, so that all suffixes which
begin alike meet in one group.  There a three-way quicksort over the words,
position by position, brings equal beginnings together: the size of an equal
part is the count of a phrase, and parts below the least count are given up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.textbytes import LOWER, SpanHasher, pieces, word_spans
from quarry.sources.tables import read_table
from quarry.workspace import durable

#: Characters that no phrase crosses.
BREAK = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
SEPARATOR = BREAK | np.isin(np.arange(256), list(b" \t"))
LONGEST = 3
#: A word is common if it makes up more than one in so many words; there can't be more common words than that.
MOST_COMMON = 2000
#: About so many words' suffixes meet in one group.
GROUP_WORDS = 200_000
#: About so many bytes of suffixes wait in a task until they are dealt out.
WAITING_BYTES = 32 << 20


class Words:
    """The words of some rows of text, numbered from 1 in an order of their own."""

    def __init__(self, hasher: SpanHasher, data: np.ndarray, offsets: np.ndarray) -> None:
        self.data = LOWER[data]
        self.starts, self.ends, self.bounds = word_spans(self.data, offsets, SEPARATOR)
        hashes = hasher.spans(self.data, self.starts, self.ends)
        self.hashes, self.first, codes = np.unique(hashes, return_index=True, return_inverse=True)
        self.codes = codes + 1

    def suffixes(self) -> np.ndarray:
        """One row for each word: its number and those that follow, 0 beyond a break."""
        breaks = np.concatenate([[0], np.cumsum(BREAK[self.data])])
        joined = np.zeros(len(self.codes), bool)
        joined[:-1] = breaks[self.ends[:-1]] == breaks[self.starts[1:]]
        last = self.bounds[1:] - 1
        joined[last[last >= 0]] = False
        table = np.zeros((len(self.codes), LONGEST), np.int64)
        table[:, 0] = self.codes
        for k in range(1, LONGEST):
            table[:-1, k] = np.where(joined[:-1], table[1:, k - 1], 0)
        return table

    def lines(self, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(bytes, end of each line): the words of each row of ``table``, a space after each."""
        own = table[table > 0] - 1
        begins = self.starts[self.first[own]]
        sizes = self.ends[self.first[own]] - begins + 1
        closing = np.cumsum(sizes)
        at = np.repeat(begins - closing + sizes, sizes) + np.arange(int(sizes.sum()))
        text = self.data[np.minimum(at, len(self.data) - 1)]
        text[closing - 1] = 32
        return text, np.concatenate([[0], closing])[np.cumsum((table > 0).sum(axis=1))]


def by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    for batch in batches:
        langs = batch["lang"].fill_null("und")
        for lang in langs.unique():
            for data, offsets in pieces(batch["text"].filter(pa.compute.equal(langs, lang))):
                yield lang.as_py(), data, offsets


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = SpanHasher()
    for lang, data, offsets in by_language(batches):
        words = Words(hasher, data, offsets)
        own = [words.data[words.starts[i] : words.ends[i]].tobytes().decode() for i in words.first]
        counts = np.bincount(words.codes, minlength=len(own) + 1)[1:]
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(own), pa.string()), pa.array(own, pa.string()), pa.array(counts, pa.int64())], ["lang", "phrase", "n"])


def dealt_out(lang: str, counted: int, waiting: list[tuple]) -> pa.RecordBatch:
    """One row for each route of the ``waiting`` suffixes: (route, bytes, number of words, count) of some at a time."""
    routes, suffixes, lengths, times = zip(*waiting)
    route = np.concatenate(routes)
    order = np.argsort(route, kind="stable")
    text = pa.concat_arrays(suffixes).take(pa.array(order))
    ends = np.frombuffer(text.buffers()[1], np.int64)
    edges = np.flatnonzero(np.diff(route[order], prepend=-1, append=-1))

    def joined(data, bounds: np.ndarray) -> pa.Array:
        return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)])

    rows = len(edges) - 1
    return pa.RecordBatch.from_pydict(
        {
            "lang": pa.array([lang] * rows, pa.string()),
            "counted": pa.array([counted] * rows, pa.int32()),
            "route": pa.array(route[order][edges[:-1]], pa.int64()),
            "suffixes": joined(text.buffers()[2], ends[edges]),
            "lengths": joined(np.concatenate(lengths)[order], edges),
            "times": joined(np.concatenate(times)[order], 4 * edges),
        }
    )


def route_suffixes(common: dict[str, list[str]], groups: dict[str, int]):
    """Task code that deals out the distinct suffixes of each piece of text to the groups of its language.

    Suffixes of many pieces wait for each other, so a row holds all that a task has
    for a group, not what one piece has.

    A suffix goes by its first word; if that is common, by two words.  If both are
    common, the pair is sent once with its count, and suffixes that go on are sent
    by three words, only to count those three (``counted`` is the shortest phrase
    that a group may count).
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        listed = {}
        for lang, own in common.items():
            text = np.frombuffer("".join(own).encode(), np.uint8)
            ends = np.cumsum([len(w.encode()) for w in own])
            listed[lang] = hasher.spans(text, np.concatenate([[0], ends[:-1]]), ends)
        waiting: dict[tuple[str, int], list[tuple]] = {}
        size = 0
        for lang, data, offsets in by_language(batches):
            words = Words(hasher, data, offsets)
            table = words.suffixes()
            table = table[table[:, 1] > 0]
            if not len(table):
                continue
            low = (1 << 32) - 1
            pairs, pair = np.unique(table[:, 0] << 32 | table[:, 1], return_inverse=True)
            keys, counts = np.unique(pair << 32 | table[:, 2], return_counts=True)
            pair = keys >> 32
            pair_table = np.stack([pairs >> 32, pairs & low, np.zeros_like(pairs)], axis=1)
            table = np.stack([*pair_table[pair, :2].T, keys & low], axis=1)
            hashes = np.concatenate([np.zeros(1, np.uint64), words.hashes])
            often = np.concatenate([[False], np.isin(words.hashes, listed.get(lang, []))])
            own_pairs = often[pair_table[:, 0]] & often[pair_table[:, 1]]
            both = own_pairs[pair]
            longer = both & (table[:, 2] > 0)
            pair_counts = np.bincount(pair, counts, len(pairs)).astype(np.int64)
            odd = np.uint64(0x9E3779B97F4A7C15)
            one, two = hashes[table[:, 0]], hashes[table[:, 0]] + hashes[table[:, 1]] * odd
            parts = [
                (2, table[~both], counts[~both], np.where(often[table[:, 0]], two, one)[~both]),
                (2, pair_table[own_pairs], pair_counts[own_pairs], (hashes[pair_table[:, 0]] + hashes[pair_table[:, 1]] * odd)[own_pairs]),
                (3, table[longer], counts[longer], (two + hashes[table[:, 2]] * odd * odd)[longer]),
            ]
            for counted, own, n, lead in parts:
                if not len(own):
                    continue
                route = ((lead ^ lead >> np.uint64(32)) % np.uint64(groups[lang])).astype(np.int64)
                text, ends = words.lines(own)
                bounds = np.concatenate([[0], ends]).astype(np.int64)
                suffixes = pa.Array.from_buffers(pa.large_binary(), len(own), [None, pa.py_buffer(bounds), pa.py_buffer(text)])
                waiting.setdefault((lang, counted), []).append((route, suffixes, (own > 0).sum(axis=1).astype(np.uint8), n.astype(np.int32)))
                size += len(text)
            if size > WAITING_BYTES:
                yield from (dealt_out(*key, waiting.pop(key)) for key in list(waiting))
                size = 0
        yield from (dealt_out(*key, own) for key, own in waiting.items())

    return emit


def equal_beginnings(table: np.ndarray, times: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """(row with the phrase, words in the phrase, count) of every beginning of the
    rows of ``table`` that occurs at least ``least`` times.

    A three-way quicksort over the columns: each part is split by one of its own
    words into smaller, equal and larger rows, and equal rows go on with the next
    column.  All parts of a column are split in the same pass.  A part whose rows
    together occur too rarely is given up unsorted.
    """
    rows, sizes = np.arange(len(table)), np.array([len(table)])
    for column in range(table.shape[1]):
        equal_rows, equal_sizes = [], []
        while len(rows):
            starts = np.cumsum(sizes) - sizes
            enough = np.add.reduceat(times[rows], starts) >= least
            rows, sizes = rows[np.repeat(enough, sizes)], sizes[enough]
            if not len(rows):
                break
            starts = np.cumsum(sizes) - sizes
            words = table[rows, column]
            pivots = np.repeat(words[starts + sizes // 2], sizes)
            same, smaller = words == pivots, words < pivots
            found = same & (words > 0)
            n = np.add.reduceat(found, starts, dtype=np.int64)
            equal_rows.append(rows[found])
            equal_sizes.append(n[n > 0])
            left, right = np.add.reduceat(smaller, starts, dtype=np.int64), np.add.reduceat(~(same | smaller), starts, dtype=np.int64)
            rows = np.concatenate([rows[smaller], rows[~(same | smaller)]])
            sizes = np.concatenate([left[left > 0], right[right > 0]])
        if not equal_rows:
            return
        rows, sizes = np.concatenate(equal_rows), np.concatenate(equal_sizes)
        if not len(rows):
            return
        starts = np.cumsum(sizes) - sizes
        counts = np.add.reduceat(times[rows], starts)
        often = counts >= least
        yield rows[starts[often]], column + 1, counts[often]
        rows, sizes = rows[np.repeat(often, sizes)], sizes[often]


def count_phrases(least: int):
    """Task code that counts the phrases of one group of suffixes."""

    def count(group: pa.Table) -> pa.Table:
        text = np.frombuffer(b"".join(group["suffixes"].to_pylist()), np.uint8)
        lengths = np.frombuffer(b"".join(group["lengths"].to_pylist()), np.uint8).astype(np.int64)
        times = np.frombuffer(b"".join(group["times"].to_pylist()), np.int32).astype(np.int64)
        words = Words(SpanHasher(), text, np.array([0, len(text)]))
        begins = np.cumsum(lengths) - lengths
        table = np.zeros((len(lengths), LONGEST), np.int64)
        for k in range(LONGEST):
            table[lengths > k, k] = words.codes[begins[lengths > k] + k]
        phrases, counts = [], []
        for rows, length, n in equal_beginnings(table, times, least):
            if length >= group["counted"][0].as_py():
                first = begins[rows]
                phrases += [text[a:b].tobytes().decode() for a, b in zip(words.starts[first], words.ends[first + length - 1])]
                counts += n.tolist()
        return pa.table({"lang": pa.array([group["lang"][0].as_py()] * len(counts), pa.string()), "phrase": pa.array(phrases, pa.string()), "n": pa.array(counts, pa.int64())})

    return count


def frequent_phrases(documents: DataFrame, least: int = 10) -> DataFrame:
    """(``lang``, ``phrase``, ``n``): how often each word and each phrase of two or
    three words occurs in the texts of a language, if at least ``least`` times;
    the empty phrase counts all words."""
    texts = documents.select("lang", "text")
    words = durable(texts.mapInArrow(count_words, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n")))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    sizes = {r.lang: r.n for r in totals.collect()}
    total = sum(sizes.values())
    common: dict[str, list[str]] = {}
    for r in words.where(F.col("n") > total / MOST_COMMON).collect():
        common.setdefault(r.lang, []).append(r.phrase)
    routed = texts.mapInArrow(
        route_suffixes(common, {lang: n // GROUP_WORDS + 1 for lang, n in sizes.items()}),
        "lang string, counted int, route long, suffixes binary, lengths binary, times binary",
    )
    phrases = routed.groupBy("lang", "counted", "route").applyInArrow(count_phrases(least), "lang string, phrase string, n long")
    return durable(words.where(F.col("n") >= least).unionByName(phrases).unionByName(totals.withColumn("phrase", F.lit(""))))


def rank_collocations(documents: DataFrame, least: int = 10, most: int = 2000, share: int = 50) -> DataFrame:
    """The ``most`` strongest phrases of two or three words of each language of
    ``documents`` (``lang``, ``text``), with their counts and ``score``.

    Texts are lower-cased (A to Z); no phrase crosses a line end or one of ``.,;:!?``.
    A phrase counts if it occurs at least ``least`` times.  Its score is a million
    times ``a * a / (l * r)``: ``a`` is its count, ``l`` and ``r`` those of its two parts
    where it is cut, and the lowest-scoring cut decides, the first of equal ones.
    A phrase goes if a longer one that holds it occurs at least ``share`` percent as often.

    A null ``lang`` is ``und``, a null text is empty, and repeated rows count as often
    as they occur.  Equal scores are ordered by count, then by phrase.  A language
    without phrases has no rows.
    """
    found = frequent_phrases(documents, least)
    totals = found.where("phrase = ''").select("lang", F.col("n").alias("words"))
    counts = found.where("phrase <> ''")
    word = F.split("phrase", " ")
    phrases = counts.select("lang", "phrase", F.col("n").alias("a"), word.alias("w")).where(F.size("w") > 1)

    part = lambda first, length: F.array_join(F.slice("w", first, length), " ")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.size("w") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.size("w") - F.col("k")).alias("right"))
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    exact = cuts.withColumn("score", F.expr("cast(a as decimal(18)) * cast(a as decimal(18)) * 1000000 div (cast(l as decimal(19)) * cast(r as decimal(19)))"))
    scored = exact.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = F.explode(F.array(part(F.lit(1), F.lit(2)), part(F.lit(2), F.lit(2)))).alias("phrase")
    longest = phrases.where(F.size("w") == LONGEST).select("lang", F.col("a").alias("longer"), inner).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = scored.join(longest, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < share * F.col("a"), F.lit(True)))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.join(F.broadcast(totals), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("words").alias("n"), F.col("cut.score").alias("score")
    )


def corpus_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest collocations of each language of the documents."""
    return rank_collocations(read_table(spark, root, "documents"))
