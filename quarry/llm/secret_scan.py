"""Find passwords, keys and tokens in texts.

Known forms of secrets are found by patterns.  Beyond them, any value that stands
where a credential would (``pwd is ...``, ``passphrase => ...``) is judged by how many
guesses it would take: the value is cut into common words, dates, repeats,
keyboard walks and characters guessed one by one, in the way that costs least.
``password: required`` takes few guesses and is no secret.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.textbytes import LOWER, pieces
from quarry.sources.tables import read_table

#: Kinds in the order of equal starts.  The first pattern reads text with small letters, the others read it as it is.
ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""")
ACCESS = re.compile(rb"AKIA[A-Z0-9]{16,}")
HEX = re.compile(rb"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "value")
#: What a credential's value follows, and the value.
CONTEXT = re.compile(
    rb"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|api[_ -]?key|access[_ -]?key|private[_ -]?key|credentials?|auth|bearer)"""
    rb"""["']?\x20*(?:=>|:=|[:=]|\x20is\x20)\x20*(?:bearer\x20|basic\x20)?["']?([^\x00-\x20"'<>`]+)"""
)
#: Any of the four, for a quick search that rules out most texts.
ANY = "|".join([f"(?i:{p.pattern.decode()})" for p in (ASSIGN, CONTEXT)] + [p.pattern.decode() for p in (ACCESS, HEX)])
KEY_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
KEYS = {key: (row, column) for row, keys in enumerate(KEY_ROWS) for column, key in enumerate(keys)}
#: Characters that stand for letters.
LOOKALIKES = str.maketrans("013457@$!", "oleastasi")
DATE = re.compile(r"(?:19|20)\d\d(?:([-/.]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01]))?|(?:0[1-9]|[12]\d|3[01])([-/.]?)(?:0[1-9]|1[0-2])\2(?:19|20)?\d\d")
#: Small letters for letters, a space for every other byte.
LETTERS = np.where((LOWER >= ord("a")) & (LOWER <= ord("z")), LOWER, np.uint8(ord(" ")))
LONGEST_WORD, LONGEST_DATE, LONGEST_BLOCK = 20, 10, 12
RESULT = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("guesses", pa.float64())]))


def character_cost(character: str) -> float:
    """Guesses for one character, as a power of ten: all of its kind are tried."""
    kinds = ((str.isdigit, 10), (str.islower, 26), (str.isupper, 26))
    return log10(next((n for test, n in kinds if test(character)), 33))


def walk_step(a: str, b: str) -> tuple[int, int] | None:
    """The direction from one key to a neighbour, or from one letter to the next."""
    if ord(b) - ord(a) in (1, -1):
        return 9, ord(b) - ord(a)
    if a not in KEYS or b not in KEYS:
        return None
    step = KEYS[b][0] - KEYS[a][0], KEYS[b][1] - KEYS[a][1]
    return step if step != (0, 0) and max(map(abs, step)) == 1 else None


def patterns(value: str, ranks: dict[str, int]) -> Iterator[tuple[int, int, float]]:
    """(start, end, cost) of the spans of ``value`` that follow a pattern, by end."""
    small = value.lower() if len(value.lower()) == len(value) else value
    plain = small.translate(LOOKALIKES)
    single = [character_cost(c) for c in value]
    alike = [0] * (LONGEST_BLOCK + 1)
    walk, turns, direction = 0, 0, None
    for end in range(1, len(value) + 1):
        for start in range(max(0, end - LONGEST_WORD), end - 2):
            word = small[start:end] if small[start:end] in ranks else plain[start:end]
            if word in ranks:
                changed = sum(a != b for a, b in zip(small[start:end], word))
                capitals = sum(a != b for a, b in zip(value[start:end], small[start:end]))
                yield start, end, log10(ranks[word] + 1) + (changed + min(capitals, end - start - capitals + 1)) * log10(2)
        for length in (4, 6, 8, 10):
            if length <= end and DATE.fullmatch(value, end - length, end):
                yield end - length, end, log10(200 if length == 4 else 200 * 366)
        for size in range(1, min(LONGEST_BLOCK, end - 1) + 1):
            alike[size] = alike[size] + 1 if value[end - 1] == value[end - 1 - size] else 0
            times = alike[size] // size + 1
            if times > 1 and times * size > 2:
                start = end - times * size
                yield start, end, sum(single[start : start + size]) + log10(times)
        step = walk_step(small[end - 2], small[end - 1]) if end > 1 else None
        if step is None:
            walk, turns = end - 1, 0
        else:
            turns += step != direction
        direction = step
        if end - walk > 2:
            yield walk, end, log10(len(KEYS) * (end - walk)) + (turns - 1) * log10(8)


def guess_cost(value: str, ranks: dict[str, int]) -> float:
    """Guesses that ``value`` takes, as a power of ten, along its cheapest segmentation."""
    ending: dict[int, list[tuple[int, float]]] = {}
    for start, end, cost in patterns(value, ranks):
        ending.setdefault(end, []).append((start, cost))
    best = [0.0]
    for end, character in enumerate(value, 1):
        best.append(min([best[-1] + character_cost(character), *(best[start] + cost for start, cost in ending.get(end, ()))]))
    return best[-1]


def letter_words(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The words of 3 to 20 letters a to z in a piece of texts, in small letters."""
    letters = np.insert(LETTERS[data], offsets[1:-1], ord(" ")).tobytes()
    words = pc.ascii_split_whitespace(pa.array([letters], pa.string())).flatten()
    length = pc.binary_length(words)
    return words.filter(pc.and_(pc.greater_equal(length, 3), pc.less_equal(length, 20)))


def common_words(documents: DataFrame, most: int = 20_000) -> dict[str, int]:
    """The ``most`` frequent words of 3 to 20 letters a to z in all texts, with their ranks."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[pa.Array] = []
        rows = lambda: pa.RecordBatch.from_arrays(pa.chunked_array(found, pa.string()).value_counts().flatten(), ["word", "n"])
        for batch in batches:
            for data, offsets in pieces(batch["text"]):
                found.append(letter_words(data, offsets))
                if sum(map(len, found)) > 300_000:
                    yield rows()
                    found.clear()
        yield rows()

    counted = documents.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    ranked = counted.orderBy(F.desc("n"), "word").limit(most).collect()
    return {r.word: rank for rank, r in enumerate(ranked, 1)}


def scanner(ranks: dict[str, int], least: float) -> Callable[[pa.Array], pa.Array]:
    """Task code that lists the secrets of each text."""
    ranks = dict(ranks)

    def secrets(data: bytes, cost: Callable[[str], float]) -> list[dict]:
        small = data.lower()
        found = [(0, *m.span()) for m in ASSIGN.finditer(small) if m.end(2) - m.start(2) >= 6]
        found += [(1, *m.span()) for m in ACCESS.finditer(data)] + [(2, *m.span()) for m in HEX.finditer(data)]
        spans = [(start, kind, end, None) for kind, start, end in found]
        for m in CONTEXT.finditer(small):
            start, end = m.span(1)
            value = data[start:end].rstrip(b".,;:!?)")
            guesses = cost(value.decode())
            if guesses >= least:
                spans.append((start, 3, start + len(value), guesses))
        if not spans:
            return []
        begun = np.concatenate([[0], np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)])
        return [{"kind": KINDS[k], "start": int(begun[s]), "end": int(begun[e]), "guesses": g} for s, k, e, g in sorted(spans, key=lambda s: s[:3])]

    def scan(texts: pa.Array) -> pa.Array:
        cost = lru_cache(10_000)(lambda value: guess_cost(value, ranks))
        texts = texts.cast(pa.large_binary())
        rows = [[]] * len(texts)
        for i in pc.indices_nonzero(pc.match_substring_regex(texts, ANY)).to_pylist():
            rows[i] = secrets(texts[i].as_py(), cost)
        return pa.array(rows, RESULT)

    return scan


def find_secrets(documents: DataFrame, ranks: dict[str, int], least: float = 10.0) -> DataFrame:
    """Add ``secrets`` to ``documents``: kind, start, end (in characters, end exclusive)
    and guesses (as a power of ten) of each secret of the whole ``text``, by start.

    ``assign`` is a password, secret, token or key with the value of 6 or more
    characters given to it, ``access`` an access key id, ``hex`` 24 or more hex digits.
    ``value`` is the value of any credential that takes at least ten to the power
    of ``least`` guesses; ``ranks`` are the words that are tried first.  Spans of several
    kinds may overlap.  Null and empty texts have none.  An existing column
    ``secrets`` is replaced.
    """
    sql = "array<struct<kind:string,start:long,end:long,guesses:double>>"
    return documents.withColumn("secrets", F.arrow_udf(scanner(ranks, least), sql)("text"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many secrets of each known form it holds, and where all secrets are."""
    documents = read_table(spark, root, "documents")
    found = find_secrets(documents.select("doc_id", "text"), common_words(documents))
    of = lambda kind: F.filter("secrets", lambda s: s["kind"] == kind)
    base = F.filter("secrets", lambda s: s["kind"] != "value")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
