"""Benchmark items inside documents, found by an edit-distance embedding and bit sampling.

An item counts as leaked if a document holds it with at most one word in ten
inserted, deleted or changed. The CGK embedding makes such near copies
comparable position by position: a random walk copies the current word to the
output and moves on to the next or stays, as a random function of step and
word tells. Two texts a few edits apart soon walk in step again, so their
outputs agree in most places. Keys sampled from a few places of several walks
then collide for near copies, and the edit distance itself decides.

Windows of an item's size begin at every word of every document. Most are
ruled out by counting: a near copy keeps many of the item's runs of three
words, so a window with few runs known from the benchmark can't hold one.
Both that count and the sampled keys are looked up in one bit table, sized by
the benchmark up to a fixed bound.

The longer a walk, the less often two edited copies agree. So an item of 80
words or more is looked for by its stretches of 40 words, at least one of which
has no more than its share of the edits. Where one is found, the whole item is
compared with the text around it. Items of one to four words allow no edit
and are looked up as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.storage import stored
from quire.llm.text_bytes import LOWER, WORD, mixed, row_counts, slices, without_signs, word_hashes, words

EDITS_PER_WORD = 0.1
SIZES = [1, 2, 3, 4, 5, 7, 10, 14, 20, 28, 40, 56]
# Items below the first number are found by equality, items from the second on by stretches of the third.
EDITED, LONG, STRETCH = 5, 80, 40
WALKS, KEYS_PER_WALK, PLACES = 4, 8, 4
# The bit table takes 2 to 32 MB.
LEAST_BITS, MOST_BITS = 24, 28
STEP = np.uint64(0xD6E8FEB86659FD93)


def size_class(n: int) -> int:
    """The largest window size not above ``n`` words."""
    return SIZES[int(np.searchsorted(SIZES, n, "right")) - 1]


def edits(words_in_item: np.ndarray | int) -> np.ndarray | int:
    """Word edits that an item of this length may have in a document."""
    return (np.asarray(words_in_item) * EDITS_PER_WORD).astype(int)


def runs_of_three(word: np.ndarray) -> np.ndarray:
    return (word[:-2] * STEP + word[1:-1]) * STEP + word[2:] if len(word) > 2 else np.zeros(0, np.uint64)


def window_keys(word: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Sampled keys of windows, one row each, from the words at ``starts`` and up to ``ends``.

    The walk's length lets it cover about three quarters of ``size`` words,
    so what follows a shorter copy hardly ever shows. The shortest windows
    have a single key, of all their words.
    """
    if size < EDITED:
        key = np.full(len(starts), size, np.uint64)
        for k in range(size):
            key = key * STEP + word[np.minimum(starts + k, len(word) - 1)]
        return mixed(key)[:, None]
    steps = size * 3 // 2
    random = np.random.default_rng(size)
    turn = random.integers(0, 1 << 63, (WALKS, steps), np.uint64) * np.uint64(2) + np.uint64(1)
    keys = []
    for walk in range(WALKS):
        at, seen = starts.copy(), np.empty((steps, len(starts)), np.uint64)
        for j in range(steps):
            seen[j] = np.where(at < ends, word[np.minimum(at, len(word) - 1)], np.uint64(0))
            at += (seen[j] * turn[walk, j] >> np.uint64(63)).astype(np.int64)
        for sample in range(KEYS_PER_WALK):
            key = np.full(len(starts), size * WALKS * KEYS_PER_WALK + walk * KEYS_PER_WALK + sample, np.uint64)
            for place in random.choice(steps, PLACES, replace=False):
                key = key * STEP + seen[place]
            keys.append(mixed(key))
    return np.column_stack(keys)


def known(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash's bit is set in the table."""
    slot = hashes >> np.uint64(64 - (len(table).bit_length() + 2))
    return (table[(slot >> np.uint64(3)).astype(np.int64)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 > 0


def stretches(n: int) -> list[tuple[int, int]]:
    """Where the parts begin by which an item of ``n`` words is looked for, and their window size."""
    if n < LONG:
        return [(0, size_class(n))]
    return [(at, STRETCH) for at in [*range(0, n - STRETCH, STRETCH), n - STRETCH]]


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """The items' stretches: (item_id, length, at, size, most, words, runs, keys).

    ``length`` counts the whole item's words and ``most`` the edits that the
    stretch may have. Words, runs and keys are hashed; ``words`` are all of
    the item's, given with its first stretch only.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low, rows = 0, []
            for _, data, offsets in slices(batch.column("text")):
                plain = without_signs(data)
                starts, ends, of = words(plain, offsets, WORD)
                word, cuts = word_hashes(LOWER[plain], starts, ends), row_counts(of, len(offsets) - 1)
                for row, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                    for at, size in stretches(b - a) if b > a else ():
                        part = word[a + at : b if b - a < LONG else a + at + STRETCH]
                        keys = window_keys(word, np.array([a + at]), np.array([b]), size)[0]
                        lists = (word[a:b] if at == 0 else word[:0], runs_of_three(part), keys)
                        most = int(edits(len(part))) + (b - a >= LONG)
                        rows.append((low + row, b - a, at, size, most, *(x.view(np.int64) for x in lists)))
                low += len(offsets) - 1
            of, *numbers, all_words, runs, keys = zip(*rows) if rows else ([],) * 8
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("item_id").take(pa.array(of, pa.int64())),
                    *(pa.array(x, pa.int64()) for x in numbers),
                    *(pa.array(x, pa.list_(pa.int64())) for x in (all_words, runs, keys)),
                ],
                ["item_id", "length", "at", "size", "most", "words", "runs", "keys"],
            )

    key = benchmark.schema["item_id"].dataType.simpleString()
    return benchmark.select("item_id", "text").mapInArrow(
        hashed, f"item_id {key}, length long, at long, size long, most long, words array<long>, runs array<long>, keys array<long>"
    )


def bit_table(items: DataFrame) -> np.ndarray:
    """One bit for each hash of the items' runs and keys, in bytes; about sixteen times as many bits as hashes within the bounds."""
    count = items.agg(F.sum(F.size("runs") + F.size("keys"))).first()[0] or 0
    size = min(MOST_BITS, max(LEAST_BITS, (16 * count).bit_length()))
    slots = items.select(F.explode(F.concat("runs", "keys")).alias("hash")).select(F.shiftrightunsigned("hash", 64 - size).alias("slot"))
    # At most 2 ** 22 rows of 64 bits each, however many items there are.
    bits = slots.groupBy(F.shiftright("slot", 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(slot & 63))")).alias("bits")
    ).toPandas()
    table = np.zeros(1 << (size - 6), np.int64)
    table[bits["at"].to_numpy(np.int64)] = bits["bits"].to_numpy(np.int64)
    return table.view(np.uint8)


def word_edits(item: np.ndarray, text: np.ndarray, most: int, anywhere: bool = False) -> tuple[int, int]:
    """Fewest word edits between the item and any beginning of the text, and that beginning's length.

    With ``anywhere``, the copy may begin at any word; the length is then the place of its end.
    """
    if not anywhere:
        if len(text) >= len(item) and np.array_equal(item, text[: len(item)]):
            return 0, len(item)
        if not most:
            return 1, 0
        text = text[: len(item) + most]
    places = np.arange(len(text) + 1)
    row = np.zeros_like(places) if anywhere else places.copy()
    for n, word in enumerate(item, 1):
        nearest = np.minimum(row[1:] + 1, row[:-1] + (text != word))
        row = np.minimum.accumulate(np.concatenate([[n], nearest]) - places) + places
    return int(row.min()), int(row.argmin())


def closest_copy(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Fewest word edits between the item and any part of the text, and where that part begins and ends."""
    if len(item) < LONG:
        found, end = word_edits(item, text, int(edits(len(item))))
        return found, 0, end
    found, end = word_edits(item, text, 0, anywhere=True)
    _, length = word_edits(item[::-1], text[:end][::-1], found)
    return found, end - length, end


class Excerpts:
    """Cuts runs of words from a slice of texts, with the characters at which each word begins and ends."""

    NAMES = ["begins", "places", "text"]
    SCHEMA = "begins array<long>, places array<long>, text array<long>"

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        self.data, self.offsets = data, offsets
        plain = without_signs(data)
        self.starts, self.ends, self.of = words(plain, offsets, WORD)
        self.word = word_hashes(LOWER[plain], self.starts, self.ends)
        self.cuts = row_counts(self.of, len(offsets) - 1)

    @cached_property
    def letters(self) -> np.ndarray:
        """Characters before each byte."""
        return np.concatenate([[0], np.cumsum((self.data & 0xC0) != 0x80)])

    def cut(self, row: int, a: int, b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Words ``a`` to ``b`` of the slice, which belong to text ``row``."""
        before = self.letters[self.offsets[row]]
        return self.letters[self.starts[a:b]] - before, self.letters[self.ends[a:b]] - before, self.word[a:b].view(np.int64)


def surroundings(documents: DataFrame, hits: DataFrame) -> DataFrame:
    """The text around each place where a long item may stand: (doc_id, item_id, begins, places, text).

    ``hits`` has doc_id, item_id, length and begin, the word at which the item
    would begin. Places closer than a quarter of the item share an excerpt.
    """
    part = F.floor(F.col("begin") * 4 / F.col("length"))
    wanted = hits.select("doc_id", F.struct("item_id", "length", part.alias("part")).alias("hit")).groupBy("doc_id").agg(F.collect_set("hit").alias("hits"))
    key, item = (hits.schema[c].dataType.simpleString() for c in ("doc_id", "item_id"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low = 0
            for _, data, offsets in slices(batch.column("text")):
                source = Excerpts(data, offsets)
                for row in range(len(offsets) - 1):
                    first, last = source.cuts[row], source.cuts[row + 1]
                    rows = []
                    for hit in batch.column("hits")[low + row].as_py():
                        n, most = hit["length"], int(edits(hit["length"]))
                        a = max(first, first + hit["part"] * n // 4 - most)
                        b = min(last, first + (hit["part"] + 1) * n // 4 + 1 + n + most)
                        if a < b:
                            rows.append((low + row, hit["item_id"], *source.cut(row, a, b)))
                    if rows:
                        of, items, *lists = zip(*rows)
                        yield pa.RecordBatch.from_arrays(
                            [batch.column("doc_id").take(pa.array(of)), pa.array(items), *(pa.array(x, pa.list_(pa.int64())) for x in lists)],
                            ["doc_id", "item_id", *Excerpts.NAMES],
                        )
                low += len(offsets) - 1

    return documents.select("doc_id", "text").join(wanted, "doc_id").mapInArrow(cut, f"doc_id {key}, item_id {item}, {Excerpts.SCHEMA}")


def contaminated(documents: DataFrame, benchmark: DataFrame, least_words: int = 1) -> DataFrame:
    """Leaked items: (doc_id, item_id, edits, start, end), one row per document and item.

    ``start`` and ``end`` place the closest copy in the text, in characters.
    Words are runs of letters and digits, A-Z lower-cased. Items of fewer
    than ten words count only if they stand unchanged, and those of fewer than
    ``least_words`` not at all. Null and empty texts hold and are no item; rows
    without an id are left out.
    """
    items = stored(benchmark_items(benchmark).filter(F.col("length") >= least_words))
    sizes = {r["size"]: r["most"] for r in items.groupBy("size").agg(F.max("most").alias("most")).collect()}
    table = bit_table(items)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low = 0
            for _, data, offsets in slices(batch.column("text")):
                source = Excerpts(data, offsets)
                word, of, last = source.word, source.of, source.cuts[1:]
                hit = np.zeros(len(word) + 1, np.int64)
                run = runs_of_three(word)
                hit[1 : len(run) + 1] = known(table, run) & (of[2:] == of[:-2]) if len(run) else 0
                hits = np.cumsum(hit)
                first = np.arange(len(word))
                rows: list[tuple] = []
                for size, most in sizes.items():
                    near = first
                    if size >= EDITED:
                        near = np.flatnonzero(hits[np.minimum(first + size - 2, len(word))] - hits[first] >= max(1, size - 2 - 4 * most))
                    if not len(near):
                        continue
                    end = last[of[near]]
                    keys = window_keys(word, near, end, size)
                    found = known(table, keys.ravel()).reshape(keys.shape)
                    matches = np.flatnonzero(found.any(axis=1))
                    if size < EDITED:
                        # Of a short item's copies in a text, the first tells all.
                        alike = pd.DataFrame({"row": of[near[matches]], "key": keys[matches, 0]}).duplicated()
                        matches = matches[~alike.to_numpy()]
                    for k in matches:
                        a, b = near[k], min(end[k], near[k] + size * 3 // 2 + most + 1)
                        rows.append((low + of[a], a - source.cuts[of[a]], size, *source.cut(of[a], a, b), keys[k][found[k]].view(np.int64)))
                if rows:
                    row, *columns = zip(*rows)
                    types = [pa.int64(), pa.int64(), *(pa.list_(pa.int64()),) * 4]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(pa.array(row)), *(pa.array(c, t) for c, t in zip(columns, types))],
                        ["doc_id", "window", "size", *Excerpts.NAMES, "keys"],
                    )
                low += len(offsets) - 1

    def confirmed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(*closest_copy(item, text), len(item)) for item, text in zip(batch["words"], batch["text"])]
            good = np.array([n <= edits(size) and b > a for n, a, b, size in found], bool)
            batch["edits"] = [n for n, *_ in found]
            batch["start"] = [begins[a] if ok else 0 for ok, begins, (_, a, _, _) in zip(good, batch["begins"], found)]
            batch["end"] = [places[b - 1] if ok else 0 for ok, places, (_, _, b, _) in zip(good, batch["places"], found)]
            yield batch[good][["doc_id", "item_id", "edits", "start", "end"]]

    key, item = documents.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    near = stored(documents.select("doc_id", "text").mapInArrow(
        windows, f"doc_id {key}, window long, size long, {Excerpts.SCHEMA}, keys array<long>"
    ))
    pairs = near.select("doc_id", "window", "size", F.explode("keys").alias("key")).join(
        items.select("item_id", "length", "at", F.explode("keys").alias("key")), "key"
    ).drop("key").distinct()
    wanted = ["doc_id", "item_id", *Excerpts.NAMES]
    around = pairs.filter(F.col("length") < LONG).join(near.drop("keys"), ["doc_id", "window", "size"]).select(*wanted)
    if items.filter(F.col("length") >= LONG).limit(1).count():
        hits = pairs.filter(F.col("length") >= LONG).withColumn("begin", F.col("window") - F.col("at"))
        around = around.unionByName(surroundings(documents, hits))
    leaks = around.join(items.filter("at = 0").select("item_id", "words"), "item_id").select(*wanted, "words").mapInPandas(
        confirmed, f"doc_id {key}, item_id {item}, edits long, start long, end long"
    )
    best = F.min(F.struct("edits", "start", "end")).alias("best")
    return leaks.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")
