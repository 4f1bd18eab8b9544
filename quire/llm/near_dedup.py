"""Near-duplicate documents by HyperMinHash sketches, confirmed on full shingle sets.

A text's shingles are its distinct runs of five words. They are dealt into
buckets by hash, and of each bucket's smallest hash only its number of
leading zeros and the next ten bits are stored: two bytes a bucket. Bands of
these registers bring texts together that are likely alike; the share of
equal registers, corrected for chance collisions of such short registers,
drops pairs that clearly aren't; and the full sets decide on the rest.

Groups of copies can be huge, so their pairs are never listed. Equal sets
are one node from the start. In each crowded band only the pairs with one
centre are tried, twice with different centres; what has been linked by then
is one component. Of different components that still share a band, all registers
are then compared in blocks, and the pairs that may be links are tried one by
one. So no link between components goes untried.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.storage import stored
from quire.llm.text_bytes import LOWER, WHITE, mixed, row_counts, slices, word_hashes, words

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 40, 6
BUCKETS = BANDS * BAND_ROWS
MANTISSA_BITS = 10
# Pairs estimated this far below the wanted similarity are dropped unread: over three standard errors.
MARGIN = 0.1
# For pairs within crowded bands, finer sketches and their margin.
FINE_BUCKETS, FINE_MARGIN = 1024, 0.05
BLOCK = 1024


def shingle_sets(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each slice of rows: sorted distinct shingle hashes, row by row, and where each row's begin.

    Words are runs of anything but ASCII white space, A-Z lower-cased. A text
    of one to four words is one shingle; one without words has none.
    """
    for _, data, offsets in slices(column):
        starts, ends, rows = words(data, offsets, ~WHITE)
        word = word_hashes(LOWER[data], starts, ends)
        n = len(offsets) - 1
        cuts = row_counts(rows, n)
        size = np.diff(cuts)
        left = cuts[1:][rows] - np.arange(len(word))
        short = size[rows] < SHINGLE_WORDS
        first = np.flatnonzero(np.where(short, left == size[rows], left >= SHINGLE_WORDS))
        length = np.minimum(left[first], SHINGLE_WORDS)
        shingle = length.astype(np.uint64)
        for k in range(SHINGLE_WORDS):
            at = first + k
            step = shingle * np.uint64(0xD6E8FEB86659FD93) + word[np.minimum(at, len(word) - 1)] if len(word) else shingle
            shingle = step if k == 0 else np.where(length > k, step, shingle)
        shingle = mixed(shingle)
        cuts = row_counts(rows[first], n)
        new = np.ones(len(shingle), bool)
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            shingle[a:b].sort()
        new[1:] = shingle[1:] != shingle[:-1]
        new[cuts[:-1][cuts[:-1] < len(new)]] = True
        yield shingle[new], np.concatenate([[0], np.cumsum(new)])[cuts]


@cache
def probes(buckets: int) -> np.ndarray:
    """For each bucket, the order in which it looks for a filled one."""
    return np.argsort(np.random.default_rng(7).random((buckets, buckets)), axis=1)


@cache
def turns(buckets: int) -> np.ndarray:
    """For each bucket, when every other one looks at it."""
    return np.argsort(probes(buckets), axis=1).T.astype(np.int16).copy()


def registers(shingles: np.ndarray, cuts: np.ndarray, buckets: int = BUCKETS) -> np.ndarray:
    """One row of two-byte registers for each set.

    The bucket comes from a hash's low bits and its rank from the high ones.
    The floating-point form of the smallest hash holds its leading zeros as
    exponent and its next bits as mantissa. An empty bucket takes the register
    of the first filled one in an order of its own, the same for all sets, so
    small sets agree in as many registers as large ones of equal similarity.
    """
    n = len(cuts) - 1
    rows = np.repeat(np.arange(n), np.diff(cuts))
    least = np.zeros((n, buckets), np.uint64)
    bucket = ((shingles & np.uint64(0xFFFFFF)) * np.uint64(buckets) >> np.uint64(24)).astype(np.int64)
    least[rows[::-1], bucket[::-1]] = np.maximum(shingles, np.uint64(1))[::-1]  # hashes ascend, so the smallest is written last
    out = ((least.astype(np.float64).view(np.uint64) >> np.uint64(52 - MANTISSA_BITS)) - np.uint64(1022 << MANTISSA_BITS)).astype(np.uint16)
    filled = least != 0
    count = filled.sum(axis=1)
    # Sets with few filled buckets compare these for all empty ones at once; others look bucket by bucket.
    few = np.flatnonzero((count > 0) & (count * count < 2 * buckets))
    for some in np.array_split(few, len(few) // 256 + 1):
        row, source = np.nonzero(filled[some])
        if len(row):
            turn = np.minimum.reduceat(turns(buckets)[source], np.flatnonzero(np.diff(row, prepend=-1)), axis=0)
            out[some] = np.take_along_axis(out[some], np.where(filled[some], np.arange(buckets), probes(buckets)[np.arange(buckets), turn]), axis=1)
    row, empty = np.nonzero(~filled & (count * count >= 2 * buckets)[:, None])
    for turn in range(buckets):
        if not len(row):
            break
        source = probes(buckets)[empty, turn]
        found = filled[row, source]
        out[row[found], empty[found]] = out[row[found], source[found]]
        row, empty = row[~found], empty[~found]
    return out


def band_keys(register: np.ndarray) -> np.ndarray:
    """The keys of each row's bands; rows share a key if the band's registers are equal."""
    band = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(register), BANDS)).copy()
    for k in range(BAND_ROWS):
        band = band * np.uint64(0xD6E8FEB86659FD93) + register[:, k::BAND_ROWS].astype(np.uint16).astype(np.uint64) + np.uint64(1)
    return mixed(band).view(np.int64)


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        low = 0
        for shingles, cuts in shingle_sets(batch.column("text")):
            n = len(cuts) - 1
            register = registers(shingles, cuts)
            sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(x)]) for x in (shingles, mixed(shingles))]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(low, n),
                    pa.array(np.diff(cuts)),
                    *(pa.array((s[cuts[1:]] - s[cuts[:-1]]).view(np.int64)) for s in sums),
                    pa.ListArray.from_arrays(pa.array(np.arange(0, n * BUCKETS + 1, BUCKETS, dtype=np.int32)), pa.array(register.view(np.int16).ravel())),
                    pa.ListArray.from_arrays(pa.array(np.arange(0, n * BANDS + 1, BANDS, dtype=np.int32)), pa.array(band_keys(register).ravel())),
                ],
                ["doc_id", "n_shingles", "sum_a", "sum_b", "registers", "bands"],
            )
            low += n


def _with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        low = 0
        for shingles, cuts in shingle_sets(batch.column("text")):
            n = len(cuts) - 1
            sets = pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(shingles.view(np.int64)))
            fine = pa.array(registers(shingles, cuts, FINE_BUCKETS).view(np.int16).ravel())
            fine = pa.ListArray.from_arrays(pa.array(np.arange(0, n * FINE_BUCKETS + 1, FINE_BUCKETS, dtype=np.int32)), fine)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(low, n), sets, fine], ["id", "shingles", "fine"])
            low += n


def components(links: DataFrame) -> DataFrame:
    """Connected components of links (a, b): one row (id, component) for each linked id.

    In every turn each node moves to its neighbour of lowest hash, or stays
    if its own is lower, and links between nodes that have met vanish. The
    hash changes from turn to turn, so even a long chain shrinks by a constant
    share each time. ``component`` is some id of the component.
    """
    links = stored(links.select("a", "b").filter("a <> b").distinct())
    placed: DataFrame | None = None
    turn = 0
    while not links.isEmpty():
        rank = lambda c, t=turn: F.struct(F.xxhash64(c, F.lit(t)).alias("rank"), F.col(c).alias("id"))
        ways = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moved = stored(ways.groupBy("a").agg(F.min(rank("b")).alias("to")).select("a", F.least("to", rank("a"))["id"].alias("to")))
        if placed is None:
            placed = moved.select(F.col("a").alias("id"), F.col("to").alias("component"))
        else:
            placed = placed.join(moved, placed.component == moved.a, "left").select("id", F.coalesce("to", "component").alias("component"))
        links = stored(
            links.join(moved.toDF("a", "x"), "a")
            .join(moved.toDF("b", "y"), "b")
            .select(F.col("x").alias("a"), F.col("y").alias("b"))
            .filter("a <> b")
            .distinct()
        )
        turn += 1
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")) if placed is None else placed


def likely_pairs(met: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different components in one band that may be links by their sizes and registers.

    ``met`` has band, id, component, n_shingles, registers and fine. A crowded band
    is cut into blocks, and each pair of blocks is one group of bounded size.
    A pair that shares several bands is told by the one of the least key.
    """
    key = met.schema["id"].dataType.simpleString()
    blocks = met.groupBy("band").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    cut = (
        met.join(blocks, "band").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("band", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "own", "id", "component", "n_shingles", "registers", "fine")
    )

    def compared(group: pd.DataFrame) -> pd.DataFrame:
        register, fine = (np.stack(group[c].to_numpy()) for c in ("registers", "fine"))
        band, (size, part, of, name) = band_keys(register), (group[c].to_numpy() for c in ("n_shingles", "own", "component", "id"))
        two, here, found = np.flatnonzero(part == group["y"].iloc[0]), group["band"].iloc[0], []
        for row in np.flatnonzero(part == group["x"].iloc[0]):
            at = two[(of[two] != of[row]) & (np.minimum(size[two], size[row]) * 100 >= np.maximum(size[two], size[row]) * percent)]
            at = at[(register[at] == register[row]).sum(axis=1) >= (percent / 100 - MARGIN) * BUCKETS]
            at = at[(fine[at] == fine[row]).sum(axis=1) >= (percent / 100 - FINE_MARGIN) * FINE_BUCKETS]
            at = at[np.where(band[at] == band[row], band[row], np.iinfo(np.int64).max).min(axis=1, initial=here) == here]
            found += [(min(name[row], name[k]), max(name[row], name[k])) for k in at]
        return pd.DataFrame(sorted(set(found)), columns=["a", "b"])

    return cut.groupBy("band", "x", "y").applyInPandas(compared, f"a {key}, b {key}")


def near_duplicates(documents: DataFrame, percent: int = 75) -> DataFrame:
    """Components of near-duplicate texts: (doc_id, n_shingles, component_id, kept).

    Two texts are linked if their common shingles are at least ``percent``
    hundredths of all shingles in either. ``component_id`` is the smallest
    doc_id reachable over links and ``kept`` marks the document that has it.
    Texts without words are linked with nothing; a doc_id that comes twice
    comes twice in the result. Rows without a doc_id stay, unless their text
    is that of a document with one.
    """
    documents = documents.select("doc_id", "text")
    key = documents.schema["doc_id"].dataType.simpleString()
    sketches = stored(
        documents.mapInArrow(_sketched, f"doc_id {key}, n_shingles long, sum_a long, sum_b long, registers array<short>, bands array<long>")
    )

    same = ["n_shingles", "sum_a", "sum_b"]
    nodes = sketches.filter("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("id"))
    first = nodes.select("id").join(sketches, F.col("id") == F.col("doc_id")).dropDuplicates(["id"])
    bands = first.select("id", F.explode("bands").alias("band"))
    crowded = bands.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high")).filter("low <> high").select("band")
    meetings = stored(bands.join(crowded, "band").select("band", "id", F.col("id").alias("component")))

    met = meetings.select("id").distinct()
    sketch = met.join(first.select("id", "n_shingles", "registers"), "id")
    sets = documents.join(met, documents.doc_id == met.id, "left_semi").mapInArrow(_with_sets, f"id {key}, shingles array<long>, fine array<short>")
    known = stored(sketch.join(sets.dropDuplicates(["id"]), "id"))

    def linked(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) whose sets are alike enough."""
        a, b = (known.select(F.col("id").alias(c), *(F.col(x).alias(f"{c}_{x}") for x in ("n_shingles", "registers"))) for c in "ab")
        equal = F.aggregate(F.zip_with("a_registers", "b_registers", lambda x, y: (x == y).cast("int")), F.lit(0), lambda x, y: x + y)
        # Chance that the least hashes of two different sets share their leading zeros and stored bits.
        total = F.col("a_n_shingles") + F.col("b_n_shingles")
        chance = F.col("a_n_shingles") / total * F.col("b_n_shingles") / total * (0.7213 / (1 << MANTISSA_BITS))
        likely = (equal / BUCKETS - chance) / (1 - chance) >= percent / 100 - MARGIN
        sizes = F.least("a_n_shingles", "b_n_shingles") * 100 >= F.greatest("a_n_shingles", "b_n_shingles") * percent
        close = pairs.distinct().join(a, "a").join(b, "b").filter(sizes & likely).select("a", "b")
        a, b = (known.select(F.col("id").alias(c), F.col("shingles").alias(f"{c}_set")) for c in "ab")
        common = F.size(F.array_intersect("a_set", "b_set"))
        return (
            close.join(a, "a").join(b, "b").select("a", "b", common.alias("common"), (F.size("a_set") + F.size("b_set")).alias("total"))
            .filter(F.col("common") * 100 >= (F.col("total") - F.col("common")) * percent)
        )

    def merged(pairs: DataFrame) -> DataFrame:
        """Meetings after the pairs' links have joined components; bands of one component only are done."""
        ends = linked(pairs.select("a", "b"))
        owner = meetings.select("id", "component").distinct()
        ends = ends.join(owner.toDF("a", "x"), "a").join(owner.toDF("b", "y"), "b").select(F.col("x").alias("a"), F.col("y").alias("b"))
        found = components(ends).toDF("component", "to")
        return stored(meetings.join(found, "component", "left").select("band", "id", F.coalesce("to", "component").alias("component")))

    def open_bands() -> DataFrame:
        spread = meetings.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low <> high")
        return meetings.join(spread.select("band"), "band")

    for turn in range(2):
        rank = F.struct(F.xxhash64("id", F.lit(turn)).alias("rank"), F.col("id").alias("b"), F.col("component").alias("other"))
        centre = open_bands().groupBy("band").agg(F.min(rank).alias("centre"))
        stars = open_bands().join(centre, "band").filter(F.col("component") != F.col("centre.other"))
        meetings = merged(stars.select(F.col("id").alias("a"), F.col("centre.b").alias("b")))
    left = open_bands().join(known.select("id", "n_shingles", "registers", "fine"), "id")
    meetings = merged(likely_pairs(left, percent))

    owner = meetings.select("id", "component").distinct()
    lowest = owner.groupBy("component").agg(F.min("id").alias("component_id"))
    owner = owner.join(lowest, "component").select("id", "component_id")
    nodes = nodes.join(owner, "id", "left").select(*same, F.coalesce("component_id", "id").alias("component_id"))
    return (
        sketches.select("doc_id", *same)
        .join(nodes, same, "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )
