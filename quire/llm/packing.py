"""Sum-of-squares packing of tokenised documents into fixed-length training sequences.

A document is cut only if it is longer than a whole sequence. Its pieces are
placed by the sum-of-squares rule: of all open sequences with room, choose so
that the squares of the numbers of open sequences with equal room left add up
to the least. That keeps the gaps varied, so that most later pieces find one
that they fill exactly. A new sequence is opened only if none has room.

Pieces are packed in groups of a fixed size, dealt by hash, so no task packs
more than its group however large the corpus is. Each group leaves some
sequences partly filled at its end, a share that a group's size keeps small.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quire.llm.storage import stored
from quire.llm.text_bytes import SLICE_BYTES, slices

SEQUENCE_TOKENS = 2048
GROUP_PIECES = 1 << 17
# Words in a generation; at some 150 bytes each, two take about 90 MB.
KNOWN_WORDS = 300_000
MARKS = ".,;:!?()\"-*#$%&|"
SEPARATOR = "~"
BLANK = re.compile("[ \n]")


def stretches(text: str, size: int = SLICE_BYTES) -> Iterator[str]:
    """A text cut at blanks after at least ``size`` characters each."""
    at = 0
    while at < len(text):
        blank = BLANK.search(text, at + size)
        end = blank.start() if blank else len(text)
        yield text[at:end]
        at = end + 1


class WordTokens:
    """Token ids of texts, with the ids of common words kept for the next time they come.

    Tokenizers of this kind never join signs over white space or letters with
    punctuation, so a text's ids are those of its words in turn, and a word's
    are those of its letters and of the marks behind them. New words are
    tokenised many at once, with a separator between them. Texts in which a
    special token is spelled out go to the tokenizer whole.

    Two generations of words are kept. When the younger is full it becomes the
    older, and words of the former older one that haven't come again are forgotten.
    """

    def __init__(self, file: str, known_words: int = KNOWN_WORDS):
        self.known_words = known_words
        self.tokenizer = Tokenizer.from_file(file)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        (self.separator,) = self.tokenizer.encode(SEPARATOR, add_special_tokens=False).ids
        vocabulary = self.tokenizer.get_vocab()
        self.final = np.zeros(max(vocabulary.values()) + 1, bool)
        self.final[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32).tobytes()

    def recall(self, words: set[str]) -> list[str]:
        """Bring known words to the younger generation; the others are returned."""
        missing = words - self.recent.keys()
        known = missing & self.older.keys()
        self.recent.update((w, self.older[w]) for w in known)
        return list(missing - known)

    def keep(self, parts: list[str], ids: bytes, ends: np.ndarray, gap: int) -> None:
        """Note the ids of parts that were tokenised together, with ``gap`` ids between them."""
        low = 0
        for part, high in zip(parts, (4 * ends).tolist()):
            self.recent[part] = ids[low:high]
            low = high + 4 * gap

    def learn(self, words: set[str]) -> None:
        """See to it that the younger generation holds all these words."""
        if len(self.recent) > self.known_words:
            self.recent, self.older = {}, self.recent
        new = self.recall(words)
        split = []
        for word in new:
            letters = word.rstrip(MARKS)
            small = letters.lower()
            # Some small forms end in a sign that the marks would join, a capital sigma's depends on its
            # place, and the tokenizer may not know the letters of younger alphabets.
            plain = small.isalpha() and (small.isascii() or max(small) < "\u0500" and "Σ" not in letters)
            split.append((small, word[len(letters) :]) if plain else (word, ""))
        parts = [p for p in self.recall({p for pair in split for p in pair}) if SEPARATOR not in p]
        # A word of plain letters ends with its only final token; others need a separator to tell them apart.
        simple = [p for p in parts if p.isascii() and p.isalpha()]
        ids = self.whole(" ".join(simple))
        self.keep(simple, ids, np.flatnonzero(self.final[np.frombuffer(ids, np.uint32)]) + 1, 0)
        others = [p for p in parts if not (p.isascii() and p.isalpha())]
        ids = self.whole(f" {SEPARATOR} ".join(others))
        self.keep(others, ids, np.append(np.flatnonzero(np.frombuffer(ids, np.uint32) == self.separator), len(ids) // 4), 1)
        for word, (letters, marks) in zip(new, split):
            if word not in self.recent:
                self.recent[word] = self.recent[letters] + self.recent[marks] if letters in self.recent else self.whole(word)

    def ids(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers. A long text alone is read in stretches."""
        if len(texts) == 1 and len(texts[0]) > 2 * SLICE_BYTES:
            return [b"".join(self.ids([part])[0] for part in stretches(texts[0]))]
        split = [None if any(s in text for s in self.special) else text.replace("\n", " ").split(" ") for text in texts]
        self.learn(set().union(*filter(None, split)))
        return [self.whole(text) if words is None else b"".join(map(self.recent.__getitem__, words)) for text, words in zip(texts, split)]


@cache
def word_tokens(file: str, known_words: int) -> WordTokens:
    """The tokenizer of this Python worker, which keeps what it has learned for its next tasks."""
    return WordTokens(file, known_words)


def tokenised(documents: DataFrame, tokenizer_file: str, ids: bool = False, end: int = 0, length: int = SEQUENCE_TOKENS, known_words: int = KNOWN_WORDS) -> DataFrame:
    """Pieces of at most ``length`` tokens: (doc_id, piece, start, length, ids_crc32).

    Each document's ids are followed by the id ``end``; a null or empty text
    is that id alone. With ``ids`` the ids themselves come along, four bytes each.
    """
    key = documents.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, last = word_tokens(tokenizer_file, known_words), np.array([end], np.uint32).tobytes()
        for batch in batches:
            for low, _, offsets in slices(batch.column("text")):
                part = batch.slice(low, len(offsets) - 1)
                rows: list[tuple] = []
                for row, found in enumerate(tokens.ids([t or "" for t in part.column("text").to_pylist()])):
                    found += last
                    for k in range(0, len(found), 4 * length):
                        piece = found[k : k + 4 * length]
                        rows.append((row, k // (4 * length), k // 4, len(piece) // 4, zlib.crc32(piece), *([piece] if ids else ())))
                row, *columns = zip(*rows)
                names = ["piece", "start", "length", "ids_crc32", "ids"][: len(columns)]
                types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(row)), *(pa.array(c, t) for c, t in zip(columns, types))], ["doc_id", *names]
                )

    schema = f"doc_id {key}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * ids
    return documents.select("doc_id", "text").mapInArrow(cut, schema)


def pack(lengths: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, by the sum-of-squares rule.

    Longer pieces are placed first; ties leave the smaller gap.
    """
    open_at: list[list[int]] = [[] for _ in range(capacity + 1)]  # sequences by room left
    count = np.zeros(capacity + 1)  # how many; full ones aren't counted
    sequence, offset, used = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        # Half of what the sum of squares grows by, for each gap that could be left in an open sequence.
        change = count[: capacity + 1 - size] - count[size:] + 1
        change[0] -= 0.5
        change[count[size:] == 0] = np.inf
        gap = int(change.argmin())
        if change[gap] < np.inf:
            room = gap + size
            at = open_at[room].pop()
            count[room] -= 1
        else:
            room, gap, at, used = capacity, capacity - size, used, used + 1
        sequence[i], offset[i] = at, capacity - room
        open_at[gap].append(at)
        if gap:
            count[gap] += 1
    return sequence, offset


def packed(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces.

    Sequences are filled without gaps from offset 0. Ids are unique, not consecutive.
    """
    groups = max(1, -(-pieces.count() // GROUP_PIECES))

    def placed(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "piece"], ignore_index=True)
        at, offset = pack(group["length"].to_numpy(), capacity)
        return group.assign(sequence_id=group.pop("group") * GROUP_PIECES + at, offset=offset)

    schema = ", ".join(f"`{c}` {t}" for c, t in pieces.dtypes) + ", sequence_id long, offset long"
    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups))
    return pieces.withColumn("group", group).groupBy("group").applyInPandas(placed, schema)


def pack_documents(documents: DataFrame, tokenizer_file: str, known_words: int = KNOWN_WORDS) -> DataFrame:
    """Pieces of all documents with their places in sequences."""
    return packed(stored(tokenised(documents, tokenizer_file, known_words=known_words)))


def sequences(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """The packed sequences themselves: (sequence_id, ids array<int>, doc_ids), each joined from its pieces."""
    pieces = packed(stored(tokenised(documents, tokenizer_file, ids=True)))

    def joined(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("offset")
        ids = np.frombuffer(b"".join(group["ids"]), np.uint32).astype(np.int32)
        return pd.DataFrame({"sequence_id": group["sequence_id"].iloc[:1], "ids": [ids], "doc_ids": [group["doc_id"].to_numpy()]})

    key = documents.schema["doc_id"].dataType.simpleString()
    return pieces.groupBy("sequence_id").applyInPandas(joined, f"sequence_id long, ids array<int>, doc_ids array<{key}>")
