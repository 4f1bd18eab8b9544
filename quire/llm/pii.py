"""Personal data spans by weak supervision.

Strict patterns find what is certain: e-mail and IP addresses, payment cards
with a valid check digit, international phone numbers. Numbers that stand side by side
hide each other from those patterns, so cards and phone numbers are also looked
for at every digit group of what the patterns left. A looser pattern finds
further candidates: digit groups that nothing else took, and long keys with
or without quotes. No one has labelled those, so several weak labelers vote on
every candidate: its form, its check digit or quotes, a word list before it, and
the signs around it. Expectation-maximisation over the counts of vote patterns in the
whole corpus estimates how reliable each labeler is and how likely each pattern
is personal; a logistic classifier trained on these odds, which also sees the
candidate's kind and size, makes the decision.

There are at most a few thousand vote patterns however large the corpus is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.storage import stored
from quire.llm.text_bytes import slices

KINDS = ("email", "ip", "card", "phone", "number", "secret")
BASE_KINDS = 4
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits does; saying so keeps long runs linear.
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGITS = re.compile(r"[0-9]+")
# All that stands between quotes; elsewhere "=" parts a key from its name, or fills it up at the end.
SECRET = re.compile(r"(?<=[\"'])[A-Za-z0-9+/_=-]{20,}(?=[\"'])|(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}")
# Letters and digits in one piece, unlike the words and dates of a path.
MIXED = re.compile(r"[A-Za-z][0-9]|[0-9][A-Za-z]")

# Words that announce personal data, in the languages of the corpus.
ANNOUNCING = frozenset(
    "account api bank call card cell code contact credit fax iban id key mobile number pass passport password phone secret ssn tel telephone "
    "token visa compte carte téléphone konto karte telefon handy cuenta tarjeta teléfono".split()
)
VOTERS = ("form", "check or quotes", "words", "signs")
# In place of a vote pattern: found by its own digits, whatever the votes.
CERTAIN = -1


def digits_of(span: str) -> str:
    return "".join(c for c in span if "0" <= c <= "9")


def luhn(digits: str) -> bool:
    """Whether the last digit checks the ones before it, as on payment cards."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(int(d) * 2 - 9 * (d > "4") for d in even)) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Certain spans (kind, start, end): leftmost matches of each kind that pass its check."""
    out, done, low = [], 0, 0
    at = text.find("@")
    while at >= 0:
        before = text[max(low, done) : at]
        name = len(before) - len(before.rstrip(LOCAL))
        if name and (domain := DOMAIN.match(text, at + 1)):
            out.append((0, at - name, domain.end()))
            done = domain.end()
        low = at + 1
        at = text.find("@", low)
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            out.append((1, *m.span()))
    for m in CARD.finditer(text):
        if 16 <= len(digits := digits_of(m[0])) <= 19 and luhn(digits):
            out.append((2, *m.span()))
    for m in PHONE.finditer(text):
        if 8 <= len(digits_of(m[0])) <= 15:
            out.append((3, *m.span()))
    return out


def without(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with line feeds in place of the spans, so that all else keeps its place."""
    out, done = [], 0
    for _, start, end in sorted(spans, key=lambda s: s[1]):
        if end > done:
            out += [text[done:start], "\n" * (end - max(start, done))]
            done = end
    return "".join([*out, text[done:]]) if out else text


def cards_beside(text: str) -> list[tuple[int, int, int]]:
    """Cards made of whole digit groups, at any group of a run of numbers.

    Only the last group of a card has fewer than four digits; without that
    rule, most of any table of small numbers would hold a valid check digit.
    Cards may overlap: which of two is meant can't be told.
    """
    out = []
    for run in CARD.finditer(text):
        if run.end() - run.start() < 16:
            continue
        groups = [m.span() for m in DIGITS.finditer(text, *run.span())]
        for first, (start, _) in enumerate(groups):
            size, card = 0, None
            for k in range(first, len(groups)):
                size += groups[k][1] - groups[k][0]
                if size > 19:
                    break
                if size >= 16 and luhn(digits_of(text[start : groups[k][1]])):
                    card = (2, start, groups[k][1])
                if groups[k][1] - groups[k][0] < 4:
                    break
            if card:
                out.append(card)
    return out


def phones_beside(text: str) -> list[tuple[int, int, int]]:
    """International phone numbers that other numbers follow: as many digit groups as one can have."""
    out = []
    for run in PHONE.finditer(text) if "+" in text else ():
        size, end = 0, 0
        for group in DIGITS.finditer(text, *run.span()):
            if size + len(group[0]) > 15:
                break
            size, end = size + len(group[0]), group.end()
        if size >= 8:
            out.append((3, run.start(), end))
    return out


def number_spans(text: str) -> Iterator[tuple[int, int]]:
    """Runs of digit groups with 7 to 19 digits; longer runs in pieces of that size.

    Where hyphens join groups, a piece ends at a space if it can. A last piece
    that is too short reaches back into the one before.
    """
    for run in CARD.finditer(text):
        if run.end() - run.start() < 7:
            continue
        groups = [m.span() for m in DIGITS.finditer(text, *run.span())]
        sizes = [b - a for a, b in groups]
        first = 0
        while first < len(groups):
            size, last, space = 0, first, 0
            while last < len(groups) and size + sizes[last] <= 19:
                size += sizes[last]
                last += 1
                if size >= 7 and text[groups[last - 1][1] : groups[last - 1][1] + 1] == " ":
                    space = last
            if last == first:  # more digits than any number has
                first += 1
                continue
            if last < len(groups) and space and "-" in text[groups[first][0] : groups[space - 1][1]]:
                size, last = sum(sizes[first:space]), space
            begin = first
            while size < 7 and begin and size + sizes[begin - 1] <= 19:
                begin -= 1
                size += sizes[begin]
            if size >= 7:
                yield groups[begin][0], groups[last - 1][1]
            first = last


def quoted(text: str, start: int, end: int) -> bool:
    return text[max(0, start - 1) : start] in ('"', "'") and text[end : end + 1] in ('"', "'")


def candidates(text: str, taken: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int, int]]:
    """Further spans that may be personal: (kind, start, end, pattern).

    ``pattern`` packs the votes (0 against, 1 silent, 2 for), the kind and
    the size class into one number, or is CERTAIN. Numbers meet no span of
    ``taken``; secrets may hold one, but lie in none.
    """
    untaken = without(text, taken)
    cards = cards_beside(untaken)
    rest = without(untaken, cards)
    phones = phones_beside(rest)
    unnamed = without(rest, phones)
    yield from ((*span, CERTAIN) for span in cards + phones)
    found = [(4, a, b) for a, b in number_spans(rest) if unnamed[a:b].strip("\n")]
    found += [(5, *m.span()) for m in SECRET.finditer(text) if untaken[m.start() : m.end()].strip("\n") and (quoted(text, *m.span()) or MIXED.search(m[0]))]
    for kind, start, end in found:
        span, before = text[start:end], text[max(0, start - 30) : start]
        digits = digits_of(span)
        announced = any(w in ANNOUNCING for w in re.findall(r"[^\W\d_]+", before.lower())[-3:])
        mixed = any(c.isdigit() for c in span) and any(c.isalpha() for c in span)
        votes = (
            2 if (mixed if kind == 5 else re.fullmatch(r"[0-9]{2,4}([ -][0-9]{2,4}){2,}", span)) else 0,
            (2 if quoted(text, start, end) else 1) if kind == 5 else 2 if luhn(digits) else 0,
            2 if announced else 0,
            2 if before.rstrip("\"' ")[-1:] in ("=", ":", "#") else 0 if before[-1:] in (".", ",", "$", "€") else 1,
        )
        pattern = kind - BASE_KINDS
        for vote in votes:
            pattern = pattern * 3 + vote
        yield kind, start, end, pattern * 4 + min(3, len(digits) // 6)


def scanned(documents: DataFrame) -> DataFrame:
    """Certain spans and candidates of every whole text: (doc_id, base, more)."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("pattern", pa.int32())])
        for batch in batches:
            for low, _, offsets in slices(batch.column("text")):
                part, base, more = batch.slice(low, len(offsets) - 1), [], []
                for text in part.column("text"):
                    text = text.as_py() or ""
                    spans = base_spans(text)
                    base.append([(*s, -1) for s in spans])
                    more.append(list(candidates(text, spans)))
                named = lambda rows: pa.array([[dict(zip(("kind", "start", "end", "pattern"), s)) for s in r] for r in rows], pa.list_(span))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), named(base), named(more)], ["doc_id", "base", "more"])

    key = documents.schema["doc_id"].dataType.simpleString()
    spans = "array<struct<kind:int,start:int,end:int,pattern:int>>"
    return documents.select("doc_id", "text").mapInArrow(scan, f"doc_id {key}, base {spans}, more {spans}")


def personal_patterns(patterns: np.ndarray, counts: np.ndarray, sure: float = 0.9) -> list[int]:
    """Vote patterns that are personal data with a probability of at least ``sure``.

    Expectation-maximisation starts from labelers that are right four times
    in five; silence says nothing. The classifier is a logistic curve over
    the votes, the kind and the size class.
    """
    if not len(patterns):
        return []
    votes = np.column_stack([patterns // 4 // 3**k % 3 for k in range(len(VOTERS))])[:, ::-1] - 1
    share = 0.3
    right = np.full((len(VOTERS), 2), 0.8)  # of spans that are personal, and of those that aren't
    for _ in range(100):
        yes = np.log(share) + sum(np.where(v > 0, np.log(r[0]), np.where(v < 0, np.log(1 - r[0]), 0)) for v, r in zip(votes.T, right))
        no = np.log(1 - share) + sum(np.where(v < 0, np.log(r[1]), np.where(v > 0, np.log(1 - r[1]), 0)) for v, r in zip(votes.T, right))
        odds = 1 / (1 + np.exp(np.clip(no - yes, -50, 50)))
        share = float(np.clip((counts * odds).sum() / counts.sum(), 0.01, 0.99))
        for k, v in enumerate(votes.T):
            for side, weight in enumerate((counts * odds, counts * (1 - odds))):
                agree = weight[v == (1, -1)[side]].sum()
                # Ten imagined spans at the starting rate keep a labeler from turning into its opposite.
                right[k, side] = np.clip((agree + 8) / (weight[v != 0].sum() + 10), 0.55, 0.99)
    x = np.column_stack([np.ones(len(patterns)), votes, patterns // 4 // 3 ** len(VOTERS), np.eye(4)[patterns % 4]])
    weight = np.minimum(counts, 1e6) / np.minimum(counts, 1e6).sum() * len(counts)
    slope = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ slope, -30, 30)))
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(x.shape[1])
        slope += np.clip(np.linalg.solve(curve, x.T @ (weight * (odds - p)) - 0.05 * slope), -2, 2)
    return sorted(int(p) for p, s in zip(patterns, 1 / (1 + np.exp(-x @ slope))) if s >= sure)


def learned_patterns(found: DataFrame) -> list[int]:
    """The vote patterns that are personal data, from the candidates of a whole corpus."""
    table = found.select(F.explode("more").alias("s")).filter(F.col("s.pattern") != CERTAIN).groupBy("s.pattern").agg(F.count(F.lit(1)).alias("n")).orderBy("pattern").toPandas()
    return personal_patterns(table["pattern"].to_numpy(np.int64), table["n"].to_numpy(float))


def personal_spans(documents: DataFrame) -> DataFrame:
    """All personal data of every text: (doc_id, base, spans), arrays of (kind, start, end).

    Kinds are numbers into KINDS; places count characters from 0, the end
    exclusive. Both arrays are ordered by kind and start. A null text has none.
    """
    found = stored(scanned(documents))
    chosen = learned_patterns(found)
    plain = lambda spans: F.array_sort(F.transform(spans, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))))
    kept = F.filter("more", lambda s: s["pattern"].isin(CERTAIN, *chosen))
    return found.select("doc_id", plain(F.col("base")).alias("base"), plain(F.concat("base", kept)).alias("spans"))


def written(spans: str) -> Column:
    """An array of spans as text: kind:start:end, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redacted(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with each span, or chain of overlapping spans, replaced by its kind in brackets."""
    out, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            out += [text[done:start], f"[{KINDS[kind]}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def redact(documents: DataFrame) -> DataFrame:
    """The same rows with all personal data taken out of ``text``. A null text stays null."""
    chosen = {CERTAIN, *learned_patterns(scanned(documents))}

    @F.arrow_udf("string")
    def cleaned(column: pa.Array) -> pa.Array:
        out = [pa.array([], pa.string())]
        for low, _, offsets in slices(column):
            texts = column.slice(low, len(offsets) - 1).to_pylist()
            for k, text in enumerate(texts):
                if text:
                    base = base_spans(text)
                    texts[k] = redacted(text, base + [(kind, a, b) for kind, a, b, pattern in candidates(text, base) if pattern in chosen])
            out.append(pa.array(texts, pa.string()))
        return pa.concat_arrays(out)

    return documents.withColumn("text", cleaned("text"))
