"""Importance resampling against a plain version, and whether the draw resembles its target."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from quire.llm import resampling

SCHEMA = "doc_id long, text string, weight long, score double, bucket long"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_draw(texts, target):
    """doc_id -> (n_features, weight, score, rank), text by text."""

    def features(text):
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(LOWER))
        return len(words), [crc32(f.encode()) % 10_000 for f in [*words, *map(" ".join, zip(words, words[1:]))]]

    raw, wanted = (Counter(b for t in group for b in features(t)[1]) for group in (texts.values(), target))
    many, few = sum(raw.values()) + 10_000, sum(wanted.values()) + 10_000
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * many / ((raw[b] + 1) * few)))
    out, long = {}, []
    for k, text in texts.items():
        n_words, found = features(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        share = (int(hashlib.sha256(f"7:{k}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        score = weight + math.floor(-1000 * math.log(-math.log(share)))
        out[k] = (len(found), weight, score)
        long += [(-score, k)] * (n_words >= 20)
    ranks = {k: i for i, (_, k) in enumerate(sorted(long)[: 25 * len(long) // 100], 1)}
    return {k: (*v, ranks.get(k)) for k, v in out.items()}


@pytest.mark.parametrize("at_once", [resampling.WORDS_AT_ONCE, 7])
def test_draw_equals_plain_version(spark, monkeypatch, at_once):
    monkeypatch.setattr(resampling, "WORDS_AT_ONCE", at_once)
    r = random.Random(1)
    sea, town = "wave Salt ship été tide's rope".split(), "street TRAM shop ÉTÉ don’t 12 tower".split()
    prose = lambda words, n: " ".join(r.choice(words) for _ in range(n))
    texts = {k: prose(r.choice([sea, town]), r.choice([3, 19, 20, 50])) for k in range(150)}
    texts |= {200: None, 201: "", 202: " \n?!", 203: prose(town, 30_000), 204: "salt\0salt  salt\nsalt", 205: texts[0], 206: texts[0]}
    target = [prose(sea, 40) for _ in range(10)] + [None, ""]
    frame = lambda rows: spark.createDataFrame(rows, SCHEMA)
    documents = frame([(k, t, 1, 2.0, 3) for k, t in texts.items()])
    wanted = frame([(0, t, 1, 2.0, 3) for t in target])
    found = {f.doc_id: (f.n_features, f.weight, f.score, f["rank"]) for f in resampling.resampled(documents, wanted).collect()}
    assert found == plain_draw(texts, target)
    drawn = [texts[k] for k, f in found.items() if f[3]]
    assert sum("wave" in t for t in drawn) > 0.7 * len(drawn)
    assert resampling.resampled(frame([]), wanted).count() == 0
    assert resampling.resampled(documents, frame([])).count() == len(texts)
