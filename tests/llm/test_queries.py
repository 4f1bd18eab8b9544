"""Jobs over stored tables, called as users call them, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import math
import random

from quire.llm import queries


def test_nearest_vectors_equal_all_products(spark, tmp_path):
    r = random.Random(6)
    rows = [(k, [r.uniform(-1, 1) for _ in range(8)]) for k in range(400)]
    rows += [(450, rows[0][1]), (500, None), (550, [math.nan] * 8), (600, [None] * 8), (650, [math.inf] * 8), (None, [1.0] * 8)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    whole = {}
    for row in spark.read.parquet(str(tmp_path / "embeddings.parquet")).collect():
        x = row.embedding
        if row.vec_id is not None and x and all(v is not None and math.isfinite(v) for v in x):
            whole[row.vec_id] = [math.floor(256 * v) for v in x]
    want = set()
    for q in (k for k in whole if k % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), k) for k, v in whole.items() if k != q)
        want |= {(q, rank, k, -s) for rank, (s, k) in enumerate(scores[:5], 1)}
    found = queries.nearest_vectors(spark, str(tmp_path)).select("query_id", "rank", "vec_id", "score").collect()
    assert {tuple(f) for f in found} == want and len(found) == len(want) == 45


def test_infilled_documents_can_be_rebuilt(spark, tmp_path):
    texts = {1: "a short text\n", 2: None, 3: "", 4: "<S> inside", 5: "é" * 5000}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {f.doc_id: f for f in queries.infilled_documents(spark, str(tmp_path)).collect()}
    digest = lambda text: hashlib.sha256((text or "").encode()).hexdigest()
    assert {k: f.restored_sha256 for k, f in found.items()} == {k: digest(t) for k, t in texts.items()}
    assert [found[k].output_sha256 for k in (2, 3, 4)] == [digest(texts[k]) for k in (2, 3, 4)]
