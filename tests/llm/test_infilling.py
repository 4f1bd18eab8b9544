"""Fill-in-the-middle forms against plain slicing, on texts with odd characters and signs of the form itself."""

from __future__ import annotations

import hashlib
import random

from quire.llm.infilling import infilled, restored

SCHEMA = "doc_id long, text string, n long, form string, output string"


def plain_form(doc_id, text):
    """The form by slicing: (n, form, prefix, middle, output)."""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, three, four = (int(digest[k : k + 8], 16) for k in range(0, 32, 8))
    n = len(text)
    a, b = sorted((one % (n + 1), two % (n + 1)))
    if not text or any(sign in text for sign in ("<P>", "<S>", "<M>")) or three % 100 >= 90:
        return n, "plain", None, None, text
    if four % 100 < 20:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_forms_equal_plain_slicing_and_can_be_undone(spark):
    r = random.Random(4)
    signs = ["a", "\n", "\r\n", "$1", "\\", "é", "é", "😀", "\0", "(", " ", "{2}"]
    texts = ["".join(r.choice(signs) for _ in range(r.choice([1, 2, 30, 2500]))) for _ in range(150)]
    texts += [None, "", "x", "holds <M> itself", "same", "same", "ab😀" * 400_000]
    rows = [(k, t, 7, "x", "y") for k, t in enumerate(texts)] + [(None, "no id", 7, "x", "y"), (3, texts[3], 7, "x", "y")]
    found = infilled(spark.createDataFrame(rows, SCHEMA)).withColumn("back", restored("output", "form")).collect()
    want = [(i, *plain_form(i, t or ""), t or "") for i, t, *_ in rows]
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, want))
    assert {f.form for f in found} == {"plain", "psm", "spm"}
    assert infilled(spark.createDataFrame([], SCHEMA)).count() == 0
