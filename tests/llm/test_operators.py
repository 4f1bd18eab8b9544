"""Corpus preparation operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from quire.llm import chat, decontaminate, near_dedup, packing, pii, sharding, toxicity, vector_search
from quire.llm.language_id import fit_languages, predict_languages
from quire.llm.quality import fit_quality, quality_score

DOCUMENTS = "doc_id long, text string, lang string, id long, score double, band long, component string, label string"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def documents(spark, texts, langs=None):
    """Documents with extra columns whose names the operators use themselves."""
    rows = [(i, t, langs[i] if langs else None, 7, 0.5, 1, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


def prose(words, n, seed):
    r = random.Random(seed)
    return " ".join(r.choice(words) for _ in range(n))


ENGLISH = "the of and to in that is was for with as on be at by this which from have not river stone window".split()
GERMAN = "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine Fluss Stein Fenster über".split()
# Null, empty, blank, without letters, a single word, one very long text, and repeated texts.
ODD = [None, "", " \n\t", "12345 !?", "word", prose(ENGLISH, 60_000, 1), "same text twice over here", "same text twice over here"]


@pytest.fixture(scope="module")
def odd(spark):
    return documents(spark, ODD)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCUMENTS)


def test_languages_are_told_apart_on_texts_not_learned_from(spark, odd, empty):
    texts = [prose((ENGLISH, GERMAN)[k % 2], 30, k) for k in range(80)]
    model = fit_languages(documents(spark, texts[:40], ["en", "de"] * 20))
    found = {r.doc_id: r for r in predict_languages(documents(spark, texts), model).collect()}
    assert all(found[k].lang_pred == ("en", "de")[k % 2] and 0 <= found[k].score <= 1 for k in range(80))
    found = {r.doc_id: r.lang_pred for r in predict_languages(odd, model).collect()}
    assert [found[k] for k in range(4)] == ["und"] * 4 and found[5] == "en"
    assert predict_languages(empty, fit_languages(empty)).count() == 0
    assert {r.lang_pred for r in predict_languages(odd, fit_languages(empty)).collect()} == {"und"}


def test_quality_tells_shouted_text_from_prose(spark, odd, empty):
    texts = [prose(ENGLISH, 40, k).upper() + "!!!" if k % 4 == 0 else prose(ENGLISH, 40, k) + "." for k in range(200)]
    labels = spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(120)] + [(500, 1), (1, None)], "doc_id long, quality int")
    model = fit_quality(documents(spark, texts), labels)
    scores = [r[0] for r in documents(spark, texts).orderBy("doc_id").select(quality_score(model)).collect()]
    assert all((s >= 0.5) == (k % 4 > 0) for k, s in enumerate(scores))
    assert all(0 <= r[0] <= 1 for r in odd.select(quality_score(model)).collect())
    assert {r[0] for r in odd.select(quality_score(fit_quality(empty, labels))).collect()} == {0.5}


def test_maximal_segments_match_their_definition():
    def best_first(scores, low=0):
        """The segments by definition: the highest-scoring one, then those on either side of it."""
        spans = [(sum(scores[a:b]), a - b, a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
        if not spans or (top := max(s[0] for s in spans)) <= 0:
            return []
        _, a, b = min((b - a, a, b) for s, _, a, b in spans if s == top)
        return best_first(scores[:a], low) + [(low + a, low + b, top)] + best_first(scores[b:], low + b)

    r = random.Random(3)
    for _ in range(300):
        scores = [r.choice([-7, -3, -2, 1, 4, 8]) + r.randrange(1, 1 << 20) / (1 << 22) for _ in range(r.randrange(12))]
        assert [(a, b) for a, b, _ in toxicity.maximal_segments(scores)] == [(a, b) for a, b, _ in best_first(scores)]


def test_toxic_words_are_found_in_new_texts(spark, odd, empty):
    # "grobble" and "snarf" stand for insults.
    texts = [prose(ENGLISH, 50, k) + (" grobble you snarf" if k % 3 == 0 else "") + " " + prose(ENGLISH, 30, -k - 1) for k in range(240)]
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(160)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(documents(spark, texts), labels)
    scores = [r[0] for r in documents(spark, texts).orderBy("doc_id").select(toxicity.toxicity_score(model)).collect()]
    assert all((s >= 0.5) == (k % 3 == 0) for k, s in enumerate(scores))
    assert "grobble you snarf" in {r.passage for r in toxicity.toxic_passages(documents(spark, texts), model).collect()}
    quoted = documents(spark, [f"{prose(ENGLISH, 30, 5)} \u201cgrobble\u00a0you\u2014snarf\u201d {prose(ENGLISH, 30, 6)}"])
    assert quoted.select(toxicity.toxicity_score(model)).first()[0] >= 0.5
    assert all(r[0] < 0.5 for r in odd.select(toxicity.toxicity_score(model)).collect())
    assert all(r[0] < 0.5 for r in odd.select(toxicity.toxicity_score(toxicity.fit_toxicity(empty, labels))).collect())


def components_by_pairs(texts):
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    owner = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common):
            x, y = owner[a], owner[b]
            owner = [min(x, y) if o in (x, y) else o for o in owner]
    return [(len(s), o) for s, o in zip(sets, owner)]


def test_near_duplicates_match_all_pairs(spark, empty):
    r, texts = random.Random(5), list(ODD[:5]) + ["one two three", "One two  three", "one two", "a b c d e f g", "a b c d e f g h"]
    vocabulary = [f"w{k}" for k in range(3000)]
    for group in range(30):
        base = [r.choice(vocabulary) for _ in range(r.choice([12, 60, 300]))]
        for _ in range(r.choice([1, 2, 8])):
            copy = list(base)
            for _ in range(r.randrange(0, 1 + len(base) // 25)):
                copy[r.randrange(len(copy))] = r.choice(vocabulary)
            texts.append(" ".join(copy))
    found = {x.doc_id: (x.n_shingles, x.component_id, x.kept) for x in near_dedup.near_duplicates(documents(spark, texts)).collect()}
    assert [found[k] for k in range(len(texts))] == [(n, o, o == k) for k, (n, o) in enumerate(components_by_pairs(texts))]
    assert near_dedup.near_duplicates(empty).count() == 0
    nameless = spark.createDataFrame([(None, "a b c"), (4, "a b c"), (None, "d e f"), (None, None)], "doc_id long, text string")
    assert sorted((x.component_id or 0, x.kept) for x in near_dedup.near_duplicates(nameless).collect()) == [(0, True), (0, True), (4, False), (4, True)]


def test_components_join_long_chains(spark):
    links = [(k, k + 1) for k in range(60)] + [(100, 101), (101, 100), (7, 7)]
    found = near_dedup.components(spark.createDataFrame(links, "a long, b long")).collect()
    groups = {}
    for row in found:
        groups.setdefault(row.component, set()).add(row.id)
    assert sorted(map(sorted, groups.values())) == [list(range(61)), [100, 101]]


def test_vector_search_matches_brute_force(spark):
    r = np.random.default_rng(2)
    vectors = r.integers(-60, 60, (400, 12))
    vectors[100:140] = vectors[100]  # ties
    rows = [(int(i), v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<long>")
    found = vector_search.top_scores(table, table.filter("vec_id % 20 = 0"), k=5).collect()
    want = set()
    for q in range(0, 400, 20):
        order = sorted((-int(vectors[k] @ vectors[q]), k) for k in range(400) if k != q)[:5]
        want |= {(q, n, k, -s) for n, (s, k) in enumerate(order, 1)}
    assert {tuple(x) for x in found} == want
    assert vector_search.top_scores(table.limit(0), table).count() == 0
    assert vector_search.top_scores(table.filter("vec_id < 3"), table.filter("vec_id = 0"), k=5).count() == 2


def test_vector_search_reads_few_exact_vectors(spark):
    r = np.random.default_rng(4)
    vectors = r.normal(0, 3000, (3000, 16)).astype(int)
    rows = [(int(i), int(i), v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "key long, vec_id long, embedding array<int>")
    pairs = vector_search.likely_pairs(table, table.filter("vec_id % 50 = 0"), k=5).collect()
    exact = {(p["query"], p["vector"]): int(vectors[p["query"]] @ vectors[p["vector"]]) for p in pairs}
    assert all(p["least"] <= exact[p["query"], p["vector"]] <= p["most"] for p in pairs)
    assert 60 * 5 <= len(pairs) < 60 * 15  # of 60 * 2999
    for q in range(0, 3000, 50):
        order = sorted((-int(vectors[k] @ vectors[q]), k) for k in range(3000) if k != q)[:5]
        assert {(q, k) for _, k in order} <= set(exact)


def test_vector_search_takes_large_groups_of_copies_and_uneven_lengths(spark):
    rows = [(i, [3, -2, 5]) for i in range(500)] + [(500, [3, -2, 5, 9]), (501, [4]), (502, [3, -2, 5]), (502, [3, -2, 5]), (503, None), (None, [9, 9, 9]), (504, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<int>")
    found = vector_search.top_scores(table, table.filter("vec_id in (2, 500)"), k=3).collect()
    assert {tuple(f) for f in found} == {(2, 1, 0, 38), (2, 2, 1, 38), (2, 3, 3, 38), (500, 1, 0, 38), (500, 2, 1, 38), (500, 3, 2, 38)}


def test_jump_hash_moves_rows_to_new_shards_only(spark):
    keys = np.random.default_rng(1).integers(-(1 << 62), 1 << 62, 20_000)
    for n in (1, 2, 16, 50):
        now, grown = sharding.jump_hash(keys, n), sharding.jump_hash(keys, n + 1)
        assert now.min() >= 0 and now.max() < n
        assert set(grown[grown != now]) == {n}
        assert abs((grown != now).mean() - 1 / (n + 1)) < 0.02
    rows = spark.range(5000).select((F.col("id") % 4000).alias("id"), F.lit(1).alias("slot_")).withColumn("shard", sharding.shard_of(7, "id"))
    for group in rows.transform(sharding.slots, "shard", "id").groupBy("shard").agg(F.sort_array(F.collect_list("slot")).alias("s")).collect():
        assert list(group.s) == list(range(len(group.s)))


def test_items_with_a_few_changed_words_are_found_in_place(spark, odd, empty):
    items = [prose([f"i{k}" for k in range(500)], n, n) for n in (5, 12, 30, 47, 90)] + [None, "", "too short"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    around, texts = prose(ENGLISH, 40, 9), []
    for item in items[:5]:
        words = item.split()
        for n in range(len(words) // 10):
            words[5 + 10 * n] = "changed"
        texts += [f"{around} {' '.join(words)} {around}", f"é {item.upper()}", " ".join(item.split()[::-1])]
    found = {(x.doc_id, x.item_id): x for x in decontaminate.contaminated(documents(spark, texts), benchmark).collect()}
    assert set(found) == {(3 * k + n, k) for k in range(5) for n in (0, 1)}
    assert all(texts[3 * k + 1][found[3 * k + 1, k].start : found[3 * k + 1, k].end] == items[k].upper() for k in range(5))
    assert [found[3 * k, k].edits for k in range(5)] == [0, 1, 3, 4, 9]
    assert decontaminate.contaminated(odd, benchmark).count() == 0
    assert decontaminate.contaminated(empty, benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("n", [20, 79, 200, 500, 1000])
def test_items_of_any_length_are_found_with_all_allowed_edits(spark, n):
    r, vocabulary = random.Random(n), [f"i{k}" for k in range(5000)]
    items = [[r.choice(vocabulary) for _ in range(n)] for _ in range(40)]
    texts = []
    for item in items:
        copy = list(item)
        for _ in range(n // 10):
            at = r.randrange(len(copy))
            copy[at : at + r.randrange(2)] = [r.choice(vocabulary)] * r.randrange(2)
        texts.append(f"{prose(ENGLISH, 300, n)} {' '.join(copy)} {prose(ENGLISH, 50, n)}")
    benchmark = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id long, text string")
    found = decontaminate.contaminated(documents(spark, texts), benchmark).collect()
    assert all(x.doc_id == x.item_id and x.edits <= n // 10 for x in found)
    assert len({x.doc_id for x in found}) >= 38
    for x in found:
        part = texts[x.doc_id][x.start : x.end].split()
        assert decontaminate.word_edits(*(np.array(list(map(hash, w))) for w in (items[x.item_id], part)), n)[0] == x.edits


def test_short_items_and_typographic_signs(spark):
    items = ["yes", "so it is", "one two three four five six seven", "don't say no to it's own", "-"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = ["Oh yes, so it is. Yes!", "so it\u00a0was", "\u201cone two\u201d\u2014three four five six\u2026seven", "don\u2019t say no to \u00abit\u2019s own\u00bb", "so it", "is"]
    found = {(x.doc_id, x.item_id): texts[x.doc_id][x.start : x.end] for x in decontaminate.contaminated(documents(spark, texts), benchmark).collect()}
    assert found == {(0, 0): "yes", (0, 1): "so it is", (2, 2): texts[2][1:], (3, 3): texts[3][:-1]}
    assert {x.item_id for x in decontaminate.contaminated(documents(spark, texts), benchmark, least_words=5).collect()} == {2, 3}


def test_short_texts_take_the_registers_of_the_first_filled_buckets():
    for buckets in (near_dedup.BUCKETS, near_dedup.FINE_BUCKETS):
        column = near_dedup.pa.array([prose([f"w{k}" for k in range(999)], n, n) for n in (1, 6, 9, 20, 30, 50, 200)])
        for shingles, cuts in near_dedup.shingle_sets(column):
            for row, got in enumerate(near_dedup.registers(shingles, cuts, buckets)):
                own = {int((int(s) & 0xFFFFFF) * buckets >> 24) for s in shingles[cuts[row] : cuts[row + 1]]}
                source = [b if b in own else next((p for p in near_dedup.probes(buckets)[b] if p in own), None) for b in range(buckets)]
                assert all(s is None or got[b] == got[s] for b, s in enumerate(source))


def test_packing_keeps_every_token_in_place(spark, odd, empty):
    if not os.path.exists(TOKENIZER):
        pytest.skip("set TOKENIZER_DIR to the folder with the tokenizer files")
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(TOKENIZER)
    tricky = documents(spark, ODD + ["Don't~stop ~ ΣΑΣ it's <|endoftext|> 3.14 ÉÈ é", "x y\x1cz\r\nw", "..."])
    ids = {r.doc_id: plain.encode(r.text or "", add_special_tokens=False).ids + [0] for r in tricky.collect()}
    pieces = packing.pack_documents(tricky, TOKENIZER).collect()
    for doc, want in ids.items():
        own = sorted((p for p in pieces if p.doc_id == doc), key=lambda p: p.piece)
        assert [(p.start, p.length) for p in own] == [(k, min(2048, len(want) - k)) for k in range(0, len(want), 2048)]
        assert all(p.ids_crc32 == zlib.crc32(np.array(want[p.start : p.start + p.length], "<u4").tobytes()) for p in own)
    made = {r.sequence_id: list(r.ids) for r in packing.sequences(tricky, TOKENIZER).collect()}
    assert sorted(sum(made.values(), [])) == sorted(sum(ids.values(), [])) and max(map(len, made.values())) <= 2048
    assert packing.pack_documents(empty, TOKENIZER).count() == 0


def test_ids_are_the_tokenizers_own():
    if not os.path.exists(TOKENIZER):
        pytest.skip("set TOKENIZER_DIR to the folder with the tokenizer files")
    r, words = random.Random(3), packing.WordTokens(TOKENIZER)
    signs = ["abcABC'st.,;:!?()\"-*#$%&|~ \n", "İıŞşĞğÉéÈΣσςßŉ .,'", "\u0327\u0301\u0307aeiAEI., \n"]
    for _ in range(20):
        texts = ["VALİSİ, x"]
        for _ in range(1000):
            # Signs of one kind, or any characters between blanks.
            some = r.choice([*signs, [chr(r.choice([r.randrange(0x20, 0x3000), r.randrange(0xE000, 0x1FFFF)])) for _ in range(9)] + [" ", ","]])
            texts.append("".join(r.choice(some) for _ in range(r.randrange(14))))
        want = words.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        assert [np.frombuffer(ids, "<u4").tolist() for ids in words.ids(texts)] == [w.ids for w in want]
    text = "VALİSİ, x y\nz <|endoftext|> " * 200_000
    assert np.frombuffer(words.ids([text])[0], "<u4").tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids


def test_packing_wastes_little():
    lengths = np.random.default_rng(4).integers(1, 2049, 5000)
    sequence, offset = packing.pack(lengths)
    assert np.bincount(sequence, lengths).max() <= 2048
    assert sequence.max() + 1 <= 1.02 * lengths.sum() / 2048 + 1
    for k in range(50):
        at = np.flatnonzero(sequence == k)
        at = at[np.argsort(offset[at])]
        assert (offset[at] == np.cumsum(lengths[at]) - lengths[at]).all()


def test_base_spans_match_the_plain_patterns():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    r = random.Random(8)
    for _ in range(20_000):
        text = "".join(r.choice("ab1.@_-+ 2(9") for _ in range(r.randrange(24)))
        want = [(0, *m.span()) for m in email.finditer(text)]
        want += [(1, *m.span()) for m in ip.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
        assert [s for s in pii.base_spans(text) if s[0] < 2] == want
    assert pii.base_spans("x" * 300_000 + "1" * 300_000) == []


def test_personal_data_is_found_and_taken_out(spark, odd, empty):
    # Made-up addresses, numbers and a made-up key.
    texts = ["write to jo.doe@mail.example.org or +1 (555) 010-0199 now", 'card 4111 1111 1111 1111, host 10.0.0.300 or 10.0.0.30'] + [
        f'é token = "{zlib.crc32(bytes([k])):08x}{"0a1b2c3d" * 4}" end' for k in range(20)
    ]
    found = {r.doc_id: r for r in pii.personal_spans(documents(spark, texts)).select("doc_id", pii.written("base").alias("base"), pii.written("spans").alias("spans")).collect()}
    assert found[0].base == "email:9:32,phone:36:53" and found[1].base == "ip:45:54,card:5:24"
    assert all(found[k].spans == "secret:11:51" and found[k].base == "" for k in range(2, 22))
    cleaned = [r.text for r in pii.redact(documents(spark, texts)).orderBy("doc_id").collect()]
    assert cleaned[0] == "write to [email] or [phone] now" and cleaned[5] == 'é token = "[secret]" end'
    assert [r.text for r in pii.redact(odd).orderBy("doc_id").collect()] == ODD
    assert pii.personal_spans(empty).count() == 0


def test_numbers_beside_other_numbers_are_found(spark):
    # Made-up phone numbers and well-known test card numbers.
    cards = ["4111111111111111", "5500 0000 0000 0004", "6011-0000-0000-0004", "4111 1111 1111 1111"]
    phone = "+1 (826) 555-4081"
    texts = [f"a {x} {y} b" for x, y in itertools.permutations(cards, 2)] + [f"a {' '.join(cards * 50)} b", f"a {cards[0]} 123 b"]
    texts += [f"a {phone} 190.137.223.204 b", f"a {phone} {cards[1]} b", f"a 10.0.0.30 {cards[0]} {phone} {phone} b"]
    found = [r.text for r in pii.redact(documents(spark, texts)).orderBy("doc_id").collect()]
    assert not [t for t in found if re.search("[0-9]{4}", t)]
    assert found[14] == "a [phone] [ip] b" and found[16] == "a [ip] [card] [phone] [phone] b"
    spans = pii.personal_spans(documents(spark, texts[14:15])).select(pii.written("base"), pii.written("spans")).first()
    assert tuple(spans) == ("ip:20:35", "ip:20:35,phone:2:19")


def test_keys_without_quotes_are_found(spark):
    # Made-up keys in made-up settings, and addresses of made-up pages.
    keys = [f'{zlib.crc32(bytes([k])):08x}{"0a1b2c3d" * 4}' for k in range(20)]
    texts = [f"export API_KEY={k}\nnext" for k in keys] + [f"see https://example.org/blog/2024/windows{k}-install-guide-for-all now" for k in range(20)]
    found = [r.text for r in pii.redact(documents(spark, texts)).orderBy("doc_id").collect()]
    assert found == ["export API_KEY=[secret]\nnext"] * 20 + texts[20:]


def test_long_runs_of_numbers_are_put_to_the_vote_whole():
    # Made-up phone numbers.
    numbers = [f"826-555-{k:04}" for k in range(40)]
    for text in (" ".join(numbers), " ".join(numbers).replace("-", " "), "555-0199 555-0123 555-0145", "12345678901234567890 1234567 1234567890123456 12"):
        spans = list(pii.number_spans(text))
        assert all(7 <= len(pii.digits_of(text[a:b])) <= 19 for a, b in spans)
        covered = {k for a, b in spans for k in range(a, b)}
        assert all(m[0] == "12345678901234567890" or covered.issuperset(range(*m.span())) for m in re.finditer("[0-9]+", text))
    assert [" ".join(numbers)[a:b] for a, b in pii.number_spans(" ".join(numbers))] == numbers


def test_reply_trees_become_ranked_conversations(spark):
    # Made-up chat turns: a tree of two branches, a circle, a message whose parent is missing, and a tree without an id.
    rows = [
        (1, 1, None, 1.0, "user", "q"), (1, 2, 1, 2.0, "assistant", "a"), (1, 3, 1, 5.0, "assistant", "b</turn>\n### x: ###\\"), (1, 4, 2, 9.0, "user", "c"),
        (1, 5, 4, None, "assistant", "d"), (1, 6, 3, 0.0, None, None), (2, 1, 2, 0.0, "user", "loop"), (2, 2, 1, 0.0, "user", "loop"), (3, 5, 9, 1.0, "us:er", "alone"),
        (None, 1, None, 1.0, "user", "who"), (None, 2, 1, 1.0, "assistant", "me"), (None, 3, 1, 0.0, "assistant", "you"),
    ]
    messages = spark.createDataFrame(rows, "conv_id long, node long, parent long, score double, role string, text string")
    made = chat.conversations_of(messages).withColumn("turns", chat.read_back(F.col("formatted"))).withColumn("said", chat.trained_text(F.col("formatted"), F.col("loss")))
    found = {(r.conv_id, r["rank"]): ([tuple(t) for t in r.turns], r.said, r.score) for r in made.collect()}
    assert found == {
        (1, 1): ([("user", "q"), ("assistant", "a"), ("user", "c"), ("assistant", "d")], "ad", 12.0),
        (1, 2): ([("user", "q"), ("assistant", "b</turn>\n### x: ###\\"), ("", "")], "b</turn>\n### x: ###\\", 6.0),
        (3, 1): ([("us:er", "alone")], "", 1.0),
        (None, 1): ([("user", "who"), ("assistant", "me")], "me", 2.0),
        (None, 2): ([("user", "who"), ("assistant", "you")], "you", 1.0),
    }
    assert chat.conversations_of(messages, best=1).count() == 3
    assert chat.conversations_of(messages.limit(0)).count() == 0


def test_long_threads_keep_their_order(spark):
    rows = spark.range(200).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.lit("user").alias("role"), F.col("id").cast("string").alias("text"))
    found = chat.conversations_of(chat.threaded(rows)).select(chat.read_back(F.col("formatted")).alias("t")).first().t
    assert [t.text for t in found] == [str(k) for k in range(200)]
