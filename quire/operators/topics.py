"""Operators on topic-term (beta) and document-topic (gamma) tables.

Everything downstream of topic fitting takes long tables rather than a
model object:

- beta: (topic, term, beta), P(term | topic), summing to 1 per topic;
- gamma: (document keys..., topic, gamma), P(topic | document), summing to
  1 per document.

So the same operators run on a fitted model, on a count-based stand-in, or
on tables loaded from elsewhere. Beta has k x V rows for a model of k topics
over V terms; it is a model, not data, and is joined by term to document
cells in shuffle joins (or broadcast when the planner sees it is small).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.operators.ordinals import consecutive_ids
from quire.operators.wordlists import BROADCAST_ROW_LIMIT, sized_broadcast

# Parts into which each topic's assignments are dealt when its works are too many to broadcast.
TOPIC_PARTS = 64

from quire.operators.frequency import top_k_with_ties

# The stand-in model: topic numbers 1..4 stand for these languages, in order.
STANDIN_LANGS = ["de", "en", "es", "fr"]


def standin_topic_terms(counts: DataFrame, langs: DataFrame, vocab_size: int = 500) -> DataFrame:
    """Count-based beta: one topic per language over the most frequent words.

    ``counts`` has (work_id, word, n), with any number of rows for a word; ``langs`` has (work_id, lang). The
    vocabulary is the ``vocab_size`` words with the greatest total count
    (ties by word); beta(t, w) = (c(t, w) + 1) / sum over the vocabulary of
    (c(t, v) + 1), with c(t, w) the word's count in language t.
    """
    totals = counts.groupBy("word").agg(F.sum("n").alias("total"))
    vocab = totals.orderBy(F.desc("total"), F.asc("word")).limit(vocab_size).select("word")
    per_lang = (
        counts.join(sized_broadcast(langs), "work_id")
        .groupBy("lang", "word")
        .agg(F.sum("n").alias("c"))
    )
    topics = F.array(*[F.struct(F.lit(i + 1).alias("topic"), F.lit(lang).alias("lang")) for i, lang in enumerate(STANDIN_LANGS)])
    grid = vocab.select("word", F.inline(topics))
    smoothed = grid.join(per_lang, ["lang", "word"], "left").withColumn(
        "c1", F.coalesce("c", F.lit(0)).cast("double") + 1.0
    )
    w = Window.partitionBy("topic")
    return smoothed.select(
        F.col("topic").cast("int"),
        F.col("word").alias("term"),
        (F.col("c1") / F.sum("c1").over(w)).alias("beta"),
    )


def standin_document_topics(counts: DataFrame, beta: DataFrame, keys: Sequence[str]) -> DataFrame:
    """gamma(d, t): count-weighted mean over d's vocabulary words of beta(t, w) / sum_t beta(t, w)."""
    norm = beta.withColumn("r", F.col("beta") / F.sum("beta").over(Window.partitionBy("term")))
    cells = counts.join(sized_broadcast(norm.select(F.col("term").alias("word"), "topic", "r")), "word")
    agg = cells.groupBy(*keys, "topic").agg(
        F.sum(F.col("n") * F.col("r")).alias("_num"), F.sum("n").alias("_den")
    )
    return agg.select(*keys, "topic", (F.col("_num") / F.col("_den")).alias("gamma"))


def top_terms(beta: DataFrame, n: int = 5) -> DataFrame:
    """Terms ranked by beta within each topic (rounded to 9 places), ties kept."""
    return top_k_with_ties(beta, ["topic"], "beta", n, digits=9).select("topic", "term", "beta", "rank")


def classify(gamma: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each document's most likely topics (rounded to 9 places), ties kept."""
    return top_k_with_ties(gamma, list(keys), "gamma", 1, digits=9).drop("rank")


def consensus(assignments: DataFrame, group: Sequence[str]) -> DataFrame:
    """The commonest assigned topic per group, ties kept, with its count ``n``."""
    counts = assignments.groupBy(*group, "topic").agg(F.count(F.lit(1)).alias("n"))
    return top_k_with_ties(counts, list(group), "n", 1).drop("rank")


def misclassified(assignments: DataFrame, consensus_topics: DataFrame, broadcast_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Assignments whose topic is not their work's consensus, with the works it is consensus of.

    There are only a few topics, so a shuffle on them alone would make a few
    huge tasks. Up to ``broadcast_rows`` consensus rows are broadcast; beyond
    that, each topic's assignments are dealt into parts, and every part meets
    the topic's works.
    """
    own = consensus_topics.select("work_id", "topic")
    wrong = assignments.join(own, ["work_id", "topic"], "left_anti")
    others = consensus_topics.select("topic", F.col("work_id").alias("other_work_id"))
    if others.count() <= broadcast_rows:
        return wrong.join(F.broadcast(others), "topic", "left")
    parts = F.sequence(F.lit(0), F.lit(TOPIC_PARTS - 1)).cast("array<long>")
    dealt = wrong.withColumn("_part", F.pmod(F.xxhash64(*wrong.columns), F.lit(TOPIC_PARTS)))
    return dealt.join(others.withColumn("_part", F.explode(parts)), ["topic", "_part"], "left").drop("_part")


def heldout_perplexity(
    cells: DataFrame, beta: DataFrame, gamma: DataFrame, keys: Sequence[str], group: Sequence[str] = ()
) -> DataFrame:
    """exp(-sum n ln p(d, w) / sum n), p(d, w) = sum_t gamma(d, t) beta(t, w).

    ``cells`` has (keys..., group..., word, n); only documents with gamma rows
    and words in beta's vocabulary are scored. Returns documents, tokens and
    perplexity per ``group``.
    """
    # One row per word and one per document, so no cell is repeated for each topic.
    by_word = beta.groupBy(F.col("term").alias("word")).agg(F.collect_list(F.struct("topic", "beta")).alias("_beta"))
    by_document = gamma.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("topic", "gamma"))).alias("_gamma"))
    share = lambda t: F.coalesce(F.col("_gamma")[t["topic"]], F.lit(0.0)) * t["beta"]
    mix = (
        cells.join(by_word, "word")
        .join(by_document, list(keys))
        .select(*keys, *group, "n", F.aggregate("_beta", F.lit(0.0), lambda p, t: p + share(t)).alias("p"))
    )
    return mix.groupBy(*group).agg(
        F.count_distinct(*keys).alias("documents"),
        F.sum("n").cast("long").alias("tokens"),
        F.exp(-F.sum(F.col("n") * F.log("p")) / F.sum("n")).alias("perplexity"),
    )


def prevalence(gamma: DataFrame, lengths: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each topic's share of all tokens: sum length * gamma / sum length."""
    g = gamma.join(lengths.select(*keys, "length"), list(keys))
    total = lengths.join(gamma.select(*keys).distinct(), list(keys), "left_semi").agg(
        F.sum("length").alias("_t")
    )
    per_topic = g.groupBy("topic").agg(F.sum(F.col("length") * F.col("gamma")).alias("_s"))
    t = total.first()["_t"]
    return per_topic.select("topic", (F.col("_s") / F.lit(t)).alias("prevalence"))


def relevance(beta: DataFrame, topic_share: DataFrame, term_share: DataFrame, lam: float = 0.6) -> DataFrame:
    """Relevance per (topic, term) and saliency per term, as a topic browser shows them.

    ``topic_share`` has (topic, prevalence) and ``term_share`` has (term, pw).
    """
    b = beta.join(topic_share, "topic").join(term_share, "term")
    per_term = Window.partitionBy("term")
    b = b.withColumn("_joint", F.col("beta") * F.col("prevalence")).withColumn(
        "_ptw", F.col("_joint") / F.sum("_joint").over(per_term)
    )
    b = b.withColumn(
        "_kl", F.when(F.col("_ptw") > 0, F.col("_ptw") * F.log(F.col("_ptw") / F.col("prevalence"))).otherwise(0.0)
    ).withColumn("saliency", F.col("pw") * F.sum("_kl").over(per_term))
    b = b.withColumn(
        "relevance",
        F.lit(lam) * F.log("beta") + F.lit(1 - lam) * F.log(F.col("beta") / F.col("pw")),
    )
    ranked = b.withColumn(
        "rank",
        F.rank().over(Window.partitionBy("topic").orderBy(F.round("relevance", 9).desc())).cast("int"),
    )
    return ranked.select("topic", "term", "beta", "relevance", "saliency", "rank")


def distances(beta: DataFrame) -> DataFrame:
    """Jensen-Shannon divergence (natural log) for every pair of topics a < b.

    Terms present in only one topic contribute ½ P ln 2; those are counted
    from each topic's mass outside the shared terms, so missing terms never
    need materialising.
    """
    pos = beta.filter(F.col("beta") > 0)
    mass = pos.groupBy("topic").agg(F.sum("beta").alias("mass"))
    a = pos.select(F.col("topic").alias("topic_a"), "term", F.col("beta").alias("p"))
    b = pos.select(F.col("topic").alias("topic_b"), "term", F.col("beta").alias("q"))
    m = (F.col("p") + F.col("q")) / 2
    shared = (
        a.join(b, "term")
        .filter(F.col("topic_a") < F.col("topic_b"))
        .groupBy("topic_a", "topic_b")
        .agg(
            F.sum(F.col("p") * F.log(F.col("p") / m) + F.col("q") * F.log(F.col("q") / m)).alias("_s"),
            F.sum("p").alias("_sp"),
            F.sum("q").alias("_sq"),
        )
    )
    topics = mass.select(F.col("topic"), "mass")
    pairs = (
        topics.select(F.col("topic").alias("topic_a"), F.col("mass").alias("ma"))
        .join(topics.select(F.col("topic").alias("topic_b"), F.col("mass").alias("mb")), F.col("topic_a") < F.col("topic_b"))
    )
    out = pairs.join(shared, ["topic_a", "topic_b"], "left").fillna(0.0, ["_s", "_sp", "_sq"])
    jsd = 0.5 * F.col("_s") + 0.5 * math.log(2) * (F.col("ma") - F.col("_sp") + F.col("mb") - F.col("_sq"))
    return out.select(F.col("topic_a").cast("int"), F.col("topic_b").cast("int"), jsd.alias("jsd"))


def box_stats(values: DataFrame, group: Sequence[str], value: str = "gamma") -> DataFrame:
    """Quartiles (linear interpolation), whiskers at 1.5 IQR and outlier counts per group.

    Null values are left out. All values are numbered in order over range
    partitions, and each group's quartiles are read off at their places, so no
    task holds a whole group.
    """
    known = values.select(*group, F.col(value).alias("_v")).filter(F.col("_v").isNotNull())
    ranked = consecutive_ids(known, [*(F.col(c) for c in group), F.col("_v")], id_col="_id")
    sizes = ranked.groupBy(*group).agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("n"))
    placed = ranked.join(sized_broadcast(sizes), list(group)).withColumn("_at", F.col("_id") - F.col("_first"))

    def quartile(share: float):
        place = (F.col("n") - 1) * share
        low, weight = F.floor(place), place - F.floor(place)
        part = F.when(F.col("_at") == low, F.col("_v") * (1 - weight)).when(F.col("_at") == low + 1, F.col("_v") * weight)
        return F.sum(part)

    q = placed.groupBy(*group, "n").agg(quartile(0.25).alias("q1"), quartile(0.5).alias("median"), quartile(0.75).alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    bounds = q.select(*group, (F.col("q1") - 1.5 * iqr).alias("_lo"), (F.col("q3") + 1.5 * iqr).alias("_hi"))
    inside = F.col("_v").between(F.col("_lo"), F.col("_hi"))
    # No value lies between a fence and its whisker, so the values outside
    # the whiskers are exactly those outside the fences.
    whiskers = ranked.join(sized_broadcast(bounds), list(group)).groupBy(*group).agg(
        F.min(F.when(inside, F.col("_v"))).alias("lower"),
        F.max(F.when(inside, F.col("_v"))).alias("upper"),
        F.count_if(~inside).alias("outliers"),
    )
    return q.join(whiskers, list(group)).select(
        *group, "n", "q1", "median", "q3", "lower", "upper", "outliers"
    )
