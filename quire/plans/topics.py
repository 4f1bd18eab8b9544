"""Jobs downstream of topic fitting: assignments, evaluation, prediction and reports.

They take beta and gamma tables. Here those come from the count-based
stand-in model (one topic per language), which is deterministic, so each
result can be stated exactly; the same operators run on a fitted model's
tables (see ``quire.plans.modelling``).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.config import stored
from quire.functions.hashing import document_key, seeded_hash
from quire.operators import discriminant as lda_clf
from quire.operators import dtm
from quire.operators import topics as tp
from quire.operators.ordinals import consecutive_ids
from quire.operators.wordlists import sized_broadcast
from quire.plans import documents as docs
from quire.plans import sql_fragments as S
from quire.plans.common import materialize, open_tables, table_path, write_table
from quire.sources.tables import Tables

KEYS = ["work_id", "chapter"]
FEATURES = ["topic_1", "topic_2", "topic_3", "topic_4"]


class StandinModel(docs.ChapterCorpus):
    """Words of one job's chapters with the stand-in model's beta and gamma.

    Both follow from sums over single uses of words, which need no count of
    every word in every chapter. So the words are stored once, and they are
    counted by chapter only in jobs that ask for ``counts``.
    """

    @cached_property
    def uses(self) -> DataFrame:
        words = stored(docs.chapter_words(self.t).select(*KEYS, "word"))
        return words.withColumn("n", F.lit(1).cast("long"))

    @cached_property
    def counts(self) -> DataFrame:
        return materialize(docs.chapter_counts(self.t, self.uses))

    @cached_property
    def beta(self) -> DataFrame:
        return materialize(tp.standin_topic_terms(self.uses, self.t.works().select("work_id", "lang")))

    @cached_property
    def gamma(self) -> DataFrame:
        gamma = tp.standin_document_topics(self.uses, self.beta, KEYS)
        return materialize(gamma.join(self.t.works().select("work_id", "title"), "work_id"))


def standin_topic_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count-based topic-term table, topics 1-4 standing for de, en, es, fr."""
    return StandinModel(open_tables(spark, tables_dir)).beta


def standin_document_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document-topic proportions from the stand-in topic-term table."""
    return StandinModel(open_tables(spark, tables_dir)).gamma.select("work_id", "chapter", "title", "topic", "gamma")


def topic_top_terms(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The top n terms of each topic by beta, ties kept."""
    return tp.top_terms(standin_topic_terms(spark, tables_dir), n)


def _assignments(t: Tables) -> DataFrame:
    gamma = StandinModel(t).gamma
    return tp.classify(gamma, KEYS).select("work_id", "chapter", "title", "topic", "gamma")


def classify_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's most likely topic, ties kept."""
    return _assignments(open_tables(spark, tables_dir))


def consensus_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The commonest assigned topic of each work's chapters, ties kept."""
    return tp.consensus(_assignments(open_tables(spark, tables_dir)), ["work_id", "title"]).select(
        "work_id", "title", "topic", "n"
    )


def misclassified_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chapters assigned a topic that is not their work's consensus."""
    t = open_tables(spark, tables_dir)
    assigned = _assignments(t)
    cons = tp.consensus(assigned, ["work_id", "title"])
    return tp.misclassified(assigned, cons).select("work_id", "chapter", "title", "topic", "other_work_id")


def heldout_perplexity(spark: SparkSession, tables_dir: str, folds: int = 5, seed: int = 1234) -> DataFrame:
    """Perplexity of each fold's documents under the stand-in beta and gamma."""
    m = StandinModel(open_tables(spark, tables_dir))
    counts, beta, gamma = m.counts, m.beta, m.gamma
    folded = counts.join(dtm.assign_folds(counts.select(*KEYS).distinct(), folds, seed), KEYS)
    return tp.heldout_perplexity(folded, beta, gamma, KEYS, ["fold"]).select(
        "fold", "documents", "tokens", "perplexity"
    )


def select_topic_count(spark: SparkSession, tables_dir: str, ks=(2, 3, 4), folds: int = 5, seed: int = 1234) -> DataFrame:
    """Mean and spread of per-fold perplexity for each k, flagging the best k.

    For each k the stand-in beta is restricted to topics 1..k and gamma is
    restricted the same way and rescaled to sum to 1.
    """
    m = StandinModel(open_tables(spark, tables_dir))
    counts, beta, gamma = m.counts, m.beta, m.gamma
    folded = counts.join(dtm.assign_folds(counts.select(*KEYS).distinct(), folds, seed), KEYS)
    runs = []
    for k in ks:
        b = beta.filter(F.col("topic") <= k)
        g = gamma.filter(F.col("topic") <= k)
        g = g.withColumn("gamma", F.col("gamma") / F.sum("gamma").over(_per_doc()))
        runs.append(
            tp.heldout_perplexity(folded, b, g, KEYS, ["fold"]).select(
                F.lit(k).alias("k"), "fold", "perplexity"
            )
        )
    table = runs[0]
    for r in runs[1:]:
        table = table.unionByName(r)
    return summarise_perplexity(table)


def _per_doc():
    from pyspark.sql import Window

    return Window.partitionBy(*KEYS)


def summarise_perplexity(table: DataFrame) -> DataFrame:
    """Per k: folds, mean, sample sd and whether the mean is the lowest (ties all best)."""
    from pyspark.sql import Window

    per_k = table.groupBy("k").agg(
        F.count(F.lit(1)).alias("folds"),
        F.avg("perplexity").alias("mean"),
        F.stddev_samp("perplexity").alias("sd"),
    )
    best = per_k.withColumn("_min", F.min("mean").over(Window.partitionBy()))
    return best.select(
        F.col("k").cast("int"), "folds", "mean", "sd", (F.col("mean") == F.col("_min")).alias("best")
    )


def features_of(t: Tables) -> DataFrame:
    gamma = StandinModel(t).gamma
    wide = gamma.groupBy("work_id", "chapter", "title").agg(
        *[F.coalesce(F.max(F.when(F.col("topic") == i, F.col("gamma"))), F.lit(0.0)).alias(f"topic_{i}") for i in range(1, 5)]
    )
    label = F.regexp_replace(F.lower(F.col("title")), " ", "_")
    return wide.select("work_id", "chapter", *FEATURES, label.alias("label"))


def topic_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per document: topic_1..topic_4 and a normalised work label."""
    return features_of(open_tables(spark, tables_dir))


def split_of(features: DataFrame, fraction: float = 0.8, seed: int = 1234) -> DataFrame:
    """Exact split: the first round(fraction * N) rows by (h(x), work_id, chapter) are train."""
    h = seeded_hash(document_key(), seed)
    n = features.count()
    cut = int(fraction * n + 0.5)
    ranked = consecutive_ids(
        features.withColumn("_h", h), [F.col("_h"), F.col("work_id"), F.col("chapter")], id_col="_pos"
    )
    return ranked.withColumn("split", F.when(F.col("_pos") <= cut, "train").otherwise("test")).drop("_h", "_pos")


def train_test_split(spark: SparkSession, tables_dir: str, fraction: float = 0.8, seed: int = 1234) -> DataFrame:
    """An exact, reproducible train/test split of the feature rows."""
    return split_of(features_of(open_tables(spark, tables_dir)), fraction, seed).select(
        "work_id", "chapter", "split"
    )


def _split_features(t: Tables) -> DataFrame:
    return materialize(split_of(materialize(features_of(t))))


def discriminant_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save a linear discriminant of work label on the topic features."""
    t = open_tables(spark, tables_dir)
    train = _split_features(t).filter(F.col("split") == "train")
    params = lda_clf.fit(train, FEATURES)
    return write_table(params, spark, tables_dir, "discriminant_parameters").select(
        "kind", "label", "i", "j", "value"
    )


def _predictions(t: Tables, spark: SparkSession, tables_dir: str) -> DataFrame:
    split = _split_features(t)
    params = materialize(lda_clf.fit(split.filter(F.col("split") == "train"), FEATURES))
    test = split.filter(F.col("split") == "test")
    pred = lda_clf.predict(test, params, FEATURES)
    return pred.select("work_id", "chapter", F.col("label").alias("actual"), "predicted", "posterior")


def discriminant_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted work label of each test document, with its posterior."""
    return _predictions(open_tables(spark, tables_dir), spark, tables_dir)


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted against actual labels, every pair of labels included."""
    pred = materialize(discriminant_predict(spark, tables_dir))
    counts = pred.groupBy("predicted", "actual").agg(F.count(F.lit(1)).alias("n"))
    labels = pred.select(F.explode(F.array("actual", "predicted")).alias("predicted")).distinct()
    labels, counts = materialize(labels), materialize(counts)
    # Every pair of labels is what the matrix consists of. The pairs are made where they are
    # counted, in as many tasks as there are shuffle partitions, and never moved.
    dealt = labels.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "predicted")
    grid = dealt.crossJoin(sized_broadcast(labels.withColumnRenamed("predicted", "actual")))
    return grid.join(sized_broadcast(counts), ["predicted", "actual"], "left").select(
        "predicted", "actual", F.coalesce("n", F.lit(0)).alias("n")
    )


def prediction_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of test documents whose label was predicted correctly."""
    pred = discriminant_predict(spark, tables_dir)
    agg = pred.agg(
        F.count(F.lit(1)).alias("tested"), F.count_if(F.col("predicted") == F.col("actual")).alias("correct")
    )
    return agg.select(
        "tested", "correct", F.when(F.col("tested") > 0, F.col("correct") / F.col("tested")).alias("accuracy")
    )


def discriminant_axes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best separating directions in topic space and their share of between-class variance."""
    t = open_tables(spark, tables_dir)
    train = _split_features(t).filter(F.col("split") == "train")
    return lda_clf.axes(materialize(lda_clf.fit(train, FEATURES)), len(FEATURES))


def gamma_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot statistics of topic proportions per work and topic."""
    gamma = StandinModel(open_tables(spark, tables_dir)).gamma
    return tp.box_stats(gamma, ["work_id", "topic"])


def _prevalence(m: StandinModel) -> DataFrame:
    return tp.prevalence(m.gamma, m.counts.groupBy(*KEYS).agg(F.sum("n").alias("length")), KEYS)


def topic_prevalence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each topic's share of all tokens, documents weighted by length."""
    return _prevalence(StandinModel(open_tables(spark, tables_dir)))


def _relevance(m: StandinModel, lam: float = 0.6) -> DataFrame:
    totals = m.counts.groupBy(F.col("word").alias("term")).agg(F.sum("n").alias("total"))
    total = m.counts.agg(F.sum("n")).first()[0]
    pw = totals.select("term", (F.col("total") / F.lit(float(total or 0))).alias("pw"))
    return tp.relevance(m.beta, _prevalence(m), pw, lam)


def term_relevance(spark: SparkSession, tables_dir: str, lam: float = 0.6) -> DataFrame:
    """Relevance of each term to each topic, and each term's saliency."""
    return _relevance(StandinModel(open_tables(spark, tables_dir)), lam)


def topic_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jensen-Shannon divergence between every pair of topics."""
    return tp.distances(standin_topic_terms(spark, tables_dir))


def topic_report_json(spark: SparkSession, tables_dir: str, top: int = 30) -> DataFrame:
    """One JSON record per topic (prevalence, top terms, distances), also written as JSON lines."""
    m = StandinModel(open_tables(spark, tables_dir))
    prev = _prevalence(m)
    rel = _relevance(m).filter(F.col("rank") <= top)
    terms = rel.groupBy("topic").agg(
        F.array_sort(
            F.collect_list(F.struct("rank", "term", "beta", "relevance", "saliency"))
        ).alias("_t")
    ).select(
        "topic",
        F.transform(
            "_t",
            lambda r: F.struct(
                r["term"].alias("term"), r["beta"].alias("beta"),
                r["relevance"].alias("relevance"), r["saliency"].alias("saliency"),
            ),
        ).alias("terms"),
    )
    d = tp.distances(m.beta)
    both = d.select(F.col("topic_a").alias("topic"), F.col("topic_b").alias("other"), "jsd").unionByName(
        d.select(F.col("topic_b").alias("topic"), F.col("topic_a").alias("other"), "jsd")
    )
    dists = both.groupBy("topic").agg(
        F.array_sort(F.collect_list(F.struct(F.col("other").alias("topic"), "jsd"))).alias("distances")
    )
    records = (
        prev.join(terms, "topic", "left")
        .join(dists, "topic", "left")
        .select(
            F.col("topic").cast("int").alias("topic"),
            F.to_json(
                F.struct(
                    F.col("topic").cast("int").alias("topic"),
                    "prevalence",
                    F.coalesce("terms", F.array()).alias("terms"),
                    F.coalesce("distances", F.array()).alias("distances"),
                )
            ).alias("json"),
        )
    )
    path = table_path(spark, tables_dir, "topic_report_json")
    records.select("json").write.mode("overwrite").text(path)
    return records


# ---- statements of the results, for DuckDB ----

STANDIN = docs.CHAPTER_COUNTS.rstrip() + """,
sv AS (SELECT word FROM (SELECT word, sum(n) AS total FROM cc GROUP BY word) ORDER BY total DESC, word LIMIT 500),
tl AS (SELECT * FROM (VALUES (1, 'de'), (2, 'en'), (3, 'es'), (4, 'fr')) t(topic, lang)),
lc AS (SELECT c.lang, cc.word, sum(cc.n) AS c FROM cc JOIN catalog c USING (work_id) GROUP BY 1, 2),
sg AS (SELECT tl.topic, sv.word, coalesce(lc.c, 0) + 1.0 AS c1 FROM sv CROSS JOIN tl
  LEFT JOIN lc ON lc.lang = tl.lang AND lc.word = sv.word),
beta AS (SELECT topic::INT AS topic, word AS term, c1 / sum(c1) OVER (PARTITION BY topic) AS beta FROM sg),
rn AS (SELECT topic, term, beta / sum(beta) OVER (PARTITION BY term) AS r FROM beta),
gamma AS (SELECT cc.work_id, cc.chapter, cc.title, rn.topic, sum(cc.n * rn.r) / sum(cc.n) AS gamma
  FROM cc JOIN rn ON rn.term = cc.word GROUP BY 1, 2, 3, 4),
assigned AS (SELECT work_id, chapter, title, topic, gamma FROM (
  SELECT *, rank() OVER (PARTITION BY work_id, chapter ORDER BY round(gamma, 9) DESC) AS rk FROM gamma) WHERE rk = 1),
cons AS (SELECT work_id, title, topic, n FROM (
  SELECT *, rank() OVER (PARTITION BY work_id ORDER BY n DESC) AS rk FROM (
    SELECT work_id, title, topic, count(*) AS n FROM assigned GROUP BY 1, 2, 3)) WHERE rk = 1),
dl AS (SELECT work_id, chapter, sum(n) AS length FROM cells GROUP BY 1, 2),
prev AS (SELECT g.topic, sum(dl.length * g.gamma) / (SELECT sum(length) FROM dl WHERE (work_id, chapter) IN (SELECT (work_id, chapter) FROM gamma)) AS prevalence
  FROM gamma g JOIN dl USING (work_id, chapter) GROUP BY g.topic)
"""

STANDIN_TOPIC_TERMS_SQL = STANDIN + "SELECT topic, term, beta FROM beta"

STANDIN_DOCUMENT_TOPICS_SQL = STANDIN + "SELECT work_id, chapter, title, topic::INT AS topic, gamma FROM gamma"

TOPIC_TOP_TERMS_SQL = STANDIN + """
SELECT topic, term, beta, rk::INT AS rank FROM (
  SELECT *, rank() OVER (PARTITION BY topic ORDER BY round(beta, 9) DESC) AS rk FROM beta) WHERE rk <= 5
"""

CLASSIFY_DOCUMENTS_SQL = STANDIN + "SELECT work_id, chapter, title, topic::INT AS topic, gamma FROM assigned"

CONSENSUS_TOPICS_SQL = STANDIN + "SELECT work_id, title, topic::INT AS topic, n FROM cons"

MISCLASSIFIED_DOCUMENTS_SQL = STANDIN + """
SELECT a.work_id, a.chapter, a.title, a.topic::INT AS topic, o.work_id AS other_work_id
FROM assigned a LEFT JOIN cons o ON o.topic = a.topic
WHERE NOT EXISTS (SELECT 1 FROM cons c WHERE c.work_id = a.work_id AND c.topic = a.topic)
"""

HELDOUT_PERPLEXITY_SQL = STANDIN + """
, pd AS (SELECT cc.work_id, cc.chapter, cc.word, cc.n, sum(g.gamma * b.beta) AS p
  FROM cc JOIN beta b ON b.term = cc.word JOIN gamma g ON g.work_id = cc.work_id AND g.chapter = cc.chapter AND g.topic = b.topic
  GROUP BY 1, 2, 3, 4)
SELECT f.fold, count(DISTINCT (pd.work_id, pd.chapter)) AS documents, sum(pd.n)::BIGINT AS tokens,
  exp(-sum(pd.n * ln(pd.p)) / sum(pd.n)) AS perplexity
FROM pd JOIN folds f USING (work_id, chapter) GROUP BY f.fold
"""

SELECT_TOPIC_COUNT_SQL = STANDIN + """
, ks AS (SELECT * FROM (VALUES (2), (3), (4)) t(k)),
gk AS (SELECT ks.k, g.work_id, g.chapter, g.topic,
    g.gamma / sum(g.gamma) OVER (PARTITION BY ks.k, g.work_id, g.chapter) AS gamma
  FROM gamma g JOIN ks ON g.topic <= ks.k),
pd AS (SELECT gk.k, cc.work_id, cc.chapter, cc.word, cc.n, sum(gk.gamma * b.beta) AS p
  FROM cc JOIN beta b ON b.term = cc.word
  JOIN gk ON gk.work_id = cc.work_id AND gk.chapter = cc.chapter AND gk.topic = b.topic
  GROUP BY 1, 2, 3, 4, 5),
pf AS (SELECT k, f.fold, exp(-sum(pd.n * ln(pd.p)) / sum(pd.n)) AS perplexity
  FROM pd JOIN folds f USING (work_id, chapter) GROUP BY k, f.fold),
s AS (SELECT k, count(*) AS folds, avg(perplexity) AS mean, stddev_samp(perplexity) AS sd FROM pf GROUP BY k)
SELECT k::INT AS k, folds, mean, sd, mean = (SELECT min(mean) FROM s) AS best FROM s
"""

TOPIC_FEATURES = """
, feat AS (SELECT work_id, chapter,
    coalesce(max(gamma) FILTER (WHERE topic = 1), 0.0) AS topic_1,
    coalesce(max(gamma) FILTER (WHERE topic = 2), 0.0) AS topic_2,
    coalesce(max(gamma) FILTER (WHERE topic = 3), 0.0) AS topic_3,
    coalesce(max(gamma) FILTER (WHERE topic = 4), 0.0) AS topic_4,
    replace(lower(any_value(title)), ' ', '_') AS label
  FROM gamma GROUP BY work_id, chapter),
ordered AS (SELECT *, row_number() OVER (ORDER BY
    ('0x' || substr(md5('1234:' || work_id::VARCHAR || '_' || chapter::VARCHAR), 1, 15))::BIGINT, work_id, chapter) AS pos,
    count(*) OVER () AS total FROM feat),
split AS (SELECT *, CASE WHEN pos <= floor(0.8 * total + 0.5) THEN 'train' ELSE 'test' END AS split FROM ordered)
"""

TOPIC_FEATURES_SQL = STANDIN + TOPIC_FEATURES + """
SELECT work_id, chapter, topic_1, topic_2, topic_3, topic_4, label FROM feat
"""

TRAIN_TEST_SPLIT_SQL = STANDIN + TOPIC_FEATURES + "SELECT work_id, chapter, split FROM split"

DISCRIMINANT_FIT_SQL = STANDIN + TOPIC_FEATURES + """
, tr AS (SELECT * FROM split WHERE split = 'train'),
long AS (SELECT label, unnest([1, 2, 3, 4]) AS i, unnest([topic_1, topic_2, topic_3, topic_4]) AS x,
    work_id, chapter FROM tr),
mu AS (SELECT label, i, avg(x) AS m FROM long GROUP BY 1, 2),
dev AS (SELECT l.work_id, l.chapter, l.i, l.x - mu.m AS d FROM long l JOIN mu USING (label, i)),
nc AS (SELECT count(*) AS n, count(DISTINCT label) AS c FROM tr)
SELECT 'prior' AS kind, label, NULL::INT AS i, NULL::INT AS j, count(*) / (SELECT n FROM nc) AS value FROM tr GROUP BY label
UNION ALL SELECT 'mean', label, i::INT, NULL::INT, m FROM mu
UNION ALL SELECT 'cov', NULL, a.i::INT, b.i::INT, sum(a.d * b.d) / ((SELECT n FROM nc) - (SELECT c FROM nc))
  FROM dev a JOIN dev b ON a.work_id = b.work_id AND a.chapter = b.chapter GROUP BY a.i, b.i
"""

GAMMA_BOX_STATS_SQL = STANDIN + """
, q AS (SELECT work_id, topic, count(*) AS n,
    quantile_cont(gamma, 0.25) AS q1, quantile_cont(gamma, 0.5) AS median, quantile_cont(gamma, 0.75) AS q3
  FROM gamma GROUP BY 1, 2),
f AS (SELECT g.work_id, g.topic, g.gamma, q.q1 - 1.5 * (q.q3 - q.q1) AS lo, q.q3 + 1.5 * (q.q3 - q.q1) AS hi
  FROM gamma g JOIN q USING (work_id, topic)),
w AS (SELECT work_id, topic, min(gamma) FILTER (WHERE gamma >= lo AND gamma <= hi) AS lower,
    max(gamma) FILTER (WHERE gamma >= lo AND gamma <= hi) AS upper,
    count(*) FILTER (WHERE gamma < lo OR gamma > hi) AS outliers FROM f GROUP BY 1, 2)
SELECT work_id, topic::INT AS topic, n, q1, median, q3, lower, upper, outliers FROM q JOIN w USING (work_id, topic)
"""

TOPIC_PREVALENCE_SQL = STANDIN + "SELECT topic::INT AS topic, prevalence FROM prev"

RELEVANCE = """
, tf AS (SELECT term, sum(n) / (SELECT sum(n) FROM cells) AS pw FROM cells GROUP BY term),
j AS (SELECT b.topic, b.term, b.beta, p.prevalence, tf.pw, b.beta * p.prevalence AS joint
  FROM beta b JOIN prev p USING (topic) JOIN tf USING (term)),
j2 AS (SELECT *, joint / sum(joint) OVER (PARTITION BY term) AS ptw FROM j),
j3 AS (SELECT *, pw * sum(CASE WHEN ptw > 0 THEN ptw * ln(ptw / prevalence) ELSE 0 END) OVER (PARTITION BY term) AS saliency,
    0.6 * ln(beta) + 0.4 * ln(beta / pw) AS relevance FROM j2),
rel AS (SELECT topic, term, beta, relevance, saliency,
    (rank() OVER (PARTITION BY topic ORDER BY round(relevance, 9) DESC))::INT AS rank FROM j3)
"""

TERM_RELEVANCE_SQL = STANDIN + RELEVANCE + "SELECT topic, term, beta, relevance, saliency, rank FROM rel"

TOPIC_DISTANCES_SQL = STANDIN + """
, pr AS (SELECT a.topic AS topic_a, b.topic AS topic_b, a.beta AS p, b.beta AS q
  FROM beta a JOIN beta b ON a.term = b.term AND a.topic < b.topic)
SELECT topic_a, topic_b,
  0.5 * sum(CASE WHEN p > 0 THEN p * ln(p / ((p + q) / 2)) ELSE 0 END)
  + 0.5 * sum(CASE WHEN q > 0 THEN q * ln(q / ((p + q) / 2)) ELSE 0 END) AS jsd
FROM pr GROUP BY 1, 2
"""
