"""Training conversations from reply trees.

Messages that answer each other form trees. Joining runs of messages to the
runs that answer them, level by level, lists every path from a root to a leaf;
the paths of a tree are ranked by their messages' scores, and each chosen one is
written as a conversation. All of it is DataFrame work.

A thread without side branches is one run, found by doubling steps, so a long
thread takes a few joins and not one for every message.

A turn is written as ``### role: text</turn>`` and a line feed. Control strings
inside texts and roles are escaped so that the original can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.llm.storage import stored

OPEN, CLOSE = "### ", "</turn>\n"
# What is written in a text in place of a control string, in this order. A
# backslash is doubled first, so a single one between these signs is never the text's own.
IN_TEXT = (("\\", "\\\\"), ("##", "#\\#"), ("</turn>", "<\\/turn>"))
IN_ROLE = (("%", "%25"), (":", "%3A"), ("#", "%23"), ("<", "%3C"))


def _replace(c: Column, pairs: tuple[tuple[str, str], ...], back: bool = False) -> Column:
    for plain, written in reversed(pairs) if back else pairs:
        c = F.replace(c, F.lit(written if back else plain), F.lit(plain if back else written))
    return c


def threaded(conversations: DataFrame) -> DataFrame:
    """Plain conversations (conv_id, turn, role, text) as trees of one branch.

    Every row answers the one before it by turn. Rows of equal turn are
    ordered by role and text; a null turn comes first.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return conversations.select("conv_id", "role", "text", F.row_number().over(order).cast("long").alias("node")).select(
        "conv_id", "node", F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"), F.lit(0.0).alias("score"), "role", "text"
    )


def runs(nodes: DataFrame) -> DataFrame:
    """Add ``run``, the first message of the unbranched run, and ``step``, the place in it.

    A message continues its parent's run if it is the only answer. Each turn
    doubles how far a message looks back. Messages that answer each other in a
    circle have no first one and are left out.
    """
    answers = nodes.filter(F.col("parent").isNotNull()).groupBy("conv_id", F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("answers"))
    only = nodes.select("conv_id", "node").join(answers, ["conv_id", "node"], "left").select("conv_id", F.col("node").alias("parent"), "answers")
    nodes = nodes.join(only, ["conv_id", "parent"], "left").withColumn("parent", F.when(F.col("answers").isNotNull(), F.col("parent")))
    follows = F.coalesce(F.col("answers") == 1, F.lit(False))
    nodes = stored(nodes.withColumn("run", F.when(follows, F.col("parent")).otherwise(F.col("node"))).withColumn("step", follows.cast("long")).drop("answers"))
    for _ in range(nodes.count().bit_length() + 1):
        if nodes.filter("run <> node").join(nodes.filter("run <> node").select("conv_id", F.col("node").alias("run")), ["conv_id", "run"], "left_semi").isEmpty():
            break
        back = nodes.select("conv_id", F.col("node").alias("run"), F.col("run").alias("further"), F.col("step").alias("more"))
        nodes = stored(
            nodes.join(back, ["conv_id", "run"]).withColumn("run", F.col("further")).withColumn("step", F.col("step") + F.col("more")).drop("further", "more")
        )
    return nodes.join(nodes.filter("run = node").select("conv_id", "run"), ["conv_id", "run"], "left_semi")


def conversations_of(messages: DataFrame, best: int | None = None) -> DataFrame:
    """The ``best`` paths of every tree (all, if None), each as one training text.

    ``messages`` has conv_id, node (unique in its tree), parent (null for a
    root), score, role and text. Returns (conv_id, rank, score, formatted,
    loss), where ``loss`` lists the start and length, in characters, of what a
    model is trained to say: the assistant's texts. A path's score is the sum
    of its messages'; ties go to the leaf of the smaller node. Null texts and
    roles are empty, null scores 0, and a message whose parent is missing is
    a root. Of rows with the same node one is kept. Messages without a conv_id
    are one tree of their own.
    """
    empty = F.lit("")
    # Joins never match null, but they do match structs that hold one.
    nodes = messages.select(
        F.struct("conv_id").alias("conv_id"), "node", "parent", F.coalesce("score", F.lit(0.0)).alias("score"), F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text")
    )
    nodes = runs(nodes.dropDuplicates(["conv_id", "node"]))
    of_run = nodes.groupBy("conv_id", "run").agg(F.sum("score").alias("score"), F.max("node").alias("leaf"), F.max(F.when(F.col("node") == F.col("run"), F.col("parent"))).alias("parent"))
    home = nodes.select("conv_id", F.col("node").alias("parent"), F.col("run").alias("answered"))
    of_run = stored(of_run.join(home, ["conv_id", "parent"], "left").select("conv_id", "run", "score", "leaf", "answered"))

    answers = of_run.filter(F.col("answered").isNotNull())
    inner = answers.select("conv_id", F.col("answered").alias("run")).distinct()
    reached = of_run.filter(F.col("answered").isNull()).select("conv_id", "run", "score", "leaf", F.array("run").alias("path"))
    done = reached.join(inner, ["conv_id", "run"], "left_anti")
    reached = reached.join(inner, ["conv_id", "run"], "left_semi")
    while not reached.isEmpty():
        so_far = reached.select("conv_id", F.col("run").alias("answered"), F.col("score").alias("sum"), "path")
        reached = stored(
            answers.join(so_far, ["conv_id", "answered"]).select("conv_id", "run", (F.col("score") + F.col("sum")).alias("score"), "leaf", F.concat("path", F.array("run")).alias("path"))
        )
        done = done.unionByName(reached.join(inner, ["conv_id", "run"], "left_anti"))
        reached = reached.join(inner, ["conv_id", "run"], "left_semi")
    rank = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.desc("score"), "leaf"))
    done = done.withColumn("rank", rank)
    if best is not None:
        done = done.filter(F.col("rank") <= best)

    turns = done.select("conv_id", "rank", F.col("score").alias("total"), F.posexplode("path").alias("level", "run")).join(nodes, ["conv_id", "run"])
    head = F.concat(F.lit(OPEN), _replace(F.col("role"), IN_ROLE), F.lit(": "))
    body = _replace(F.col("text"), IN_TEXT)
    before = Window.partitionBy("conv_id", "rank").orderBy("level", "step")
    turns = turns.select("conv_id", "rank", "total", "level", "step", "role", F.char_length(head).alias("head"), F.char_length(body).alias("body"), F.concat(head, body, F.lit(CLOSE)).alias("turn"))
    turns = turns.withColumn("end", F.sum(F.char_length("turn")).over(before))
    written = turns.groupBy("conv_id", "rank", F.col("total").alias("score")).agg(
        F.array_sort(F.collect_list(F.struct("level", "step", "turn", "role", (F.col("end") - F.char_length("turn") + F.col("head")).alias("start"), "body"))).alias("turns")
    )
    loss = F.transform(F.filter("turns", lambda t: t["role"] == "assistant"), lambda t: F.struct(t["start"].cast("int").alias("start"), t["body"].alias("length")))
    return written.select("conv_id.conv_id", "rank", "score", F.array_join(F.transform("turns", lambda t: t["turn"]), "").alias("formatted"), loss.alias("loss"))


def read_back(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of (role, text)."""
    turns = F.split(formatted, CLOSE)
    turns = F.slice(turns, 1, F.size(turns) - 1)
    role = lambda t: F.substring_index(F.substr(t, F.lit(len(OPEN) + 1)), ": ", 1)
    return F.transform(turns, lambda t: F.struct(
        _replace(role(t), IN_ROLE, back=True).alias("role"),
        _replace(F.substr(t, F.char_length(role(t)) + len(OPEN) + 3), IN_TEXT, back=True).alias("text"),
    ))


def trained_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between the turns."""
    return F.array_join(F.transform(loss, lambda s: _replace(F.substr(formatted, s["start"] + 1, s["length"]), IN_TEXT, back=True)), "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format plain conversations and describe each by what can be read back from it."""
    made = conversations_of(threaded(conversations), best=1)
    told = F.array_join(F.transform(read_back(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = trained_text(F.col("formatted"), F.col("loss"))
    return made.select(
        "conv_id",
        F.size(read_back(F.col("formatted"))).cast("long").alias("n_turns"),
        F.sha2(told.cast("binary"), 256).alias("turns_sha256"),
        F.char_length(trained).cast("long").alias("loss_chars"),
        F.sha2(trained.cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
