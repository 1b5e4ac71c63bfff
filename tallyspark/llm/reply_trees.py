"""Turn reply trees into training conversations.

A message may have several replies. Every root-to-leaf path is one possible
conversation; the best-scored paths of each tree are written out with turn
marks, and with a mask that tells which text the model learns to produce.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.tables import cut

# Marks that begin and end a turn, and marks of other common chat formats that texts must not carry either.
BEGIN, END = "<s>", "</s>"
_CONTROL = r"([<\[])(\\*/?(?:s>|INST\]))"
_ESCAPED = r"([<\[])\\(\\*/?(?:s>|INST\]))"


def escape(text: Column) -> Column:
    r"""Text without control strings: each gets one backslash more after its bracket, as in ``<\s>``."""
    return F.regexp_replace(text, _CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    """The exact inverse of :func:`escape`."""
    return F.regexp_replace(text, _ESCAPED, r"$1$2")


def chain_turns(turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Flat conversations as reply trees: each row answers the row before it.

    Rows of one conversation are put in order of turn (null first), then role and text,
    so repeated rows stay and ties have one order. Rows without a conversation id make up one conversation.
    Returns ``tree, node, parent, role, text, score``.
    """
    order = Window.partitionBy("tree").orderBy(F.col(turn).asc_nulls_first(), "role", "text")
    rows = turns.select(
        F.col(conv).alias("tree"), turn, F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text")
    )
    numbered = rows.withColumn("node", F.row_number().over(order).cast("long"))
    return numbered.select(
        "tree", "node", F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"), "role", "text", F.lit(0.0).alias("score")
    )


def best_paths(messages: DataFrame, keep: int = 1) -> DataFrame:
    """The ``keep`` best root-to-leaf paths of every tree, as ``tree, leaf, place, node``.

    ``messages`` has ``tree, node, parent, score``; a path's score is the mean
    of its messages' scores, and ties go to the smaller leaf. Each self-join
    doubles how far every node sees towards its root, so a tree of depth d
    takes log2(d) joins. Only the chosen leaves are then expanded, down the
    same steps. Messages whose parent is missing, or that reply to themselves
    in a circle, hang on no root and are left out. A null tree is a tree like others.
    """
    # Two nulls are not equal, but two structs that hold null are.
    messages = messages.withColumn("tree", F.struct("tree"))
    score = F.coalesce(F.col("score").cast("double"), F.lit(0.0))
    step = cut(
        messages.select("tree", "node", F.col("parent").alias("up"), score.alias("total"), F.lit(1).cast("long").alias("seen"))
    )
    largest = step.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    steps = []
    while True:
        steps.append(step.select("tree", "node", "up", "seen"))
        # A way longer than the largest tree has messages goes round in a circle.
        if 2 ** (len(steps) - 1) >= largest or step.filter("up is not null").isEmpty():
            break
        further = step.select("tree", F.col("node").alias("up"), F.col("up").alias("next"), F.col("total").alias("more"), F.col("seen").alias("beyond"))
        # A missing parent leaves no match: such nodes drop out here.
        open_ends = step.filter("up is not null").join(further, ["tree", "up"])
        step = cut(
            step.filter("up is null").unionByName(
                open_ends.select("tree", "node", F.col("next").alias("up"), (F.col("total") + F.col("more")).alias("total"), (F.col("seen") + F.col("beyond")).alias("seen"))
            )
        )
    rooted = step.filter("up is null")
    answered = messages.select("tree", F.col("parent").alias("node")).filter("node is not null").distinct()
    leaves = rooted.join(answered, ["tree", "node"], "left_anti").withColumn("mean", F.col("total") / F.col("seen"))
    # Ranking keeps one running list of `keep` leaves per tree, however many leaves there are.
    ranked = leaves.withColumn("rank", F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("mean"), "node"))).filter(F.col("rank") <= keep)
    path = cut(ranked.select("tree", F.col("node").alias("leaf"), F.col("seen").alias("place"), "node"))
    for hop in reversed(steps):
        jump = hop.filter("up is not null")
        higher = path.join(jump, ["tree", "node"]).select("tree", "leaf", (F.col("place") - F.col("seen")).alias("place"), F.col("up").alias("node"))
        # Cut each time: the next pass reads these rows twice, and plans would double.
        path = cut(path.unionByName(higher))
    return path.withColumn("tree", F.col("tree.tree"))


def format_paths(messages: DataFrame, keep: int = 1) -> DataFrame:
    """Write each chosen path as one conversation: ``tree, leaf, formatted, pieces``.

    A turn reads ``<s>role``, a line feed, the escaped text and ``</s>``.
    ``pieces`` cuts ``formatted`` into stretches of text with ``in_loss``: true
    for what the assistant says, false for all else. Null roles and texts count
    as empty; line feeds in a role become spaces; extra columns are not read.
    """
    text = messages.select(
        F.struct("tree").alias("tree"), "node", F.translate(F.coalesce("role", F.lit("")), "\n", " ").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    turns = best_paths(messages, keep).withColumn("tree", F.struct("tree")).join(text, ["tree", "node"]).withColumn("tree", F.col("tree.tree"))
    pieces = F.array(
        F.struct(F.concat(F.lit(BEGIN), escape(F.col("role")), F.lit("\n")).alias("text"), F.lit(False).alias("in_loss")),
        F.struct(escape(F.col("text")).alias("text"), (F.col("role") == "assistant").alias("in_loss")),
        F.struct(F.lit(END).alias("text"), F.lit(False).alias("in_loss")),
    )
    # One conversation is one output value, so its turns meet in one row; only the chosen path's do.
    whole = turns.groupBy("tree", "leaf").agg(F.sort_array(F.collect_list(F.struct("place", pieces.alias("pieces")))).alias("turns"))
    whole = whole.select("tree", "leaf", F.flatten("turns.pieces").alias("pieces"))
    return whole.withColumn("formatted", F.array_join("pieces.text", ""))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and digest their turns and their learned text.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars, formatted``; digests are lowercase hex SHA-256, sizes are code points.
    """
    turns = F.filter(F.split("formatted", END), lambda t: t != "")
    said = F.transform(turns, lambda t: unescape(F.substr(t, F.lit(len(BEGIN) + 1))))
    learned = F.array_join(F.transform(F.filter("pieces", lambda p: p.in_loss), lambda p: unescape(p.text)), "")
    return formatted.select(
        F.col("tree").alias("conv_id"), F.size(turns).cast("long").alias("n_turns"), F.concat(F.array_join(said, "\n"), F.lit("\n")).alias("said"), learned.alias("learned"), "formatted"
    ).select(
        "conv_id", "n_turns", F.sha2("said", 256).alias("turns_sha256"), F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"), "formatted",
    )


def formatted_conversations(spark: SparkSession, conversations: DataFrame) -> DataFrame:
    """Format a table of flat conversations and digest the result."""
    return conversation_digests(format_paths(chain_turns(conversations)))
