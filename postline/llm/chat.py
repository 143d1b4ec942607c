"""Reply trees written as training conversations.

A tree of messages, each with its parent, holds one conversation per leaf: the path from the root to it.  Joining the
tree with itself, each time over twice as many generations, gives every leaf all its ancestors after a few rounds,
however deep the tree.  The paths of a tree are ranked by the mean score of their messages, and the best are written
in one string each, with the places of the assistant's texts, which are what a model should learn to say.

The template marks a turn as ``<|im_start|>role``, a line break, the text and ``<|im_end|>``.  A text can't forge a
mark: ``<|`` inside it is written ``<\\|``, and ``unescape`` takes that back exactly.  Roles are URL-encoded.

Messages without a text or role count as empty.  A message whose parent isn't in its tree is a root.  Messages that
lead round in a circle have no root and make no conversation.  ``(tree, message)`` must be unique.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postline.llm.tables import stored

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def threaded(turns: DataFrame, tree: str = "conv_id", turn: str = "turn") -> DataFrame:
    """Messages of plain conversations, each a reply to the one before: ``tree, message, parent, role, text, score``.

    Turns with the same number, or none, follow each other by role and text.
    """
    order = Window.partitionBy(tree).orderBy(F.col(turn).asc_nulls_last(), "role", "text")
    numbered = turns.select(F.col(tree).alias("tree"), F.row_number().over(order).cast("bigint").alias("message"), "role", "text")
    parent = F.when(F.col("message") > 1, F.col("message") - 1)
    return numbered.select("tree", "message", parent.alias("parent"), "role", "text", F.lit(0.0).alias("score"))


def leaf_paths(messages: DataFrame) -> DataFrame:
    """Every leaf with each message on its path: ``tree, leaf, message, height``, the leaf's own height being 0."""
    links = stored(messages.select("tree", "message", "parent"), "reply-links")
    known = links.select("tree", F.col("message").alias("parent"))
    ups = stored(links.join(known, ["tree", "parent"]).select("tree", "message", F.col("parent").alias("up")), "reply-ups")
    replied = ups.select("tree", F.col("up").alias("message"))
    leaves = links.join(replied, ["tree", "message"], "left_anti")
    paths = leaves.select("tree", F.col("message").alias("leaf"), "message", F.lit(0).cast("bigint").alias("height"))
    roots = links.join(ups, ["tree", "message"], "left_anti").select("tree", "message")
    largest = links.groupBy("tree").count().agg(F.max("count")).first()[0] or 1
    for k in range((largest - 1).bit_length()):
        higher = paths.join(ups, ["tree", "message"]).select(
            "tree", "leaf", F.col("up").alias("message"), (F.col("height") + (1 << k)).alias("height")
        )
        paths = stored(paths.unionByName(higher), "reply-paths")
        nexts = ups.select("tree", F.col("message").alias("up"), F.col("up").alias("next"))
        ups = stored(ups.join(nexts, ["tree", "up"]).select("tree", "message", F.col("next").alias("up")), "reply-ups")
    rooted = paths.join(roots, ["tree", "message"], "left_semi").select("tree", "leaf")
    return paths.join(rooted, ["tree", "leaf"], "left_semi")


def format_conversations(messages: DataFrame, paths_per_tree: int = 1) -> DataFrame:
    """The best paths of each tree: ``tree, leaf, path_rank, path_score, formatted, learned``.

    ``messages`` has ``tree, message, parent, role, text, score``; a null score counts as 0, and equal paths rank by
    their leaf.  ``learned`` lists the assistant's texts as ``start`` and ``length`` in characters of ``formatted``.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    written = messages.select(
        "tree",
        "message",
        F.coalesce("score", F.lit(0.0)).alias("score"),
        (role == LEARNED_ROLE).alias("learn"),
        F.concat(F.lit(START), F.url_encode(role), F.lit("\n")).alias("head"),
        escape(text).alias("body"),
    )
    paths = leaf_paths(messages)
    scores = paths.join(written.select("tree", "message", "score"), ["tree", "message"])
    ranked = scores.groupBy("tree", "leaf").agg(F.avg("score").alias("path_score"))
    best = Window.partitionBy("tree").orderBy(F.desc("path_score"), "leaf")
    chosen = ranked.withColumn("path_rank", F.row_number().over(best)).where(F.col("path_rank") <= paths_per_tree)

    so_far = Window.partitionBy("tree", "leaf").orderBy(F.desc("height")).rowsBetween(Window.unboundedPreceding, -1)
    turn_length = F.length("head") + F.length("body") + len(END) + 1
    turns = (
        paths.join(chosen, ["tree", "leaf"])
        .join(written.drop("score"), ["tree", "message"])
        .withColumn("at", F.coalesce(F.sum(turn_length).over(so_far), F.lit(0)))
        .withColumn("learned", F.struct((F.col("at") + F.length("head")).alias("start"), F.length("body").cast("bigint").alias("length")))
    )
    whole = F.array_sort(F.collect_list(F.struct("at", "head", "body", "learn", "learned")))
    return turns.groupBy("tree", "leaf", "path_rank", "path_score").agg(whole.alias("turns")).select(
        "tree",
        "leaf",
        "path_rank",
        "path_score",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(f"{END}\n"))), "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["learn"]), lambda t: t["learned"]).alias("learned"),
    )


def read_turns(formatted: Column | str) -> Column:
    """The turns of a formatted conversation, read back: an array of ``role`` and ``text``."""
    turns = F.split(formatted, r"<\|im_end\|>\n")
    line = lambda t: F.instr(t, "\n")
    return F.transform(
        F.slice(turns, 1, F.size(turns) - 1),
        lambda t: F.struct(
            F.url_decode(F.substring(t, F.lit(len(START) + 1), line(t) - len(START) - 1)).alias("role"),
            unescape(F.substring(t, line(t) + 1, F.length(t))).alias("text"),
        ),
    )


def read_learned(formatted: Column | str, learned: Column | str) -> Column:
    """The assistant's texts under the mask ``learned``, read back."""
    whole = F.col(formatted) if isinstance(formatted, str) else formatted
    return F.transform(learned, lambda s: unescape(F.substring(whole, s["start"].cast("int") + 1, s["length"].cast("int"))))
