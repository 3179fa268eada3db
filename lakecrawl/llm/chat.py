"""Reply trees turned into chat transcripts, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakecrawl.llm.scratch import materialize

TURN_END = "</turn>\n"


def escape(text: Column) -> Column:
    """Break up control strings with a backslash; real backslashes are doubled."""
    for plain, safe in (("\\", "\\\\"), ("</", "<\\/"), ("##", "#\\#")):
        text = F.replace(text, F.lit(plain), F.lit(safe))
    return text


def unescape(text: Column) -> Column:
    """The exact inverse of :func:`escape`."""
    for plain, safe in (("##", "#\\#"), ("</", "<\\/"), ("\\", "\\\\")):
        text = F.replace(text, F.lit(safe), F.lit(plain))
    return text


def threads_as_trees(turns: DataFrame) -> DataFrame:
    """Flat conversations (conv_id, turn, role, text) as trees without branches.

    Each message answers the one before it by ``turn``. Repeated turns follow each
    other by role and text; turns without a number come last.
    """
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), "role", "text")
    numbered = turns.select(F.col("conv_id").alias("tree_id"), F.row_number().over(order).cast("long").alias("node_id"), "role", "text")
    parent = F.when(F.col("node_id") > 1, F.col("node_id") - 1)
    return numbered.select("tree_id", "node_id", parent.alias("parent_id"), "role", "text", F.lit(0.0).alias("score"))


def branches(messages: DataFrame) -> DataFrame:
    """All root-to-leaf paths: tree_id, leaf_id, node_id, up (steps above the leaf).

    Each round joins the paths with a table of ancestors that lie twice as far away
    as in the round before, so a thread of a million replies takes twenty rounds.
    A message whose parent is missing counts as a root. Messages on a cycle of
    replies belong to no path from a root and are left out.
    """
    nodes = messages.select("tree_id", "node_id", "parent_id")
    known = nodes.select("tree_id", F.col("node_id").alias("parent_id")).distinct()
    links = materialize(nodes.join(known, ["tree_id", "parent_id"]).select("tree_id", "node_id", F.col("parent_id").alias("above")).distinct(), "reply-links")
    parents = links.select("tree_id", F.col("above").alias("node_id")).distinct()
    paths = nodes.select("tree_id", "node_id").distinct().join(parents, ["tree_id", "node_id"], "left_anti")
    paths = materialize(paths.select("tree_id", F.col("node_id").alias("leaf_id"), "node_id", F.lit(0).cast("long").alias("up")), "reply-leaves")
    step, most = 1, messages.groupBy("tree_id").count().agg(F.max("count")).first()[0] or 0
    jumps = links
    while step <= most:
        higher = materialize(
            paths.join(jumps, ["tree_id", "node_id"]).select("tree_id", "leaf_id", F.col("above").alias("node_id"), (F.col("up") + step).alias("up")), "reply-paths"
        )
        if higher.isEmpty():
            break
        paths, step = paths.unionByName(higher), 2 * step
        farther = jumps.select("tree_id", F.col("node_id").alias("above"), F.col("above").alias("next"))
        jumps = materialize(jumps.join(farther, ["tree_id", "above"]).select("tree_id", "node_id", F.col("next").alias("above")), "reply-jumps")
    rooted = paths.join(links, ["tree_id", "node_id"], "left_anti").select("tree_id", "leaf_id").distinct()
    return paths.join(rooted, ["tree_id", "leaf_id"], "left_semi")


def format_conversations(messages: DataFrame, best: int | None = None, learn_from: str = "assistant") -> DataFrame:
    """One formatted conversation per root-to-leaf path of each reply tree.

    ``messages`` has tree_id, node_id, parent_id, role, text and score. Paths rank by
    their mean score, then by leaf id; ``best`` keeps that many per tree (default:
    all). Returns tree_id, leaf_id, rank, ``formatted`` and ``loss_turns``, one flag
    per turn that says whether its text counts for the loss. A null text or role is
    empty, a null score is 0. Messages with a null tree_id or node_id belong to no path
    and are left out. Repeated rows of one node appear one after the other.
    """
    turns = branches(messages).join(messages.select("tree_id", "node_id", "role", "text", "score"), ["tree_id", "node_id"])
    role = F.coalesce("role", F.lit(""))
    line = F.concat(F.lit("### "), F.url_encode(role), F.lit(": "), escape(F.coalesce("text", F.lit(""))), F.lit(TURN_END))
    turn = F.struct((-F.col("up")).alias("at"), line.alias("line"), (role == learn_from).alias("loss"))
    paths = turns.groupBy("tree_id", "leaf_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"), F.avg(F.coalesce("score", F.lit(0.0))).alias("mean"))
    rank = F.row_number().over(Window.partitionBy("tree_id").orderBy(F.desc("mean"), "leaf_id"))
    ranked = paths.withColumn("rank", rank)
    if best is not None:
        ranked = ranked.where(F.col("rank") <= best)
    return ranked.select("tree_id", "leaf_id", "rank", F.array_join("turns.line", "").alias("formatted"), F.col("turns.loss").alias("loss_turns"))


def parse_conversations(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: adds ``turns``, an array of (role, text, loss)."""
    pieces = F.split("formatted", TURN_END)
    pieces = F.slice(pieces, 1, F.size(pieces) - 1)
    turn = lambda line, i: F.struct(
        F.url_decode(F.substring_index(F.substr(line, F.lit(5)), ": ", 1)).alias("role"),
        unescape(F.substr(line, F.instr(line, ": ") + 2)).alias("text"),
        F.get("loss_turns", i).alias("loss"),
    )
    return formatted.withColumn("turns", F.transform(pieces, turn))


def conversation_digests(messages: DataFrame) -> DataFrame:
    """Write the formatted conversations, read them back and digest each.

    ``turns_sha256`` covers role and text of every turn, each followed by a newline;
    ``loss_sha256`` covers the texts under the loss mask alone.
    """
    turns = parse_conversations(materialize(format_conversations(messages), "conversations"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join(F.transform(F.filter("turns", lambda t: t["loss"]), lambda t: t["text"]), "")
    return turns.select(
        F.col("tree_id").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"), "leaf_id", "rank",
    )
