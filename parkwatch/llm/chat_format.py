"""Chat formatting: the best branches of reply trees become single training conversations.

Messages point to the message they reply to. Iterative self-joins double the distance that
each message sees towards its root, so a tree of depth ``d`` takes about ``log2(d)`` rounds.
Leaves are ranked by the mean score of their branch, and each chosen branch is written as one
text whose turn marks cannot be forged by what the messages say.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parkwatch.llm.storage import stored

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"


def escape(text: Column) -> Column:
    """Text in which no mark can stand: a backslash parts every ``<|``. Undone by ``unescape``."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def chain_turns(turns: DataFrame) -> DataFrame:
    """Linear conversations (``conv_id, turn, role, text``) as reply chains.

    Every row is one message that replies to the row before it. Rows of one turn, repeated
    ones included, all stay, in order of role and text; a null turn comes first.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    at = F.row_number().over(order).cast("long")
    rows = turns.select(F.col("conv_id").alias("tree_id"), at.alias("message_id"), "role", "text")
    return rows.withColumn("parent_id", F.when(F.col("message_id") > 1, F.col("message_id") - 1)) \
        .withColumn("score", F.lit(0.0))


def branch_nodes(messages: DataFrame, best: int = 1) -> DataFrame:
    """The messages on the ``best`` branches of every tree: ``tree_id, leaf_id, branch_rank, up,
    message_id``, where ``up`` counts the replies from the message down to the leaf.

    A message whose parent is null or missing is a root. Messages on a reply cycle, or below
    one, reach no root and are in no branch. A null score counts as 0; ties go to the smaller
    leaf. Messages without a ``tree_id`` form one tree. Each round is written before the next
    one starts, so plans stay the same size however long the branches are.
    """
    # Packed in a struct, null tree ids equal each other.
    node = messages.select(F.struct("tree_id").alias("tree"), "message_id", "parent_id",
                           F.coalesce("score", F.lit(0.0)).alias("score"))
    known = node.select("tree", F.col("message_id").alias("parent_id"), F.lit(True).alias("known"))
    # Each row sees the 2^k messages from its own upwards: their number, score and the next one.
    seen = stored(node.join(known, ["tree", "parent_id"], "left").select(
        "tree", "message_id", F.when(F.col("known"), F.col("parent_id")).alias("next_id"),
        F.lit(1).cast("long").alias("n"), F.col("score").alias("total")), "reply-steps")
    leaves = seen.select("tree", "message_id").join(
        seen.select("tree", F.col("next_id").alias("message_id")), ["tree", "message_id"], "left_anti")
    steps, open_rows = [seen], seen.where("next_id is not null").count()
    while open_rows:
        far = seen.select("tree", F.col("message_id").alias("next_id"), F.col("next_id").alias("then_id"),
                          F.col("n").alias("more"), F.col("total").alias("added"))
        # Rows that have reached their root are done, so rounds shrink with the branches left.
        further = seen.where("next_id is not null").join(far, ["tree", "next_id"], "left").select(
            "tree", "message_id", F.col("then_id").alias("next_id"),
            (F.col("n") + F.coalesce("more", F.lit(0))).alias("n"),
            (F.col("total") + F.coalesce("added", F.lit(0.0))).alias("total"))
        seen = stored(further.unionByName(seen.where("next_id is null")), "reply-steps")
        before, open_rows = open_rows, seen.where("next_id is not null").count()
        if open_rows == before:  # only cycles are left
            break
        steps.append(seen)
    ranked = Window.partitionBy("tree").orderBy(F.desc(F.col("total") / F.col("n")), "message_id")
    paths = stored(leaves.join(seen.where("next_id is null"), ["tree", "message_id"])
                   .withColumn("branch_rank", F.row_number().over(ranked)).where(F.col("branch_rank") <= best)
                   .select("tree", F.col("message_id").alias("leaf_id"), "branch_rank", F.lit(0).cast("long").alias("up"),
                           "message_id"), "branches")
    # From the leaf alone to the whole branch: the longest jump first, then half of it, and so on.
    for k in reversed(range(len(steps))):
        jump = steps[k].where("next_id is not null").select("tree", "message_id", "next_id")
        further = paths.join(jump, ["tree", "message_id"]).select(
            "tree", "leaf_id", "branch_rank", (F.col("up") + 2 ** k).alias("up"), F.col("next_id").alias("message_id"))
        paths = stored(paths.unionByName(further), "branches")
    return paths.select("tree.tree_id", "leaf_id", "branch_rank", "up", "message_id")


def format_branches(messages: DataFrame, best: int = 1, trained_role: str = "assistant") -> DataFrame:
    """One conversation text per chosen branch, root first.

    ``messages``: tree_id, message_id (unique in its tree), parent_id, role, text, score; more
    columns are ignored. Returns tree_id, leaf_id, branch_rank, ``formatted`` and ``loss_spans``,
    the character ranges ``[start, end)`` of the texts of ``trained_role``. Null roles and texts
    count as empty. An empty table gives no rows.
    """
    said = messages.select(F.struct("tree_id").alias("tree"), "message_id", F.coalesce("role", F.lit("")).alias("role"),
                           F.coalesce("text", F.lit("")).alias("text"))
    turn = F.struct((-F.col("up")).alias("at"),
                    F.concat(F.lit(START), escape(F.col("role")), F.lit(MESSAGE)).alias("head"),
                    escape(F.col("text")).alias("body"), (F.col("role") == trained_role).alias("trained"))
    whole = branch_nodes(messages, best).withColumn("tree", F.struct("tree_id")).join(said, ["tree", "message_id"]) \
        .groupBy("tree_id", "leaf_id", "branch_rank").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(done: Column, t: Column) -> Column:
        begin = done["at"] + F.length(t["head"])
        end = begin + F.length(t["body"])
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct((end + len(END)).alias("at"),
                        F.when(t["trained"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    text = F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "")
    return whole.select("tree_id", "leaf_id", "branch_rank", text.alias("formatted"),
                        F.aggregate("turns", nothing, add)["spans"].alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""
    parts = F.filter(F.split(formatted, r"\Q" + END + r"\E"), lambda p: p != "")
    return F.transform(parts, lambda p: F.struct(
        unescape(F.substring_index(F.substring(p, len(START) + 1, 2 ** 31 - 1), MESSAGE, 1)).alias("role"),
        unescape(F.substring_index(p, MESSAGE, -1)).alias("text")))


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, unescaped and joined."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(
        F.substring(formatted, s["start"] + 1, s["end"] - s["start"]))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats linear conversations and returns what a reader gets back from each text:
    number and SHA-256 of the turns, length and SHA-256 of the trained text, formatted length."""
    read = format_branches(chain_turns(turns)).select(
        F.col("tree_id").alias("conv_id"), "formatted", read_turns(F.col("formatted")).alias("turns"),
        read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"),
                       F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
