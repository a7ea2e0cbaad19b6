"""Chat formatting of reply trees.

Messages that answer each other form trees. Self-joins that double their reach each time find all
paths from a first message to a last reply, the best-scored paths are chosen, and each becomes one
conversation in a chat template, with the parts that a model should learn to write marked.
Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martsmith.session import reliable_checkpoint

START, END = "<|im_start|>", "<|im_end|>"
# What follows the first character of a control string; the list also has those of other common templates.
_CONTROL = r"(\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """Puts a backslash behind the first character of every control string in a text.

    Backslashes that already stand there are kept, so ``unescape`` gives back any text exactly.
    """
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def _role_line(role: Column) -> Column:
    """A role as one line: backslash becomes ``\\e``, a line feed ``\\n``."""
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\e")), F.lit("\n"), F.lit("\\n")))


def _role_of(line: Column) -> Column:
    return F.replace(F.replace(unescape(line), F.lit("\\n"), F.lit("\n")), F.lit("\\e"), F.lit("\\"))


def thread_turns(turns: DataFrame) -> DataFrame:
    """Plain conversations (``conv_id, turn, role, text``) as reply trees with one branch.

    Every row answers the one before it. Rows of equal turn follow each other by role and text, rows
    without a turn come first.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return turns.select("conv_id", F.row_number().over(order).cast("long").alias("node"), "role", "text").select(
        "*", F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"), F.lit(0.0).alias("score"))


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Rows (``conv_id, leaf, node, depth``) of the ``branches`` best paths of each conversation.

    A path's score is the mean score of its messages, a null score counts 0; of equal paths the one
    with the smaller last node is better. A parent that doesn't exist makes its reply a first message.
    Messages that answer each other in a circle, and replies to them, lie on no path.
    """
    nodes = messages.select("conv_id", "node", "parent", F.coalesce("score", F.lit(0.0)).alias("total"))
    known = nodes.select("conv_id", F.col("node").alias("parent"), F.lit(1).alias("exists"))
    reach = reliable_checkpoint(
        nodes.join(known, ["conv_id", "parent"], "left")
        .select("conv_id", "node", F.when(F.col("exists") == 1, F.col("parent")).alias("up"), "total", F.lit(1).alias("depth")))
    # Messages whose way up is known stay as they are; the others double their reach in each step.
    found, rising, steps, most = reach.where("up is null"), reach.where("up is not null"), [], reach.count()
    while (1 << len(steps)) <= most and not rising.isEmpty():
        steps.append(rising)
        above = found.unionByName(rising).select(
            "conv_id", F.col("node").alias("up"), F.col("up").alias("next"), F.col("total").alias("more"),
            F.col("depth").alias("higher"))
        moved = reliable_checkpoint(rising.join(above, ["conv_id", "up"]).select(
            "conv_id", "node", F.col("next").alias("up"), (F.col("total") + F.col("more")).alias("total"),
            (F.col("depth") + F.col("higher")).alias("depth")))
        found, rising = found.unionByName(moved.where("up is null")), moved.where("up is not null")
    answered = reach.where("up is not null").select("conv_id", F.col("up").alias("node")).distinct()
    leaves = found.join(answered, ["conv_id", "node"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.desc(F.col("total") / F.col("depth")), "node"))
    paths = (leaves.withColumn("rank", rank).where(F.col("rank") <= branches)
             .select("conv_id", F.col("node").alias("leaf"), "node", "depth"))
    for k, step in enumerate(steps):
        # Everything so far reaches 2 ** k messages up; the next step adds as many above them.
        higher = paths.join(step.select("conv_id", "node", "up"), ["conv_id", "node"]).select(
            "conv_id", "leaf", F.col("up").alias("node"), (F.col("depth") - (1 << k)).alias("depth"))
        paths = reliable_checkpoint(paths.unionByName(higher))
    return paths


def format_reply_trees(messages: DataFrame, branches: int = 1, learn: str = "assistant") -> DataFrame:
    """One row for each chosen path: ``conv_id, leaf, formatted, pieces``.

    ``messages`` has ``conv_id, node, parent, role, text, score``; other columns are ignored. Of rows with the same
    conversation and node one counts, the smallest in its other columns. Messages without a conversation or node are
    left out. ``formatted`` is the whole conversation. ``pieces`` cuts it into texts with the mark ``in_loss``, true
    for what the role ``learn`` says. A null text or role is empty.
    """
    once = F.min(F.struct("parent", "role", "text", "score")).alias("m")
    messages = messages.where("conv_id is not null and node is not null").groupBy("conv_id", "node").agg(once).select("conv_id", "node", "m.*")
    said = best_paths(messages, branches).join(messages.select("conv_id", "node", "role", "text"), ["conv_id", "node"])
    paths = said.groupBy("conv_id", "leaf").agg(F.array_sort(F.collect_list(F.struct(
        "depth", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))

    def pieces(turn: Column) -> Column:
        def piece(text: Column, in_loss: Column) -> Column:
            return F.struct(text.alias("text"), in_loss.alias("in_loss"))

        return F.array(piece(F.concat(F.lit(START), _role_line(turn["role"]), F.lit("\n")), F.lit(False)),
                       piece(escape(turn["text"]), turn["role"] == learn), piece(F.lit(END + "\n"), F.lit(False)))

    cut = paths.select("conv_id", "leaf", F.flatten(F.transform("turns", pieces)).alias("pieces"))
    return cut.select("conv_id", "leaf", F.array_join(F.col("pieces.text"), "").alias("formatted"), "pieces")


def read_turns(formatted: Column) -> Column:
    """The turns (array of ``role`` and ``text``) of a formatted conversation, as they were said."""
    marked = F.split(formatted, r"<\|im_end\|>\n")

    def turn(text: Column) -> Column:
        cut = F.instr(text, "\n")
        return F.struct(_role_of(F.substring(text, F.lit(len(START) + 1), cut - len(START) - 1)).alias("role"),
                        unescape(F.substring(text, cut + 1, F.length(text))).alias("text"))

    return F.transform(F.slice(marked, F.lit(1), F.size(marked) - 1), turn)


def learned_text(pieces: Column) -> Column:
    """All text under the loss mask, as it was said."""
    return F.array_join(F.transform(F.filter(pieces, lambda p: p["in_loss"]), lambda p: unescape(p["text"])), "")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Digests of formatted conversations, read back from them, to compare them with their source."""
    turns = F.array_join(F.transform(read_turns(F.col("formatted")),
                                     lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return formatted.select(
        "conv_id", F.size(read_turns(F.col("formatted"))).cast("long").alias("n_turns"),
        F.sha2(turns.cast("binary"), 256).alias("turns_sha256"),
        F.length(learned_text(F.col("pieces"))).cast("long").alias("loss_chars"),
        F.sha2(learned_text(F.col("pieces")).cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
