"""Chat formatting for training, with the turns that conversations share written once.

Conversations that start with the same turns form a prefix tree.  Its nodes are
emitted depth first.  Each has the position ids that it would have in its
conversation, and the intervals of the output that it may attend to: its
ancestors and itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.llm.tables import spread_join, written

START, END = "<|im_start|>", "<|im_end|>\n"
#: The role whose text is trained on.
LEARNED_ROLE = "assistant"
#: Nodes with their text are repeated fewer times to deal out those that very many conversations share.
WIDE_SPREAD = 6


def escape(text: Column) -> Column:
    """Break every control string inside a text: ``<|`` gets a second bar."""
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def format_turn(role: Column, text: Column) -> Column:
    """One marked turn.  A line break in a role becomes the control string ``<|nl|>``."""
    return F.concat(F.lit(START), F.replace(escape(role), F.lit("\n"), F.lit("<|nl|>")), F.lit("\n"),
                    escape(text), F.lit(END))


def parse_turns(formatted: str | Column) -> Column:
    """The turns (role, text) of a formatted conversation, as written before escaping."""
    def turn(part: Column) -> Column:
        cut = F.instr(part, "\n")
        role = F.replace(F.substring(part, F.lit(len(START) + 1), cut - 1 - len(START)), F.lit("<|nl|>"), F.lit("\n"))
        return F.struct(unescape(role).alias("role"),
                        unescape(F.substring(part, cut + 1, F.length(part))).alias("text"))
    parts = F.split(formatted, r"\Q" + END + r"\E")
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def prefix_tree(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge conversations (conv_id, turn, role, text) into a tree: (nodes, members).

    ``nodes`` has one row per distinct run of first turns: node, depth, content (the formatted turn), start (its
    place in the depth-first output), position (the first position id), mask_start and mask_length (the part of
    the content that is trained on), branch, and attends (what it may attend to: its ancestors and itself).
    ``attends`` is an array of (start, length, branch, first, last).  Nodes that follow each other in the output
    share one interval, which covers the depths ``first`` to ``last`` of one branch.  So a long conversation takes
    as many intervals as there are forks above it, not one per turn.  Lengths and places count characters.
    ``members`` has the last node of each conversation.

    Turns are ordered by number; equal numbers by role and text, and repeated
    rows are repeated turns.  Null texts and roles are empty.  A row without a
    conversation id belongs to no conversation and is left out.
    """
    turns = conversations.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))

    def follow(path: Column, turn: Column) -> Column:
        above = F.coalesce(F.try_element_at(path, F.lit(-1)), F.lit(""))
        return F.concat(path, F.array(F.md5(F.concat(above, format_turn(turn["role"], turn["text"])))))

    chained = written(turns.select("conv_id", "turns", F.aggregate(
        "turns", F.array().cast("array<string>"), follow).alias("path")), "chat-paths")
    members = chained.select("conv_id", F.element_at("path", -1).alias("node"))

    role, text = F.col("turn.role"), F.col("turn.text")
    content = format_turn(role, text)
    contents = chained.select(F.explode(F.arrays_zip("path", "turns")).alias("step")) \
        .select(F.col("step.path").alias("node"), F.col("step.turns").alias("turn")) \
        .select("node", content.alias("content"),
                (F.length(content) - F.length(escape(text)) - len(END)).alias("mask_start"),
                F.when(role == LEARNED_ROLE, F.length(escape(text))).otherwise(0).alias("mask_length")) \
        .groupBy("node").agg(*[F.min(c).alias(c) for c in ("content", "mask_start", "mask_length")])
    return contents.join(_layout(chained), "node"), members


def _layout(chained: DataFrame) -> DataFrame:
    """Place of every node in the depth-first output: (node, branch, depth, start, position, attends)."""
    # In the order of their paths, each conversation adds the nodes that none before it has: its branch.
    sizes = F.transform("turns", lambda turn: F.length(format_turn(turn["role"], turn["text"])).cast("long"))
    talks = written(
        chained.groupBy(F.element_at("path", -1).alias("end"))
        .agg(F.min(F.struct("path", sizes.alias("size"))).alias("way")).select("way.*")
        .repartitionByRange("path").sortWithinPartitions("path")
        .select(F.monotonically_increasing_id().alias("talk"), F.arrays_zip("path", "size").alias("way")), "chat-order")
    steps = talks.select("talk", F.posexplode("way").alias("above", "step")) \
        .select("talk", (F.col("above") + 1).alias("depth"), F.col("step.path").alias("node"), "step.size")
    owned = written(steps.groupBy("node").agg(F.min("talk").alias("branch"), F.min("depth").alias("depth"),
                                              F.min("size").alias("size")), "chat-branches")

    # Sizes are summed within each range of branches, which starts where the ranges before it end.
    ranged = owned.withColumn("range", F.shiftright("branch", 33))
    sums = ranged.groupBy("range").agg(F.sum("size").alias("sum"))
    offsets = sums.select("range", (F.sum("sum").over(Window.orderBy("range")) - F.col("sum")).alias("offset"))
    within = F.sum("size").over(Window.partitionBy("range").orderBy("branch", "depth")) - F.col("size")
    placed = written(ranged.withColumn("within", within).join(F.broadcast(offsets), "range")
                     .withColumn("start", F.col("offset") + F.col("within"))
                     .select("node", "branch", "depth", "size", "start"), "chat-placed")

    spans = spread_join(steps.select("talk", "node"), placed, "node", "talk") \
        .groupBy("talk", "branch").agg(F.min("start").alias("start"), F.sum("size").alias("length"),
                                       F.min("depth").alias("first"), F.max("depth").alias("last")) \
        .groupBy(F.col("talk").alias("branch")).agg(F.array_sort(F.collect_list(
            F.struct("start", "length", "branch", "first", "last"))).alias("spans"))

    def up_to_node(span: Column) -> Column:
        own = span["branch"] == F.col("branch")
        length = F.when(own, F.col("start") + F.col("size") - span["start"]).otherwise(span["length"])
        return F.struct(span["start"].alias("start"), length.alias("length"), span["branch"].alias("branch"),
                        span["first"].alias("first"),
                        F.when(own, F.col("depth")).otherwise(span["last"]).alias("last"))

    position = F.aggregate("attends", F.lit(0).cast("long"), lambda n, span: n + span["length"]) - F.col("size")
    return placed.join(spans, "branch").withColumn("attends", F.transform("spans", up_to_node)) \
        .select("node", "branch", "depth", "start", position.alias("position"), "attends")


def read_conversations(nodes: DataFrame, members: DataFrame) -> DataFrame:
    """Read conversations back from the tree, by what their last nodes attend to: (node, formatted, turns, learned).

    ``turns`` are the parsed turns, and ``learned`` is the text under the loss mask, unescaped.  Equal conversations
    end at the same node and are read once; ``members`` tells which they are.
    """
    def place(branch: str, depth: str) -> Column:
        return F.struct(F.col(branch).alias("branch"), F.col(depth).alias("depth")).alias("place")

    nodes = written(nodes, "chat-tree")
    ends = nodes.select("node", "attends").join(members.select("node").distinct(), "node") \
        .select("node", F.explode("attends").alias("span")) \
        .select("node", "span.branch", F.explode(F.sequence("span.first", "span.last")).alias("depth")) \
        .select("node", "depth", place("branch", "depth"))
    masked = F.substring("content", F.col("mask_start") + 1, F.col("mask_length"))
    parts = spread_join(ends, nodes.select(place("branch", "depth"), "content", masked.alias("masked")), "place",
                        "node", spread=WIDE_SPREAD) \
        .groupBy("node").agg(F.array_sort(F.collect_list(F.struct("depth", "content", "masked"))).alias("parts"))
    return parts.select("node", F.concat_ws("", "parts.content").alias("formatted"),
                        F.concat_ws("", F.transform("parts.masked", unescape)).alias("learned")) \
        .withColumn("turns", parse_turns("formatted"))
