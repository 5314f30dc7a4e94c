r"""Repairing the structure of conversations at the least cost.

A conversation should hold turns of user and assistant in alternation, user
first and assistant last, with at most one system turn before them. Turns can be
blank, say again what was said before, or break off. Faults are counted, and the
cheapest edits that give a sound conversation are found:

====== ============================================== ====
letter edit                                           cost
====== ============================================== ====
K      keep the turn                                  0
R      give it to the user or the assistant           3
D      delete it; blank and repeated turns must go    4
I      insert an empty turn of user or assistant      3
====== ============================================== ====

A turn that breaks off and stays costs 3 more. Of equally cheap edits those with
the least letters in order are taken.

What the edits are depends only on a conversation's signature: one letter per
turn for its role and fault. All signatures are sorted by their ends, so that
those with a common ending follow each other and form the paths of one automaton
that shares endings. Each of its nodes is met once; for every state that
the turns before it can leave, it gets the least cost from there to the end and the
first edit on that way. A task holds the nodes of one path at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.llm.batches import add_column
from feedgate.operators.numbering import number_rows
from feedgate.sources.staging import stage

#: Rows of a conversation whose letters are put together at once.
BLOCK = 4096
#: What the turns so far end with: nothing, the system turn, a user's turn, an assistant's.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The state after the one turn that user or assistant can add to each state.
NEXT = (USER, USER, ASSISTANT, USER)
KEEPS = {"s": (SYSTEM, None, None, None), "u": (USER, USER, None, USER), "a": (None, None, ASSISTANT, None), "x": (None,) * 4}
#: Cost and first edit from each state where no turn is left.
END = ((0, ""), (6, "I"), (3, "I"), (0, ""))
ROLES = {USER: "user", ASSISTANT: "assistant"}
PLAN = "struct<cost:bigint,audit:string,edits:array<struct<row:bigint,role:string>>>"
ARROW_PLAN = pa.struct([("cost", pa.int64()), ("audit", pa.string()), ("edits", pa.list_(pa.struct([("row", pa.int64()), ("role", pa.string())])))])


def best_edits(letter: str, after: tuple) -> tuple:
    """(cost, first edit) from each state, given a turn's letter and those of the node after it.

    Letters: s, u, a and x (any other role), as capitals where the turn breaks off, and d for turns that must go.
    """
    found = []
    for state in (NOTHING, SYSTEM, USER, ASSISTANT):
        options = [(4 + after[state][0], "D")]
        if letter != "d":
            extra = 3 if letter.isupper() else 0
            options.append((3 + extra + after[NEXT[state]][0], "R"))
            if (kept := KEEPS[letter.lower()][state]) is not None:
                options.append((extra + after[kept][0], "K"))
        found.append(min(options))
    insert = lambda state: (3 + found[NEXT[state]][0], "I")
    found[USER], found[ASSISTANT] = min(found[USER], insert(USER)), min(found[ASSISTANT], insert(ASSISTANT))
    found[NOTHING], found[SYSTEM] = min(found[NOTHING], insert(NOTHING)), min(found[SYSTEM], insert(SYSTEM))
    return tuple(found)


class Planner:
    """Plans the repair of signatures that are read from the end and come in order."""

    def __init__(self):
        self.nodes, self.last, self.found = [END], "", None

    def plan(self, backwards: str) -> dict:
        """``cost``, ``audit`` (the letters of all edits) and ``edits``, one for each resulting turn.

        An edit has the turn's place among the original ones, null if inserted, and its new role, null if kept.
        """
        if self.found is None or backwards != self.last:
            shared = next((i for i, (a, b) in enumerate(zip(backwards, self.last)) if a != b), min(len(backwards), len(self.last)))
            del self.nodes[shared + 1 :]
            for letter in backwards[shared:]:
                self.nodes.append(best_edits(letter, self.nodes[-1]))
            self.last, self.found = backwards, self._follow(backwards)
        return self.found

    def _follow(self, backwards: str) -> dict:
        """The edits along one path, from its first turn to the end."""
        state, left, letters, edits = NOTHING, len(backwards), [], []
        while letter := self.nodes[left][state][1]:
            letters.append(letter)
            if letter == "K":
                state = KEEPS[backwards[left - 1].lower()][state]
            elif letter != "D":
                state = NEXT[state]
            if letter != "D":
                edits.append({"row": None if letter == "I" else len(backwards) - left, "role": None if letter == "K" else ROLES[state]})
            left -= letter != "I"
        return {"cost": self.nodes[-1][NOTHING][0], "audit": "".join(letters), "edits": edits}


def _with_text(turns: DataFrame) -> DataFrame:
    """The four columns that count, never null but for ``turn``, with a digest of what was said by whom."""
    filled = turns.select(F.struct("conv_id").alias("conversation"), "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    return filled.withColumn("said", F.md5(F.concat_ws(":", F.length("role").cast("string"), "role", "text")))


def _marked(turns: DataFrame) -> DataFrame:
    """Every turn without its text: numbered in order over all conversations, with initial and fault."""
    initial = F.substring("role", 1, 1)
    fault = F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    light = _with_text(turns).select("conversation", "turn", "role", "said", F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("initial"), fault.alias("fault"))
    numbered = number_rows(light, [F.col(c).asc_nulls_first() for c in ("conversation", "turn", "role", "said")], "at").drop("role")
    first = numbered.groupBy("conversation", "said").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    repeated = F.col("first").isNull() & ~F.col("fault").eqNullSafe("blank")
    return numbered.join(first, "at", "left").withColumn("fault", F.when(repeated, "duplicate").otherwise(F.col("fault"))).drop("first")


def _signatures(marked: DataFrame) -> DataFrame:
    """One row per conversation: its counts, the number of its first turn and its signature.

    Letters are put together in blocks first, so that a huge conversation is spread over all tasks.
    """
    gone = F.col("fault").isin("blank", "duplicate")
    letter = F.when(gone, "d").when(F.col("fault") == "truncated", F.upper("initial")).otherwise(F.col("initial"))
    counts = ("blank", "duplicate", "truncated")
    in_order = lambda rows, field: F.array_join(F.transform(F.array_sort(rows), lambda r: r[field]), "")
    letters = F.collect_list(F.struct("at", letter.alias("letter"), "initial"))
    blocks = marked.groupBy("conversation", F.floor(F.col("at") / BLOCK).alias("block")).agg(F.min("at").alias("at"), letters.alias("rows"), *[F.count_if(F.col("fault") == c).alias(c) for c in counts])
    blocks = blocks.select("conversation", "at", in_order("rows", "letter").alias("letters"), in_order("rows", "initial").alias("initials"), *counts)
    whole = blocks.groupBy("conversation").agg(F.min("at").alias("at"), F.collect_list(F.struct("at", "letters", "initials")).alias("blocks"), *[F.sum(c).alias(c) for c in counts])
    whole = whole.select("conversation", "at", in_order("blocks", "letters").alias("signature"), in_order("blocks", "initials").alias("initials"), *counts)
    sound = F.regexp_count("initials", F.lit("s(?=u)|u(?=a)|a(?=u)"))
    return whole.withColumn("illegal", (F.length("initials") - 1 - sound).cast("bigint")).drop("initials")


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Plans and results of the repair of ``turns`` (conv_id, turn, role, text; other columns are ignored).

    The first table has a row for every conversation: conv_id, gaps (turn numbers
    missing between the least and the greatest), blank, duplicate and truncated
    (turns by their first fault), illegal (neighbours whose roles may not follow each
    other), cost and audit (the letters of the edits). The second has the repaired
    turns: conv_id, place from 0, role, text.

    Turns are taken by number, those without one first, and those with the same number by
    role and a digest of role and text. Roles count by their first letter. A null role or text
    counts as one space, and rows without a conv_id form one conversation. A row
    stored twice is a duplicate. No turns give no rows.
    """
    marked = stage(_marked(turns), "marked-turns")

    signatures = _signatures(marked).withColumn("backwards", F.reverse("signature")).drop("signature")
    in_order = signatures.repartitionByRange("backwards", "conversation").sortWithinPartitions("backwards", "conversation")
    planned = stage(add_column(in_order, "backwards", "plan", PLAN, ARROW_PLAN, lambda: Planner().plan).select("*", "plan.*"), "repair-plans")

    numbers = marked.where("turn IS NOT NULL").groupBy("conversation", "turn").agg(F.lit(1)).groupBy("conversation")
    gaps = numbers.agg((F.max("turn") - F.min("turn") + 1 - F.count("turn")).cast("bigint").alias("gaps"))
    report = planned.join(gaps, "conversation", "left").select("conversation.conv_id", F.coalesce("gaps", F.lit(0)).cast("bigint").alias("gaps"), "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    edits = planned.select("conversation", F.col("at").alias("first"), F.posexplode("edits").alias("place", "edit")).select("conversation", "place", (F.col("first") + F.col("edit.row")).alias("at"), F.col("edit.role").alias("new_role"))
    inserted = edits.where("at IS NULL").select("conversation", "place", F.col("new_role").alias("role"), F.lit("").alias("text"))
    texts = _with_text(turns).groupBy("conversation", "said").agg(F.first("role").alias("role"), F.first("text").alias("text"))
    kept = edits.where("at IS NOT NULL").join(marked.select("at", "said"), "at").join(texts, ["conversation", "said"])
    repaired = kept.select("conversation", "place", F.coalesce("new_role", "role").alias("role"), "text").union(inserted)
    return report, repaired.select("conversation.conv_id", "place", "role", "text")


def digest_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) of the ``role:text`` lines of every conversation in order of ``place``, joined by line breaks.

    A digest has to see its input from first to last, so a conversation is
    read by one task; it reads line by line and never holds the whole.
    """
    lines = turns.select("conv_id", "place", F.concat_ws(":", "role", "text").cast("binary").alias("line"))
    in_order = lines.repartition("conv_id").sortWithinPartitions("conv_id", "place")

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        row = lambda: pa.RecordBatch.from_arrays([current, pa.array([digest.hexdigest()])], ["conv_id", "sha256"])
        for b in batches:
            for i, (place, line) in enumerate(zip(b.column(1).to_pylist(), b.column(2).to_pylist())):
                if place == 0:
                    if digest:
                        yield row()
                    current, digest = b.column(0).slice(i, 1), hashlib.sha256(line)
                else:
                    digest.update(b"\n" + line)
        if digest:
            yield row()

    return in_order.mapInArrow(of_batches, turns.select("conv_id", F.lit("").alias("sha256")).schema)
