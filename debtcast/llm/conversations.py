"""Repair of conversations whose turns were lost, repeated, cut or given to the wrong speaker.

A well-formed conversation is one optional system turn and then user and assistant turns in
alternation, an assistant turn last. The cheapest edits that lead there are found by dynamic
programming: a row's cost vector holds, for each state of the conversation, what repairing
the rest costs. Long conversations are cut into chunks that are solved at once:

* Each chunk starts at its end from a speculative vector, since the true one depends on the
  chunks after it. Vectors that differ only by a constant lead to the same edits, and after a
  few rows runs from different vectors have become such. There are few vectors apart from
  constants (``SHAPES``), so a chunk also tells where each other start would have led.
* From these answers every chunk learns its true start. A fix-up pass reruns it from there,
  only until its vectors differ from the speculative ones by constants.
* With the costs of all rows stitched together, the edits are traced from the first row on,
  again in all chunks at once: a chunk tells for each state it may be entered in how it is left.

So the number of passes does not depend on the length of a conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from debtcast.llm.ordering import numbered
from debtcast.llm.storage import stored

DELETE, INSERT, REROLE, CUT = 3, 2, 2, 1
#: States: nothing yet, after the system turn, an assistant turn is due, a pair is complete.
NOTHING, OPENED, DUE, PAIRED = range(4)
#: The speaker and state that come next when a turn is added.
ADDED = {NOTHING: ("u", DUE), OPENED: ("u", DUE), DUE: ("a", PAIRED), PAIRED: ("u", DUE)}
SPEAKERS = {"s": "system", "u": "user", "a": "assistant"}
#: Rows by speaker's initial (anything else is a dot), capital where the text is cut; a minus must be deleted.
KINDS = "suaSUA.,-"
#: Rows per chunk.
CHUNK = 4096
SPACE = r"\x20\x09-\x0D"
RUN = T.StructType().add("costs", T.StringType()).add("answers", T.ArrayType(T.IntegerType()))


def _with_inserts(costs: list[float]) -> tuple[int, ...]:
    for _ in range(3):
        costs = [min(cost, INSERT + costs[ADDED[state][1]]) for state, cost in enumerate(costs)]
    return tuple(costs)


def _choices(kind: str, state: int, after: tuple[int, ...]) -> Iterator[tuple[int, str, int]]:
    """Cost, edit and next state of each way to deal with a row."""
    yield DELETE + after[state], "D", state
    if kind != "-":
        cut = CUT * (kind in "SUA,")
        speaker, following = ADDED[state]
        if kind.lower() == speaker:
            yield cut + after[following], "K" + speaker, following
        if kind.lower() == "s" and state == NOTHING:
            yield cut + after[OPENED], "Ks", OPENED
        yield cut + REROLE + after[following], "R" + speaker, following


def _edits(before: tuple[int, ...], state: int, choices) -> tuple[str, int]:
    """The cheapest edits up to and including a row, the first by letters of equal ones, and the state after them."""
    done = []
    while True:
        options = [*choices(state), (INSERT + before[ADDED[state][1]], "I" + ADDED[state][0], None)]
        _, edit, following = min((o for o in options if o[0] == before[state]), key=lambda o: o[1])
        done.append(edit)
        if following is not None:
            return " ".join(done), following
        state = ADDED[state][1]


def _tables():
    """All cost vectors apart from constants, from the end on; per vector and kind the one before, and the edits per state."""
    end = _with_inserts([0, 99, 99, 0])
    shapes, earlier, traced = [end], {}, {}
    for number, after in enumerate(shapes):
        for kind in KINDS:
            before = _with_inserts([min(c[0] for c in _choices(kind, state, after)) for state in range(4)])
            shape = tuple(cost - min(before) for cost in before)
            if shape not in shapes:
                shapes.append(shape)
            earlier[number, kind] = shapes.index(shape)
            for state in range(4):
                traced[number, kind, state] = _edits(before, state, lambda s: _choices(kind, s, after))
    return shapes, earlier, traced


SHAPES, EARLIER, TRACED = _tables()
#: Edits after the last row, per state.
CLOSING = {NOTHING: "", OPENED: "Iu Ia", DUE: "Ia", PAIRED: ""}


def _costs(kinds: str, start: int, known: str = "") -> str:
    """The shape of the costs before each row and, last, after all of them; from where it equals ``known``, that is taken."""
    shapes = [start]
    for at in range(len(kinds) - 1, -1, -1):
        if known and ord(known[at + 1]) == shapes[-1]:
            return known[: at + 1] + "".join(map(chr, reversed(shapes)))
        shapes.append(EARLIER[shapes[-1], kinds[at]])
    return "".join(map(chr, reversed(shapes)))


def _trace(kinds: str, costs: str, state: int) -> tuple[list[str], int]:
    edits = []
    for at, kind in enumerate(kinds):
        edit, state = TRACED[ord(costs[at + 1]), kind, state]
        edits.append(edit)
    return edits, state


@F.arrow_udf(RUN)
def speculate(kinds: pa.Array, is_last: pa.Array) -> pa.Array:
    """A chunk's costs from a speculative start, and the vector at its front for every possible start."""
    out = []
    for rows, last in zip(kinds.to_pylist(), is_last.to_pylist()):
        costs = _costs(rows, 0)
        starts = (0,) if last else range(len(SHAPES))
        out.append({"costs": costs, "answers": [ord(_costs(rows, start, costs)[0]) for start in starts]})
    return pa.array(out, pa.struct([("costs", pa.string()), ("answers", pa.list_(pa.int32()))]))


@F.arrow_udf(RUN)
def fix_up(kinds: pa.Array, costs: pa.Array, start: pa.Array, is_first: pa.Array) -> pa.Array:
    """A chunk's true costs, and the state it is left in for every state it may be entered in."""
    out = []
    for rows, known, begin, first in zip(kinds.to_pylist(), costs.to_pylist(), start.to_pylist(), is_first.to_pylist()):
        true = _costs(rows, begin, known)
        states = (NOTHING,) if first else range(4)
        out.append({"costs": true, "answers": [_trace(rows, true, state)[1] for state in states]})
    return pa.array(out, pa.struct([("costs", pa.string()), ("answers", pa.list_(pa.int32()))]))


@F.arrow_udf(T.ArrayType(T.StringType()))
def trace(kinds: pa.Array, costs: pa.Array, state: pa.Array, is_last: pa.Array) -> pa.Array:
    """The edits of each row of a chunk, and those after the last row of a conversation."""
    out = []
    for rows, true, begin, last in zip(kinds.to_pylist(), costs.to_pylist(), state.to_pylist(), is_last.to_pylist()):
        edits, end = _trace(rows, true, begin)
        out.append(edits + [CLOSING[end]] if last and CLOSING[end] else edits)
    return pa.array(out, pa.list_(pa.string()))


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def followed(answers: pa.Array) -> pa.Array:
    """What each chunk begins with, from the answers of the chunks in order; the first begins with 0."""
    out = []
    for chain in answers.to_pylist():
        begin = [0]
        for answer in chain[:-1]:
            begin.append(answer[begin[-1]] if len(answer) > 1 else answer[0])
        out.append(begin)
    return pa.array(out, pa.list_(pa.int32()))


def _begun(chunks: DataFrame, order: Column, name: str) -> DataFrame:
    """Chunks with what they begin with, by the answers of their neighbours; most conversations are one chunk, which begins with 0."""
    several = chunks.where("chunks > 1").groupBy("conversation").agg(F.sort_array(F.collect_list(F.struct(order.alias("n"), "chunk", "run.answers"))).alias("all"))
    begun = several.select("conversation", F.explode(F.arrays_zip(F.col("all.chunk").alias("chunk"), followed("all.answers").alias(name))).alias("c"))
    return chunks.join(begun.select("conversation", "c.*"), ["conversation", "chunk"], "left").fillna(0, [name])


def _key() -> Column:
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    return F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))


def repair(turns: DataFrame) -> DataFrame:
    """The cheapest edits that make every conversation well-formed, in order.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``. Rows of one conversation are
    taken by turn (nulls first), then by role and a digest of the text. A row's first fault counts:
    ``blank`` (no text), ``duplicate`` (role and text seen earlier) or ``truncated`` (the text
    does not end a sentence). Blank and duplicate rows must go. Keeping a row costs 0, giving
    it to the user or assistant 2, deleting it 3, an added empty turn 2, and a truncated row that stays
    1 more. Of equally cheap repairs the one whose letters come first is taken.

    Returns one row per edit: conv_id, position (of the row in its conversation, from 0), step, edit
    (``K`` kept, ``R`` given to another speaker, ``D`` deleted, ``I`` inserted before that position),
    role and text after the edit (null where deleted), and of the row as it came, unless it is inserted:
    turn, initial (of its role), fault. Null roles and texts count as empty; rows without ``conv_id`` form one
    conversation. An empty table gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = turns.select(
        F.struct("conv_id").alias("conversation"), "turn", F.coalesce(F.col("role"), F.lit("")).alias("role"), _key().alias("key"),
        (~text.rlike(f"[^{SPACE}]")).alias("blank"), (~text.rlike(rf"[.!?][{SPACE}]*\z")).alias("cut"),
    )
    placed = numbered(rows, "conversation", ["turn", "role", "key"])
    first = placed.groupBy("conversation", "key").agg(F.min("position").alias("position")).select("conversation", "position", F.lit(True).alias("first"))
    fault = F.when(F.col("blank"), "blank").when(F.col("first").isNull(), "duplicate").when(F.col("cut"), "truncated")
    initial = F.substring("role", 1, 1)
    spoken = F.when(initial.isin(*SPEAKERS), initial).otherwise(".")
    kind = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault").isNull(), spoken).otherwise(F.translate(F.upper(spoken), ".", ","))
    judged = placed.join(first, ["conversation", "position"], "left").withColumn("fault", fault).withColumn("kind", kind)
    row = F.struct("position", "turn", initial.alias("initial"), "fault", "key", "kind")
    chunk = F.floor(F.col("position") / CHUNK)
    chunks = judged.groupBy("conversation", chunk.alias("chunk")).agg(F.sort_array(F.collect_list(row)).alias("rows"), F.ceil(F.first("members") / CHUNK).alias("chunks"))
    last, opening = F.col("chunk") == F.col("chunks") - 1, F.col("chunk") == 0
    chunks = chunks.withColumn("kinds", F.array_join("rows.kind", ""))
    chunks = stored(chunks.withColumn("run", speculate("kinds", last)), "speculated")
    chunks = _begun(chunks, -F.col("chunk"), "start")
    chunks = stored(chunks.withColumn("run", fix_up("kinds", "run.costs", "start", opening)), "costs")
    edited = _begun(chunks, F.col("chunk"), "state").withColumn("edits", trace("kinds", "run.costs", "state", last))

    each = edited.select("conversation", ((F.col("chunk") + 1) * CHUNK).alias("next"), F.explode(F.arrays_zip("rows", "edits")).alias("r"), F.col("rows")[F.size("rows") - 1].position.alias("end"))
    each = each.select("conversation", F.coalesce("r.rows.position", F.col("end") + 1).alias("position"), "r.rows", F.posexplode(F.split("r.edits", " ")).alias("step", "edit"))
    own = F.substring("edit", 1, 1) != "I"
    stays = F.substring("edit", 1, 1).isin("K", "R")
    each = each.select(
        "conversation", "position", "step", "edit", *[F.when(own, F.col(f"rows.{name}")).alias(name) for name in ("turn", "initial", "fault")],
        # Rows without a text get a key of their own, so that they are spread over the tasks.
        F.when(stays, F.col("rows.key")).otherwise(F.concat_ws("-", "position", "step")).alias("key"),
    )
    texts = turns.groupBy(F.struct("conv_id").alias("conversation"), _key().alias("key")).agg(
        F.first(F.struct(F.coalesce(F.col("role"), F.lit("")).alias("role"), text.alias("text"))).alias("was")
    )
    letter, speaker = F.substring("edit", 1, 1), F.substring("edit", 2, 1)
    named = F.when(speaker == "u", "user").when(speaker == "a", "assistant")
    return each.join(texts, ["conversation", "key"], "left").select(
        "conversation.conv_id", "position", "step", letter.alias("edit"),
        F.when(letter == "K", F.col("was.role")).when(letter != "D", named).alias("role"),
        F.when(letter == "I", "").otherwise(F.col("was.text")).alias("text"), "turn", "initial", "fault",
    )


REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
PRICES = {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}


class _Report:
    """Counts, letters and a running digest of one conversation."""

    def __init__(self, conv_id):
        self.conv_id, self.turns, self.pairs, self.cost = conv_id, [None, None, 0], 0, 0
        self.faults, self.letters, self.initial = dict.fromkeys(("blank", "duplicate", "truncated"), 0), [], None
        self.digest, self.lines = hashlib.sha256(), 0

    def add(self, edit, role, text, turn, initial, fault):
        self.letters.append(edit)
        self.cost += PRICES[edit] + CUT * (fault == "truncated" and edit != "D")
        if fault:
            self.faults[fault] += 1
        if edit != "I":
            self.pairs += self.initial is not None and self.initial + initial not in ("su", "ua", "au")
            self.initial = initial
            if turn is not None and turn != self.turns[1]:
                self.turns = [turn if self.turns[0] is None else self.turns[0], turn, self.turns[2] + 1]
        if edit != "D":
            self.digest.update(("\n" * (self.lines > 0) + role + ":" + text).encode())
            self.lines += 1

    def row(self) -> tuple:
        first, last, distinct = self.turns
        return (self.conv_id, 0 if first is None else last - first + 1 - distinct, *self.faults.values(), self.pairs, self.cost, "".join(self.letters), self.digest.hexdigest())


def repair_report(edits: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repair`: its faults, and the cost, letters and result of its repair.

    Returns conv_id, gaps (turn numbers missing between the first and last), blank, duplicate, truncated, illegal
    (neighbouring rows, as they came, whose speakers do not follow each other), cost, audit (the edits' letters) and
    repaired_sha256 (of the lines ``role:text``, joined by line breaks). A digest needs the text in
    order, so a conversation streams through one task, which holds only its letters.
    """
    id_type = edits.schema["conv_id"].dataType

    def summarised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, names = None, ["conv_id", *[c.split()[0] for c in REPORT.split(", ")]]
        schema = None

        def batch(reports):
            return pa.RecordBatch.from_arrays([pa.array(c, f) for c, f in zip(zip(*[r.row() for r in reports]), schema)], names=names)

        for rows in batches:
            schema = schema or [rows.schema.field("conv_id").type, *[pa.int64()] * 6, pa.string(), pa.string()]
            done = []
            for conv_id, *edit in zip(*[column.to_pylist() for column in rows.columns]):
                if current is None or conv_id != current.conv_id:
                    if current:
                        done.append(current)
                    current = _Report(conv_id)
                current.add(*edit)
            if done:
                yield batch(done)
        if current:
            yield batch([current])

    ordered = edits.repartition("conv_id").sortWithinPartitions("conv_id", "position", "step")
    return ordered.select("conv_id", "edit", "role", "text", "turn", "initial", "fault").mapInArrow(summarised, f"conv_id {id_type.simpleString()}, {REPORT}")
