"""Mend the order of speakers in conversations with the fewest and cheapest edits.

A conversation is right if it starts with at most one system turn and goes on
with pairs of user and assistant turns. Turns can be kept, given another role or
deleted, and empty ones inserted, each at a price. Reading a conversation from
its end, the least cost of what follows depends on the last role only, so few
different cost vectors occur, and each step is looked up once it is known.

Edits of least cost form a graph of nodes (turn, last role). Its nodes are
ranked by the letters of their next edit, then of the next two, four and so on,
each time from the ranks at both halves. Ranks choose between edits of equal
cost, and pointers that double their reach collect the path for all
conversations of a batch together.

Texts stay where they are: what a task gets of a turn is one letter that tells its
role and fault. Turns are sorted in ranges, so that a long conversation is read by
many tasks, and its letters come together only for the costs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.llm.checkpoints import checkpointed

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3

# What a conversation has last: nothing, a system, a user or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
ENDS = (START, ASSISTANT)
ROLE_INITIALS = "sua"
#: The role that comes next where one is made up.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}

NO_FAULT, BLANK, DUPLICATE, CUT_OFF = range(4)
EDITS = "DIKR"

# Letters of turns: 4 * role + fault from "A" on, from "a" on for further copies of a turn.
FIRST_CODE, COPY_CODE = ord("A"), ord("a")

SPACE = r"[\x20\x09-\x0D]"


class CostSteps:
    """Costs of what follows a turn, for each last role, and the edits that reach them."""

    def __init__(self) -> None:
        end = [0, 2 * INSERT, INSERT, 0]
        self.costs, self.known = [tuple(end)], {tuple(end): 0}
        self.arcs = [self._edits(end, {})]
        self.steps: dict[tuple[int, int], tuple[int, int]] = {}

    @staticmethod
    def _edits(costs: list[int], moves: dict[tuple[int, int], tuple[int, int]]) -> np.ndarray:
        """For each last role and edit the role it leads to, -1 where the edit is not among the cheapest."""
        arcs = np.full((4, len(EDITS)), -1, np.int8)
        for (last, edit), (role, cost) in moves.items():
            if cost == costs[last]:
                arcs[last, edit] = role
        for last, role in NEXT.items():
            if costs[role] + INSERT == costs[last]:
                arcs[last, EDITS.index("I")] = role
        return arcs

    def before(self, after: int, code: int) -> tuple[int, int]:
        """The step in front of a turn, given the one behind it, and by how much all its costs are higher."""
        found = self.steps.get((after, code))
        if found is None:
            found = self.steps[after, code] = self._new(self.costs[after], *divmod(code, 4))
        return found

    def _new(self, behind: tuple[int, ...], role: int, fault: int) -> tuple[int, int]:
        moves = {(last, EDITS.index("D")): (last, DELETE + behind[last]) for last in range(4)}
        if fault not in (BLANK, DUPLICATE):
            extra = TRUNCATED * (fault == CUT_OFF)
            for last in range(4):
                moves[last, EDITS.index("R")] = NEXT[last], REROLE + extra + behind[NEXT[last]]
                if role + 1 == NEXT[last] or (role + 1, last) == (SYSTEM, START):
                    moves[last, EDITS.index("K")] = role + 1, KEEP + extra + behind[role + 1]
        costs = [min(cost for (at, _), (_, cost) in moves.items() if at == last) for last in range(4)]
        for _ in range(2):
            costs = [min(costs[last], costs[NEXT[last]] + INSERT) for last in range(4)]
        low = min(costs)
        arcs = self._edits(costs, moves)
        # Equal costs can be reached by different edits, so both together tell steps apart.
        key = tuple(c - low for c in costs), arcs.tobytes()
        if key not in self.known:
            self.known[key] = len(self.costs)
            self.costs.append(key[0])
            self.arcs.append(arcs)
        return self.known[key], low


def least_paths(arcs: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The alphabetically least path from each start: its number, node and edit, step by step.

    ``arcs`` has the target of every node and edit, -1 where there is none; a
    node without any is an end.
    """
    nodes = np.arange(len(arcs))
    possible = arcs >= 0
    rank = np.where(possible.any(axis=1), possible.argmax(axis=1) + 1, 0)
    ahead = np.where(rank > 0, arcs[nodes, rank - 1], nodes)
    while (ahead[ahead] != ahead).any():
        _, rank = np.unique(rank * (rank.max() + 1) + rank[ahead], return_inverse=True)
        ahead = ahead[ahead]
    # No edit leads from a node to two others, but the order would hold if one did.
    order = np.where(possible, np.arange(arcs.shape[1]) * (rank.max() + 1) + rank[arcs], np.iinfo(np.int64).max)
    edit = np.where(possible.any(axis=1), order.argmin(axis=1), -1)
    ahead = np.where(edit >= 0, arcs[nodes, edit], nodes)

    live = edit[starts] >= 0
    path, owner, step, reach = starts[live], np.flatnonzero(live), np.zeros(int(live.sum()), np.int64), 1
    while True:
        further = ahead[path]
        live = edit[further] >= 0
        if not live.any():
            break
        path, owner, step = (np.concatenate(x) for x in ((path, further[live]), (owner, owner[live]), (step, step[live] + reach)))
        ahead, reach = ahead[ahead], 2 * reach
    order = np.lexsort((step, owner))
    return owner[order], path[order], edit[path[order]]


def _lists(values: pa.Array, owners: np.ndarray, n: int) -> pa.Array:
    return pa.LargeListArray.from_arrays(pa.array(np.searchsorted(owners, np.arange(n + 1))), values).cast(pa.list_(values.type))


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    steps = CostSteps()
    for batch in batches:
        n = len(batch)
        codes, places, first, known, gaps, cost = [], [], [0], [], [], []
        for pieces in batch.column("pieces").to_pylist():
            turns, low, high = 0, None, None
            for piece in pieces:
                letters = np.frombuffer(piece["codes"].encode(), np.uint8)
                codes.append(letters)
                places.append(piece["start"] + np.cumsum(letters < COPY_CODE) - 1)
                if piece["low"] is not None:
                    turns += piece["turns"] - (piece["low"] == high)
                    low, high = piece["low"] if low is None else low, piece["high"]
            gaps.append(0 if low is None else high - low + 1 - turns)
            mine = np.concatenate(codes[len(codes) - len(pieces):])
            at, total, found = 0, 0, [0]
            for code in (np.where(mine < COPY_CODE, mine - FIRST_CODE, mine - COPY_CODE)[::-1]).tolist():
                at, more = steps.before(at, code)
                total += more
                found.append(at)
            known.append(np.array(found[::-1]))
            first.append(first[-1] + len(found))
            cost.append(total + steps.costs[at][START])
        if not n:
            continue
        codes, places, known, first = np.concatenate(codes), np.concatenate(places), np.concatenate(known), np.array(first)
        codes = np.where(codes < COPY_CODE, codes - FIRST_CODE, codes - COPY_CODE)
        role, fault = np.divmod(codes, 4)
        # Turn k of a conversation stands between its boundaries k and k + 1.
        turns_at = first - np.arange(n + 1)
        owner = np.repeat(np.arange(n), np.diff(turns_at))
        counts = [np.bincount(owner[fault == f], minlength=n) for f in (BLANK, DUPLICATE, CUT_OFF)]
        follows = (role[:-1] == 0) & (role[1:] == 1) | (role[:-1] == 1) & (role[1:] == 2) | (role[:-1] == 2) & (role[1:] == 1)
        illegal = np.bincount(owner[1:][~follows & (owner[1:] == owner[:-1])], minlength=n)

        arcs = np.array(steps.arcs)[known].astype(np.int64)
        boundary = 4 * np.arange(len(known))[:, None, None] + np.where(np.array(list(EDITS)) == "I", 0, 4)
        arcs = np.where(arcs >= 0, boundary + arcs, -1).reshape(-1, len(EDITS))
        owners, path, edit = least_paths(arcs, 4 * first[:-1] + START)
        letters = np.frombuffer(EDITS.encode(), np.uint8)[edit]
        ends = np.searchsorted(owners, np.arange(n + 1))
        audit = pa.array([letters[a:b].tobytes().decode() for a, b in zip(ends, ends[1:])], pa.string())

        left = edit != EDITS.index("D")
        owners, path, edit = owners[left], path[left], edit[left]
        new = edit == EDITS.index("I")
        turn = np.where(new, 0, path // 4 - owners)
        at = pa.array(places[turn] if len(places) else turn, mask=new)
        made = pa.array(np.array([None, None, ROLES[USER], ROLES[ASSISTANT]])[arcs[path, edit] % 4], pa.string(), mask=edit == EDITS.index("K"))
        yield pa.RecordBatch.from_arrays([
            batch.column("conv_id"), *(pa.array(np.asarray(c, np.int64)) for c in (gaps, *counts, illegal, cost)), audit,
            _lists(at, owners, n), _lists(made, owners, n)],
            names=["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "places", "roles"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's lines, read in order; only the digest in hand is held."""
    digest, current = None, None

    def row(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([current], batch.schema.field("conv_id").type), pa.array([digest.hexdigest()])], names=["conv_id", "repaired_sha256"])

    for batch in batches:
        for conv, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist()):
            if digest is None or conv != current:
                if digest is not None:
                    yield row(batch)
                digest, current = hashlib.sha256(line.encode()), conv
            else:
                digest.update(b"\n" + line.encode())
    if digest is not None:
        yield row(batch)


class ConversationRepair:
    """Cheapest edits that give each conversation of ``turns`` the right order of roles.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns go by
    ``turn``, nulls first, then by role and text. Null roles and texts count as
    one space, and a null ``conv_id`` is a conversation of its own. A role counts
    by its first letter; any but s, u and a fits nowhere. Rows that repeat role and
    text of an earlier one are deleted, and so are rows without a visible
    character. Other columns are ignored; an empty table gives no rows.

    A conversation's letters are read by one task, about 100 bytes a turn; its
    texts are not.
    """

    def __init__(self, turns: DataFrame):
        conv_type = turns.schema["conv_id"].dataType
        said = turns.select(
            "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")
        ).withColumns({"said_a": F.xxhash64("role", "text"), "said_b": F.xxhash64("text", "role", F.lit(1))})
        self._said = said
        initial = F.substring("role", 1, 1)
        role = F.when(initial == "", 3).otherwise(F.coalesce(*[F.when(initial == c, k) for k, c in enumerate(ROLE_INITIALS)], F.lit(3)))
        # Copies of a row are counted before they are moved.
        same = said.groupBy(
            "conv_id", "turn", "role", F.substring("text", 1, 64).alias("head"), "said_a", "said_b", role.alias("initial"),
            (~F.col("text").rlike(r"[^\x20\x09-\x0D]")).alias("blank"), (~F.col("text").rlike(rf"[.!?]{SPACE}*\z")).alias("cut_off"),
        ).agg(F.count(F.lit(1)).alias("copies"))
        same = checkpointed(same)
        earliest = same.groupBy("conv_id", "said_a", "said_b").agg(
            F.min("turn").alias("first_turn"), F.max(F.col("turn").isNull()).alias("first_null"), F.count(F.lit(1)).alias("turns")
        ).where("turns > 1").select(
            F.col("conv_id").alias("conv"), F.col("said_a").alias("a"), F.col("said_b").alias("b"), "first_turn", "first_null")
        later = F.when(F.col("first_null"), F.col("turn").isNotNull()).otherwise(F.col("turn") > F.col("first_turn"))
        again = F.when(F.col("blank"), BLANK).otherwise(DUPLICATE)
        fault = F.when(F.col("blank"), BLANK).when(later, DUPLICATE).when(F.col("cut_off"), CUT_OFF).otherwise(NO_FAULT)

        def letter(kind, base: int):
            return F.char(F.lit(base) + 4 * F.col("initial") + kind)

        marked = same.join(earliest, F.expr("conv_id <=> conv and said_a = a and said_b = b"), "left")
        order = ["conv_id", "turn", "role", "head", "said_a", "said_b"]
        self._ordered = checkpointed(
            marked.select(*order, F.concat(letter(fault, FIRST_CODE), F.repeat(letter(again, COPY_CODE), (F.col("copies") - 1).cast("int"))).alias("codes"))
            .repartitionByRange(*order).sortWithinPartitions(*order)
            .withColumn("place", F.monotonically_increasing_id()))
        in_order = F.transform(F.array_sort(F.collect_list(F.struct("place", "codes"))), lambda x: x["codes"])
        pieces = self._ordered.groupBy("conv_id", F.shiftright("place", 33).alias("piece")).agg(
            F.min("place").alias("start"), F.array_join(in_order, "").alias("codes"),
            F.min("turn").alias("low"), F.max("turn").alias("high"), F.size(F.collect_set("turn")).alias("turns"))
        whole = pieces.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("start", "codes", "low", "high", "turns"))).alias("pieces"))
        longs = [T.StructField(c, T.LongType()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
        self._repairs = checkpointed(whole.mapInArrow(_repairs, T.StructType([
            T.StructField("conv_id", conv_type), *longs, T.StructField("audit", T.StringType()),
            T.StructField("places", T.ArrayType(T.LongType())), T.StructField("roles", T.ArrayType(T.StringType()))])))
        self._digest_schema = T.StructType([T.StructField("conv_id", conv_type), T.StructField("repaired_sha256", T.StringType())])

    def report(self) -> DataFrame:
        """One row per conversation: missing turn numbers, faults, wrong neighbours, cost, and the edits by their initials.

        Of all cheapest edits the alphabetically least are taken. The digest is
        that of ``role:text`` lines, and of nothing where no turn is left.
        """
        digests = self.digests().withColumnRenamed("conv_id", "conv")
        return self._repairs.drop("places", "roles").join(digests, F.expr("conv_id <=> conv"), "left").drop("conv").withColumn(
            "repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)))

    def turns(self) -> DataFrame:
        """The repaired conversations: ``conv_id``, ``position`` from 0, ``role`` and ``text``."""
        edits = self._repairs.select("conv_id", F.posexplode(F.arrays_zip("places", "roles")).alias("position", "edit")).select(
            "conv_id", "position", F.col("edit.places").alias("place"), F.col("edit.roles").alias("new_role"))
        key = F.xxhash64(F.col("conv_id").isNull(), "conv_id", "said_a", "said_b").alias("key"), F.col("said_a"), F.col("said_b")
        kept = edits.where("place is not null").join(self._ordered.select("place", *key), "place")
        # Repeats are deleted, so each role and text stays once in a conversation.
        once = self._said.select(*key, "role", "text").dropDuplicates(["key", "said_a", "said_b"])
        texts = kept.join(once, ["key", "said_a", "said_b"]).select(
            "conv_id", "position", F.coalesce("new_role", "role").alias("role"), "text")
        new = edits.where("place is null").select("conv_id", "position", F.col("new_role").alias("role"), F.lit("").alias("text"))
        return texts.unionByName(new)

    def digests(self) -> DataFrame:
        """SHA-256 of each conversation's repaired ``role:text`` lines, where it has any."""
        lines = self.turns().select("conv_id", "position", F.concat_ws(":", "role", "text").alias("line"))
        lines = lines.repartition("conv_id").sortWithinPartitions("conv_id", "position")
        return lines.mapInArrow(_digests, self._digest_schema)
