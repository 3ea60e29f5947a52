"""Repair the structure of conversations with as few edits as possible.

A conversation is in order if its roles' initials read (s?(ua)+)?: maybe a system turn, then user and
assistant in turn, or nothing at all.  A turn can have one fault, the first of these: blank (no visible
character), duplicate (its role and text came before), truncated (no full stop, exclamation or question
mark at its end).  The edits and their costs:

    K  keep a turn                                      0, or 3 if truncated
    R  give a turn the role user or assistant           3, or 6 if truncated
    D  delete a turn; blank and duplicate ones must go  4
    I  insert an empty turn of user or assistant        3

The audit of a conversation spells its cheapest edits in order, the least such string if several are as
cheap.  It depends only on the signature, one symbol of role and fault for each turn.  Signatures are
sorted by their ends, so that those with a common suffix follow each other and share the nodes of one
automaton; suffixes with the same relative costs are one node.  Cost-to-go and best next edit are worked
out once for each node and grammar state, not for each conversation.

Turns are read by turn number, nulls first, equal ones by role and a digest of the text.  Null roles and
texts count as one blank.  Turns without a conversation id form one conversation.  Other columns are not
read.  One task streams all turns of a conversation and keeps one symbol for each, so their texts may be
of any length and number.  An empty table gives no rows.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shardpack.session import checkpoint_dir, ship_package

#: Grammar states by the initial of the last turn; START and AFTER_A may end a conversation.
START, AFTER_S, AFTER_U, AFTER_A = range(4)
#: The state after the turn that a state expects, which is also what an inserted or new role leads to.
_NEXT = (AFTER_U, AFTER_U, AFTER_A, AFTER_U)
_DELETE, _INSERT, _REROLE, _TRUNCATED = 4, 3, 3, 3
_NEVER = 1 << 40
#: Signature symbols: x must go; s, u, a and o (any other role) may stay; in upper case if truncated.
_GONE = "x"
_FACTS = "conv_id {0}, gaps long, blank long, duplicate long, truncated long, illegal long, signature string"
EMPTY_SHA256 = hashlib.sha256().hexdigest()


@functools.cache
def step(symbol: str, after: tuple[int, ...]) -> tuple[int, tuple[int, ...], str]:
    """The node for `symbol` before a node with the relative costs-to-go `after`; '' is the end of all conversations.

    Returns the least cost of any state, the costs of all states relative to it, and each state's next edit.
    """
    best: list[tuple[int, str]] = []
    for state in range(4):
        if not symbol:
            options = [(0 if state in (START, AFTER_A) else _NEVER, "")]
        else:
            options = [(_DELETE + after[state], "D")]
            if symbol != _GONE:
                extra = _TRUNCATED if symbol.isupper() else 0
                options.append((_REROLE + extra + after[_NEXT[state]], "R"))
                kept = {"s": AFTER_S if state == START else None, "u": AFTER_U if state != AFTER_U else None, "a": AFTER_A if state == AFTER_U else None}.get(symbol.lower())
                if kept is not None:
                    options.append((extra + after[kept], "K"))
        best.append(min(options))
    for state in (AFTER_U, AFTER_A, AFTER_U, START, AFTER_S):  # inserting leads on within this node, twice at most
        best[state] = min(best[state], (_INSERT + best[_NEXT[state]][0], "I"))
    least = min(cost for cost, _ in best)
    return least, tuple(cost - least for cost, _ in best), "".join(edit or "." for _, edit in best)


class Automaton:
    """The nodes along the suffixes of one signature at a time; the next one keeps those that both share."""

    def __init__(self) -> None:
        cost, node, edits = step("", ())
        self._path, self._previous = [(cost, node, edits)], ""  # by suffix length: cost of the best state, node, next edits

    def audit(self, signature: str) -> tuple[int, str]:
        """Cost and audit of the cheapest repair."""
        shared, most, path = 0, min(len(signature), len(self._previous)), self._path
        while shared < most and signature[-1 - shared] == self._previous[-1 - shared]:
            shared += 1
        del path[shared + 1 :]
        for symbol in reversed(signature[: len(signature) - shared]):
            cost, node, edits = step(symbol, path[-1][1])
            path.append((path[-1][0] + cost, node, edits))
        self._previous = signature
        state, left, audit = START, len(signature), []
        while (edit := path[left][2][state]) != ".":
            audit.append(edit)
            if edit == "K":
                state = {"s": AFTER_S, "u": AFTER_U, "a": AFTER_A}[signature[-left].lower()]
            elif edit != "D":
                state = _NEXT[state]
            left -= edit != "I"
        return path[-1][0] + path[-1][1][START], "".join(audit)


def _clean(turns: DataFrame) -> DataFrame:
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    return turns.select("conv_id", "turn", role.alias("role"), text.alias("text")).withColumn("digest", F.md5("text"))


def _sign(turns: DataFrame) -> DataFrame:
    """One row for each conversation with its counts of faults and its signature."""
    visible = F.rtrim("text", F.lit(" \t\n\v\f\r"))
    rows = _clean(turns).select("conv_id", "turn", "role", "digest", (visible == "").alias("blank"), (~F.right(visible, F.lit(1)).isin(".", "!", "?")).alias("truncated"))
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy(F.asc_nulls_first("turn"))) > 1
    fault = F.expr("CASE WHEN blank THEN 'b' WHEN duplicate THEN 'd' WHEN truncated THEN 't' ELSE '-' END")
    faults = rows.repartition("conv_id").withColumn("duplicate", seen).select("conv_id", "turn", "role", "digest", fault.alias("fault"))
    ordered = faults.sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "digest").select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), "fault")
    schema = _FACTS.format(turns.schema["conv_id"].dataType.simpleString())
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, open_, done = None, False, []
        first = last = None
        distinct = illegal = 0
        faults, signature, before = {}, bytearray(), ""

        def close() -> None:
            gaps = 0 if first is None else int(last - first) + 1 - distinct
            done.append((current, gaps, faults["b"], faults["d"], faults["t"], illegal, signature.decode()))

        def flush() -> pa.RecordBatch:
            columns = list(zip(*done, strict=True))
            done.clear()
            return pa.RecordBatch.from_arrays([pa.array(columns[0], kind), *(pa.array(c) for c in columns[1:])], names=names)

        for batch in batches:
            kind = batch.schema.field(0).type
            for conv_id, turn, initial, fault in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if not open_ or conv_id != current:
                    if open_:
                        close()
                    current, open_, first, last, distinct, illegal = conv_id, True, None, None, 0, 0
                    faults, signature, before = dict.fromkeys("bdt-", 0), bytearray(), None
                if turn is not None and turn != last:
                    first, last, distinct = turn if first is None else first, turn, distinct + 1
                illegal += before is not None and before + initial not in ("su", "ua", "au")
                before = initial
                faults[fault] += 1
                known = initial if initial in ("s", "u", "a") else "o"
                signature += (_GONE if fault in "bd" else known.upper() if fault == "t" else known).encode()
            if done:
                yield flush()
        if open_:
            close()
            yield flush()

    return ordered.mapInArrow(run, schema)


def find_repairs(turns: DataFrame) -> DataFrame:
    """For each conversation of turns (conv_id, turn, role, text): gaps in the turn numbers, turns by fault, illegal neighbours, and the cost and audit of its repair."""
    ship_package(turns.sparkSession)
    checkpoint_dir(turns.sparkSession)
    signed = _sign(turns).withColumn("ending", F.reverse("signature")).checkpoint()
    # Equal signatures may be spread over several tasks, however many conversations have them.
    near = signed.withColumn("near", F.substring("ending", 1, 64)).repartitionByRange("near", "conv_id").sortWithinPartitions("ending").drop("near", "ending")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = Automaton()
        for batch in batches:
            found = [automaton.audit(signature) for signature in batch.column("signature").to_pylist()]
            columns = [*batch.columns[:-1], pa.array([cost for cost, _ in found], pa.int64()), pa.array([audit for _, audit in found], pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:-1], "cost", "audit"])

    schema = _FACTS.format(turns.schema["conv_id"].dataType.simpleString())
    return near.mapInArrow(run, schema.replace("signature string", "cost long, audit string"))


def apply_repairs(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired turns (conv_id, place, role, text); each conversation lies whole and in order in one partition."""
    ship_package(turns.sparkSession)
    rows = _clean(turns).select("conv_id", F.lit(1).alias("part"), "turn", "role", "digest", "text")
    heads = repairs.select("conv_id", F.lit(0).alias("part"), F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"), F.lit("").alias("role"), F.lit("").alias("digest"), F.col("audit").alias("text"))
    ordered = heads.union(rows).repartition("conv_id").sortWithinPartitions("conv_id", "part", F.asc_nulls_first("turn"), "role", "digest").select("conv_id", "part", "role", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, edits, at, place, before, made = None, "", 0, 0, "", []

        def add(role: str | None, text: str) -> None:
            nonlocal place, before
            role = role or ("assistant" if before == "u" else "user")
            made.append((current, place, role, text))
            place, before = place + 1, role[0]

        def insert() -> None:
            nonlocal at
            while at < len(edits) and edits[at] == "I":
                add(None, "")
                at += 1

        def flush() -> pa.RecordBatch:
            ids, places, roles, texts = zip(*made, strict=True)
            made.clear()
            return pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(places, pa.int64()), pa.array(roles), pa.array(texts, pa.string())], names=["conv_id", "place", "role", "text"])

        for batch in batches:
            kind = batch.schema.field(0).type
            for conv_id, part, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if part == 0:
                    insert()
                    current, edits, at, place, before = conv_id, text, 0, 0, ""
                    continue
                insert()
                edit, at = edits[at], at + 1
                if edit != "D":
                    add(role if edit == "K" else None, text)
            if made:
                yield flush()
        insert()
        if made:
            yield flush()

    return ordered.mapInArrow(run, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, place long, role string, text string")


def digest_conversations(repaired: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation of apply_repairs, its turns written as role:text in lines."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = digest = kind = None
        done = []

        def flush() -> pa.RecordBatch:
            columns = [pa.array([c for c, _ in done], kind), pa.array([d for _, d in done], pa.string())]
            done.clear()
            return pa.RecordBatch.from_arrays(columns, names=["conv_id", "repaired_sha256"])

        for batch in batches:
            kind = batch.schema.field(0).type
            for conv_id, place, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if place == 0:
                    if digest:
                        done.append((current, digest.hexdigest()))
                    current, digest = conv_id, hashlib.sha256()
                digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            if done:
                yield flush()
        if digest:
            done.append((current, digest.hexdigest()))
            yield flush()

    return repaired.mapInArrow(run, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string")


def repair(turns: DataFrame) -> DataFrame:
    """The rows of find_repairs with the digest of each repaired conversation; one without turns has that of no text."""
    repairs = find_repairs(turns).checkpoint()
    digests = digest_conversations(apply_repairs(turns, repairs)).withColumnRenamed("conv_id", "__conv")
    found = repairs.join(digests, F.col("conv_id").eqNullSafe(F.col("__conv")), "left").drop("__conv")
    return found.withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.lit(EMPTY_SHA256)))
