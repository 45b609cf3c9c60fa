"""Repair of chat conversations whose turns are missing, empty, repeated, cut off or out of role.

A conversation must read ``system? (user assistant)+``, or be empty.  The cheapest edits that make it
so depend only on its signature: for each turn the role's initial and its fault.  Signatures are
sorted from their ends, which lays them out as an automaton in which conversations that end alike
share nodes.  Each node is met once, and for each state of the role grammar it gets the cheapest cost
to the end and the edits that lead there; conversations then look up their signature.

A conversation's turns are read in order by one task, because its digest covers them in order, but as
a stream: only its signature, a byte for each turn, is held in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import fresh_dir

SPACE = " \t\n\x0b\x0c\r"
ROWS_OUT = 20_000

# Costs of edits.  A truncated turn that stays, with its role or a new one, adds one.
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
# States of the role grammar: nothing yet, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
_AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
_TAKES = {START: "su", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
#: The state after a turn is inserted or given a new role.
_NEXT = (USER, USER, ASSISTANT, USER)
_NAMES = {USER: "user", ASSISTANT: "assistant"}
LEGAL = ("su", "ua", "au")

# Signs: the role's initial (x for others), in capitals if the turn is truncated.
BLANK, DUPLICATE = "-", "="
#: At a conversation's end, per state: the cost and edits that complete it.
_END = ((0, ""), (2 * INSERT, "II"), (INSERT, "I"), (0, ""))


@lru_cache(maxsize=None)
def _node(sign: str, after: tuple[int, ...]) -> tuple[tuple[int, ...], int, tuple[tuple[str, int], ...]]:
    """A node of the automaton: a turn, then a node with costs ``after``, each less their minimum.

    Returns this node's costs less their minimum, that minimum, and for each state the edits up to
    and including this turn with the state they lead to.  Few such nodes differ, so all are kept.
    """
    own = []
    for state in range(4):
        ways = [(DELETE + after[state], "D", state)]
        if sign not in (BLANK, DUPLICATE):
            extra = TRUNCATED * sign.isupper()
            ways.append((REROLE + extra + after[_NEXT[state]], "R", _NEXT[state]))
            if sign.lower() in _TAKES[state]:
                to = _AFTER[sign.lower()]
                ways.append((extra + after[to], "K", to))
        own.append(min(ways))
    best = own
    for _ in range(2):  # a third insertion in a row would lead back to an earlier state
        best = [min(own[s], (INSERT + best[_NEXT[s]][0], "I" + best[_NEXT[s]][1], best[_NEXT[s]][2])) for s in range(4)]
    least = min(cost for cost, *_ in best)
    return tuple(cost - least for cost, *_ in best), least, tuple((edits, to) for _, edits, to in best)


class SuffixAutomaton:
    """Costs and edits of signatures given in the order of their reversed text.

    ``path`` holds the nodes of the last signature from its end; what the next one shares with it stays.
    """

    def __init__(self):
        self.last, self.nodes_met = "", 0
        self.path = [(tuple(cost for cost, _ in _END), 0, ())]

    def solve(self, signature: str) -> tuple[int, str]:
        """The cheapest cost and its edits; of equally cheap edits, the first in ASCII order."""
        backwards = signature[::-1]
        shared = sum(1 for _ in takewhile(lambda pair: pair[0] == pair[1], zip(backwards, self.last)))
        del self.path[shared + 1:]
        for sign in backwards[shared:]:
            costs, total, _ = self.path[-1]
            costs, least, edits = _node(sign, costs)
            self.path.append((costs, total + least, edits))
            self.nodes_met += 1
        self.last = backwards
        costs, total, _ = self.path[-1]
        state, audit = START, []
        for _, _, edits in reversed(self.path[1:]):
            letters, state = edits[state]
            audit.append(letters)
        return total + costs[START], "".join(audit) + _END[state][1]


def _solve_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    automaton = SuffixAutomaton()
    for batch in batches:
        signatures = batch.column(0)
        costs, audits = zip(*map(automaton.solve, signatures.to_pylist())) if batch.num_rows else ((), ())
        yield pa.RecordBatch.from_arrays([signatures, pa.array(costs, pa.int64()), pa.array(audits, pa.string())],
                                         names=["signature", "cost", "audit"])


_MEASURES = ["gaps", "blank", "duplicate", "truncated", "illegal"]


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _sign_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns in order to one row for each conversation: its signature and measures."""
    done, schema, now = [], None, None

    def row() -> tuple:
        conv, signs, first, last, distinct, _, illegal = now
        signs = signs.decode()
        gaps = last - first + 1 - distinct if distinct else 0
        return conv, signs, gaps, signs.count(BLANK), signs.count(DUPLICATE), sum(map(signs.count, "SUAX")), illegal

    for batch in batches:
        schema = schema or pa.schema([("conv", batch.schema.field(0).type), ("signature", pa.string()), *((m, pa.int64()) for m in _MEASURES)])
        for conv, turn, initial, sign in zip(*(c.to_pylist() for c in batch.columns[:4])):
            if now is None or conv != now[0]:
                if now:
                    done.append(row())
                now = [conv, bytearray(), turn, turn, 0, None, 0]
            elif now[5] + initial not in LEGAL:
                now[6] += 1
            if turn is not None and (not now[4] or turn != now[3]):
                now[2], now[3], now[4] = now[2] if now[4] else turn, turn, now[4] + 1
            now[1] += sign.encode()
            now[5] = initial
        if len(done) >= ROWS_OUT:
            yield _batch(done, schema)
            done = []
    if now:
        yield _batch([*done, row()], schema)


def _digest_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A conversation's edits, then its turns in order, to the digest of its repaired text."""
    done, schema, conv, edits = [], None, None, None

    def insert(upto: str | None = None) -> str | None:
        """Write inserted turns; returns the next edit of another kind."""
        for edit in edits:
            if edit != "I":
                return edit
            write(None, "")
        return None

    def write(role: str | None, text: str) -> None:
        """One turn; without a role, it gets the one that is due."""
        nonlocal state, begun
        state = _NEXT[state] if role is None else _AFTER[role[0]]
        digest.update(f"{chr(10) * begun}{_NAMES[state] if role is None else role}:{text}".encode())
        begun = True

    for batch in batches:
        schema = schema or pa.schema([("conv", batch.schema.field(0).type), ("repaired_sha256", pa.string())])
        for key, audit, role, text in zip(*(c.to_pylist() for c in batch.columns[:4])):
            if audit is not None:
                if edits is not None:
                    insert()
                    done.append((conv, digest.hexdigest()))
                conv, edits, digest, state, begun = key, iter(audit), hashlib.sha256(), START, False
                continue
            edit = insert()
            if edit != "D":
                write(role if edit == "K" else None, text)
        if len(done) >= ROWS_OUT:
            yield _batch(done, schema)
            done = []
    if edits is not None:
        insert()
        yield _batch([*done, (conv, digest.hexdigest())], schema)


def repair_conversations(turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Per conversation: what is wrong with it, the cheapest repair, and a digest of the repaired text.

    Turns are taken by number, null numbers first; turns of equal number in a fixed order that puts equal
    ones side by side.  A null role or text counts as one space, a null conversation id as an id like others.
    Returns the id, ``gaps`` (missing numbers), ``blank``, ``duplicate`` and ``truncated`` turns (each
    turn's first fault counts), ``illegal`` role changes, ``cost`` and ``audit`` (edits in order: Keep,
    Rerole, Delete, Insert) and ``repaired_sha256``, of ``role:text`` lines.  Other columns are not read.
    """
    spark = turns.sparkSession
    space = F.lit(" ")
    rows = turns.select(F.col(f"`{conv}`").alias("conv"), F.col(f"`{turn}`").cast("long").alias("turn"),
                        F.coalesce(F.col(f"`{role}`"), space).alias("role"), F.coalesce(F.col(f"`{text}`"), space).alias("text"))
    rows = rows.withColumn("same", F.md5(F.concat(F.octet_length("role"), F.lit(":"), "role", "text").cast("binary")))
    words = F.rtrim("text", F.lit(SPACE))
    small = rows.select("conv", "turn", "same", F.substring("role", 1, 1).alias("initial"), (words == "").alias("empty"),
                        F.substring(words, -1, 1).isin(*".!?").alias("ended")).repartition("conv")
    again = F.row_number().over(Window.partitionBy("conv", "same").orderBy("turn"))
    known = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("x")
    sign = (F.when(F.col("empty"), F.lit(BLANK)).when(F.col("again") > 1, F.lit(DUPLICATE))
            .when(F.col("ended"), known).otherwise(F.upper(known)))
    ordered = (small.withColumn("again", again).select("conv", "turn", "initial", sign.alias("sign"), "same", "again")
               .sortWithinPartitions("conv", "turn", "same", "again"))
    key, folder = rows.schema["conv"].dataType.simpleString(), fresh_dir(spark, "signatures")
    ordered.mapInArrow(_sign_all, f"conv {key}, signature string, " + ", ".join(f"{m} long" for m in _MEASURES)).write.parquet(folder)
    signed = spark.read.parquet(folder)

    ending = F.reverse("signature")
    solved = (signed.select("signature").distinct().repartitionByRange(ending).sortWithinPartitions(ending)
              .mapInArrow(_solve_all, "signature string, cost long, audit string"))
    repaired, folder = signed.join(solved, "signature").drop("signature"), fresh_dir(spark, "repairs")
    repaired.write.parquet(folder)
    repaired = spark.read.parquet(folder)

    # A conversation's edits go ahead of its turns, in the same order as before.
    heads = repaired.select("conv", "audit", *(F.lit(None).cast(t).alias(c) for c, t in (("role", "string"), ("text", "string"), ("turn", "long"), ("same", "string"))))
    bodies = rows.select("conv", F.lit(None).cast("string").alias("audit"), "role", "text", "turn", "same")
    digests = (heads.union(bodies).repartition("conv").sortWithinPartitions("conv", F.col("audit").isNull(), "turn", "same")
               .mapInArrow(_digest_all, f"conv {key}, repaired_sha256 string"))
    joined = repaired.join(digests.withColumnRenamed("conv", "key"), F.col("conv").eqNullSafe(F.col("key")))
    return joined.select(F.col("conv").alias(conv), *_MEASURES, "cost", "audit", "repaired_sha256")
