"""Repairing the structure of conversations.

A conversation should be an optional system turn and then pairs of a user and
an assistant turn. Damaged ones are parsed with that grammar by an LR parser that
may also delete a turn, give it another role or insert an empty one, each at a
price. A finished pair is reduced at once, so the top of a stack says all that
matters for what follows: nothing yet, a system turn, an open user turn or closed
pairs. All stacks are kept as one graph with a node for each top; where two
ways lead to the same top, the cheaper one stays, of equally cheap ones that with
the first list of edits in the alphabet.

Conversations may be of any length. All turns are sorted into ranges of rows, and each
piece of a conversation is parsed on its own from every top it could begin with.
Only these small results of its pieces are then gathered and chained.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.common import checkpointed, small_batches

#: Stack tops that each role leads to.
NEXT = {"start": {"s": "system", "u": "user"}, "system": {"u": "user"}, "user": {"a": "pairs"}, "pairs": {"u": "user"}}
FINISHED = ("start", "pairs")
ROLES = {"u": "user", "a": "assistant"}
#: Rows of a piece that is parsed at once.
PIECE = 1024
#: Characters of a text that decide its place among turns of one number; longer texts of one beginning stay together.
PREFIX = 200
VISIBLE = r"[^\x20\x09-\x0D]"

PIECES = ("conv_id long, first long, turns long, first_turn long, last_turn long, blank long, duplicate long, truncated long, illegal long, "
          "first_role string, last_role string, ways array<struct<begin:string,end:string,cost:long,audit:string,roles:string>>")
TOTALS = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
OUTCOME = f"conv_id long, edits array<struct<position:long,number:int,edit:string,role:string>>, totals struct<{TOTALS.replace(' long', ':long').replace(' string', ':string')}>"


@dataclass(frozen=True)
class Prices:
    """What an edit costs; ``truncated`` is added for every truncated turn that stays. All are positive."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


@dataclass(frozen=True)
class Repairs:
    """``turns``: the repaired conversations; ``totals``: one row of counts, cost and edits for each conversation."""

    turns: DataFrame
    totals: DataFrame


def _with_inserts(nodes: dict, prices: Prices) -> dict:
    """All tops that inserted turns lead to as well."""
    best = dict(nodes)
    for _ in NEXT:
        for top, (cost, audit, roles) in list(best.items()):
            for role in ROLES:
                if role in NEXT[top]:
                    new = (cost + prices.insert, audit + "I", roles + role)
                    best[NEXT[top][role]] = min(best.get(NEXT[top][role], new), new)
    return best


@lru_cache(maxsize=1 << 14)
def _ways(roles: str, faults: str, prices: Prices) -> list[tuple[str, str, int, str, str]]:
    """The cheapest way through a piece for each pair of tops before and after it: cost, edits and resulting roles.

    Each turn has the initial of its role and a fault: 'x' if it must go, 't'
    if it is truncated, else '.'. Turns are inserted only before another one, so of
    two lists of edits for the same turns none begins with the other.
    """
    found = []
    for begin in NEXT:
        nodes = {begin: (0, "", "")}
        for role, fault in zip(roles, faults):
            after: dict[str, tuple[int, str, str]] = {}
            extra = prices.truncated if fault == "t" else 0
            for top, (cost, audit, made) in _with_inserts(nodes, prices).items():
                edits = [(top, (cost + prices.delete, audit + "D", made + "-"))]
                if fault != "x":
                    edits += [(NEXT[top][role], (cost + extra, audit + "K", made + role))] if role in NEXT[top] else []
                    edits += [(NEXT[top][r], (cost + extra + prices.rerole, audit + "R", made + r)) for r in ROLES if r in NEXT[top]]
                for end, node in edits:
                    after[end] = min(after.get(end, node), node)
            nodes = after
        found += [(begin, end, *node) for end, node in nodes.items()]
    return found


def _illegal(roles: str) -> int:
    return sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(roles, roles[1:])))


def _piece(conv_id: int | None, rows: list[tuple], prices: Prices) -> dict:
    positions, turns, roles, faults = zip(*rows)
    numbers = [t for t in turns if t is not None]
    roles, faults = "".join(roles), "".join(faults)
    return {
        "conv_id": conv_id, "first": positions[0], "turns": len(set(numbers)), "first_turn": numbers[0] if numbers else None,
        "last_turn": numbers[-1] if numbers else None, "blank": faults.count("b"), "duplicate": faults.count("d"), "truncated": faults.count("t"),
        "illegal": _illegal(roles), "first_role": roles[0], "last_role": roles[-1],
        "ways": [dict(zip(("begin", "end", "cost", "audit", "roles"), way)) for way in _ways(roles, faults.replace("b", "x").replace("d", "x"), prices)]}


def _arrow(schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType.fromDDL(schema))


def _parse(prices: Prices):
    schema = _arrow(PIECES)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, rows = None, []
        for batch in batches:
            done = []
            for conv_id, position, *rest in zip(*(column.to_pylist() for column in batch.columns)):
                if rows and key != (conv_id, position // PIECE):
                    done.append(_piece(key[0], rows, prices))
                    rows = []
                key = conv_id, position // PIECE
                rows.append((position, *rest))
            yield pa.RecordBatch.from_pylist(done, schema)
        if rows:
            yield pa.RecordBatch.from_pylist([_piece(key[0], rows, prices)], schema)

    return parse


def _edits(first: int, audit: str, roles: str) -> list[dict]:
    """The edits of a piece; an inserted turn has the position of the one after it."""
    steps, position = [], first
    for number, (edit, role) in enumerate(zip(audit, roles)):
        steps.append({"position": position, "number": number, "edit": edit, "role": ROLES.get(role)})
        position += edit != "I"
    return steps


class _Chain:
    """The pieces of one conversation, put together in order.

    The list of edits so far isn't compared again for every piece: its rank among
    the tops' lists is enough, since none of them begins with another.
    """

    def __init__(self) -> None:
        self.nodes = {"start": (0, 0)}
        self.pieces: list[tuple[int, dict]] = []
        self.totals = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
        self.turns, self.lowest, self.highest, self.last_role = 0, None, None, ""

    def add(self, piece: dict) -> None:
        for name in self.totals:
            self.totals[name] += piece[name]
        self.totals["illegal"] += _illegal(self.last_role + piece["first_role"])
        self.last_role = piece["last_role"]
        if piece["first_turn"] is not None:
            self.turns += piece["turns"] - (piece["first_turn"] == self.highest)
            self.lowest = piece["first_turn"] if self.lowest is None else self.lowest
            self.highest = piece["last_turn"]
        best: dict[str, tuple] = {}
        for way in piece["ways"]:
            if way["begin"] in self.nodes:
                cost, rank = self.nodes[way["begin"]]
                new = (cost + way["cost"], rank, way["audit"], way["roles"], way["begin"])
                best[way["end"]] = min(best.get(way["end"], new), new)
        order = sorted((rank, audit) for _, rank, audit, _, _ in best.values())
        self.nodes = {end: (cost, order.index((rank, audit))) for end, (cost, rank, audit, _, _) in best.items()}
        self.pieces.append((piece["first"], {end: node[2:] for end, node in best.items()}))

    def outcome(self, conv_id: int | None, prices: Prices) -> Iterator[dict]:
        """One row for each piece, the totals with the first."""
        closing = []
        for top, (cost, rank) in self.nodes.items():
            ends = _with_inserts({top: (cost, "", "")}, prices)
            closing += [(ends[end][0], rank, ends[end][1], ends[end][2], top) for end in FINISHED if end in ends]
        cost, _, audit, roles, top = min(closing)
        parts = []
        for first, ways in reversed(self.pieces):
            own_audit, own_roles, begin = ways[top]
            parts.append((first, own_audit + audit, own_roles + roles))
            top, audit, roles = begin, "", ""
        parts.reverse()
        gaps = 0 if self.lowest is None else self.highest - self.lowest + 1 - self.turns
        totals = self.totals | {"gaps": gaps, "cost": cost, "audit": "".join(audit for _, audit, _ in parts)}
        for part in parts:
            yield {"conv_id": conv_id, "edits": _edits(*part), "totals": totals}
            totals = None


def _combine(prices: Prices):
    """The pieces of a conversation come one after another."""
    schema = _arrow(OUTCOME)

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_id, chain = None, None
        for batch in batches:
            done: list[dict] = []
            for piece in batch.to_pylist():
                if chain and piece["conv_id"] != conv_id:
                    done += chain.outcome(conv_id, prices)
                    chain = None
                conv_id, chain = piece["conv_id"], chain or _Chain()
                chain.add(piece)
            yield pa.RecordBatch.from_pylist(done, schema)
        if chain:
            yield pa.RecordBatch.from_pylist(list(chain.outcome(conv_id, prices)), schema)

    return combine


def _ordered(turns: DataFrame) -> DataFrame:
    """All turns in order with their ``position`` and fault: 'b' blank, 'd' seen before, 't' truncated, else '.'."""
    text = F.coalesce("text", F.lit(""))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))
    rows = checkpointed(rows.withColumn("row", F.monotonically_increasing_id()))
    place = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", "row")
    same = rows.groupBy("conv_id", "role", F.xxhash64("text").alias("hash"), F.crc32(F.encode("text", "UTF-8")).alias("check"))
    firsts = same.agg(F.min(place).alias("first")).select(F.col("first.row").alias("row"), F.lit(True).alias("new"))
    end = F.regexp_extract("text", f"({VISIBLE})[\\x20\\x09-\\x0D]*\\z", 1)
    fault = F.when(~F.col("text").rlike(VISIBLE), "b").when(F.col("new").isNull(), "d").when(~end.isin(".", "!", "?"), "t").otherwise(".")
    flagged = rows.join(firsts, "row", "left").withColumn("fault", fault)
    # Turns of one number go by role and text; exact copies of short texts may be split between ranges.
    beginning, copy = F.substring("text", 1, PREFIX), F.when(F.length("text") <= PREFIX, F.col("row"))
    ranges = flagged.repartitionByRange("conv_id", F.asc_nulls_first("turn"), "role", beginning, copy)
    in_order = ranges.sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text", "row")
    return checkpointed(in_order.select("conv_id", "turn", "role", "text", "fault", F.monotonically_increasing_id().alias("position")))


def repair_conversations(turns: DataFrame, prices: Prices = Prices()) -> Repairs:
    """Repair every conversation at the least price.

    ``turns`` has ``conv_id, turn, role, text``. Turns go by number, unnumbered ones
    first, those of one number by role and text. The first letter of a role
    counts: s, u or a; any other and a null role can't stay. Blank turns (null
    texts too) and turns whose role and text occurred before must be deleted.

    ``turns`` of the result has ``conv_id, position, number, role, text, edit``, in
    order of ``position, number``; ``edit`` is K for kept, R for another role
    and I for inserted. ``totals`` has for each conversation the missing turn
    numbers (``gaps``), the turns that are ``blank``, else ``duplicate``, else
    ``truncated`` (not ending in ``.``, ``!`` or ``?``), the neighbours that may not
    follow each other (``illegal``), the ``cost`` and all edits in order as
    letters (``audit``, D for deleted). Rows without ``conv_id`` are one
    conversation. An empty table gives two empty ones.
    """
    small_batches(turns.sparkSession)
    rows = _ordered(turns)
    light = rows.select("conv_id", "position", "turn", F.rpad(F.substring("role", 1, 1), 1, " "), "fault")
    pieces = light.mapInArrow(_parse(prices), PIECES).repartition("conv_id").sortWithinPartitions("conv_id", "first")
    outcome = checkpointed(pieces.mapInArrow(_combine(prices), OUTCOME))
    steps = outcome.select("conv_id", F.inline("edits")).filter("edit != 'D'").withColumnRenamed("role", "new_role")
    texts = rows.select(F.col("position").alias("at"), "role", "text")
    given = steps.join(texts, (F.col("position") == F.col("at")) & (F.col("edit") != "I"), "left")
    role = F.when(F.col("edit") == "K", F.col("role")).otherwise(F.col("new_role"))
    repaired = given.select("conv_id", "position", "number", role.alias("role"), F.coalesce("text", F.lit("")).alias("text"), "edit")
    return Repairs(repaired, outcome.filter("totals is not null").select("conv_id", "totals.*"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv_id, digest = None, None
    names = ["conv_id", "sha256"]
    for batch in batches:
        done = []
        for own, role, text in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "role", "text"))):
            if digest and own != conv_id:
                done.append((conv_id, digest.hexdigest()))
                digest = None
            line = f"{role}:{text}".encode("utf-8", "surrogatepass")
            if digest:
                digest.update(b"\n" + line)
            else:
                conv_id, digest = own, hashlib.sha256(line)
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.int64()), pa.array([d[1] for d in done], pa.string())], names)
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([conv_id], pa.int64()), pa.array([digest.hexdigest()])], names)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of each conversation's ``role:text`` lines, to compare copies by.

    ``turns`` are those of ``Repairs``. A digest needs its whole conversation in
    order, so one task reads it, though never holds it.
    """
    lines = turns.select("conv_id", "position", "number", "role", "text").repartition("conv_id")
    return lines.sortWithinPartitions("conv_id", "position", "number").mapInArrow(_digests, "conv_id long, sha256 string")
