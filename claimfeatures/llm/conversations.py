"""Repairs conversations so that speakers take turns, at the least cost.

A repaired conversation is an optional system turn and then pairs of a user's
and an assistant's turn. Each turn becomes a symbol of its speaker and its
fault. Equal neighbours form a run, and a run is crossed by the binary powers
of one small matrix of costs, so its length hardly matters. The edits are then
read off turn by turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from claimfeatures.operators.components import written

REROLE, DELETE, INSERT, TRUNCATED_KEPT = 2, 3, 2, 1

# What the last turn kept so far was: none, system, user or assistant.
_SYSTEM, _USER, _ASSISTANT = 1, 2, 3
_STATES = 4
_DUE = (_USER, _USER, _ASSISTANT, _USER)
_ENDS = (0, _ASSISTANT)
_SPEAKERS = "sua"
# A symbol is four times its speaker (s, u, a, any other) plus its fault.
_SOUND, _CUT_SHORT, _BLANK, _DUPLICATE = range(4)
_NOTHING = -1
_FAR = np.int64(1 << 60)


def _after_keeping(state: int, speaker: int) -> int | None:
    """The next state if a turn of ``speaker`` may stand after ``state``."""
    if speaker == 0:
        return _SYSTEM if state == 0 else None
    return speaker + 1 if speaker < 3 and _DUE[state] == speaker + 1 else None


def _times(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least cost over all ways between: a matrix product of sums and minima."""
    return np.minimum((a[:, :, None] + b[None, :, :]).min(axis=1), _FAR)


def _inserting() -> np.ndarray:
    """Costs of inserting any number of turns."""
    steps = np.full((_STATES, _STATES), _FAR)
    np.fill_diagonal(steps, 0)
    for state, due in enumerate(_DUE):
        steps[state, due] = min(steps[state, due], INSERT)
    return _times(_times(steps, steps), _times(steps, steps))


@lru_cache(maxsize=None)
def power(symbol: int, exponent: int) -> np.ndarray:
    """Costs from state to state over 2**exponent turns of ``symbol``."""
    if exponent:
        return _times(power(symbol, exponent - 1), power(symbol, exponent - 1))
    speaker, fault = divmod(symbol, 4)
    turn = np.full((_STATES, _STATES), _FAR)
    for state in range(_STATES):
        turn[state, state] = DELETE
        if fault < _BLANK:
            extra = TRUNCATED_KEPT * (fault == _CUT_SHORT)
            turn[state, _DUE[state]] = min(turn[state, _DUE[state]], REROLE + extra)
            kept = _after_keeping(state, speaker)
            if kept is not None:
                turn[state, kept] = min(turn[state, kept], extra)
    return _times(_inserting(), turn)


def _before(symbol: int, exponent: int, after: np.ndarray) -> np.ndarray:
    """Least costs from each state, 2**exponent turns before those of ``after``."""
    ways = [(after + row).min(axis=-1) for row in power(symbol, exponent)]
    return np.minimum(np.stack(ways, axis=-1), _FAR)


def _before_run(symbol: int, n: int, after: np.ndarray) -> np.ndarray:
    for exponent in range(n.bit_length()):
        if n >> exponent & 1:
            after = _before(symbol, exponent, after)
    return after


def _inside_run(symbol: int, n: int, after: np.ndarray) -> np.ndarray:
    """Least costs from each state with 0, 1, ... n turns of the run left."""
    left, exponent = after[None, :], 0
    while len(left) <= n:
        left, exponent = np.concatenate([left, _before(symbol, exponent, left)]), exponent + 1
    return left[: n + 1]


def _runs(symbols: bytes) -> list[tuple[int, int]]:
    values = np.frombuffer(symbols, np.uint8)
    starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, np.int64)
    return list(zip(values[starts].tolist(), np.diff(np.append(starts, len(values))).tolist()))


@lru_cache(maxsize=1 << 14)
def cheapest_edits(symbols: bytes) -> tuple[int, str]:
    """Cost and initials of the edits that repair a conversation: Delete,
    Insert, Keep, Rerole. Of equally cheap lists the first in the alphabet."""
    runs = _runs(symbols)
    ends = np.full(_STATES, _FAR)
    ends[list(_ENDS)] = 0
    end = (_inserting() + ends[None, :]).min(axis=1)
    after = [end]
    for symbol, n in reversed(runs):
        after.append(_before_run(symbol, n, after[-1]))
    cost, state, edits = int(after.pop()[0]), 0, []
    for symbol, n in runs:
        speaker, fault = divmod(symbol, 4)
        extra = TRUNCATED_KEPT * (fault == _CUT_SHORT)
        left = _inside_run(symbol, n, after.pop()).tolist()
        while n:
            due, kept = _DUE[state], _after_keeping(state, speaker)
            if left[n][state] == DELETE + left[n - 1][state]:
                edits.append("D")
                n -= 1
            elif left[n][state] == INSERT + left[n][due]:
                edits.append("I")
                state = due
            elif fault < _BLANK and kept is not None and left[n][state] == extra + left[n - 1][kept]:
                edits.append("K")
                state, n = kept, n - 1
            else:
                edits.append("R")
                state, n = due, n - 1
    while state not in _ENDS:
        edits.append("I")
        state = _DUE[state]
    return cost, "".join(edits)


def _judged(symbols: bytes) -> tuple[int, ...]:
    """Numbers of blank, duplicate, truncated and illegally placed turns."""
    runs = _runs(symbols)
    faults = [sum(n for symbol, n in runs if symbol % 4 == fault) for fault in (_BLANK, _DUPLICATE, _CUT_SHORT)]
    speakers = [symbol // 4 for symbol, _ in runs]
    legal = sum((a, b) in ((0, 1), (1, 2), (2, 1)) for a, b in zip(speakers, speakers[1:]))
    return *faults, max(len(symbols) - 1, 0) - legal


def _ordered(turns: DataFrame, *columns: Column | str) -> DataFrame:
    """Turns of a conversation together and in order. Equal turns go by role
    and then by the digest of the text."""
    filled = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")]
    )
    return filled.withColumn("digest", F.unhex(F.md5("text"))).select("conv_id", "turn", "role", "digest", *columns)


def _sorted(rows: DataFrame, *order: str) -> DataFrame:
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order, "turn", "role", "digest")


def find_edits(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit) of
    each conversation in ``turns`` (conv_id, turn, role, text).

    conversations: conv_ids that may have lost all turns; they get zeros and
        an empty audit.
    gaps: turn numbers missing between the first and the last one.
    blank, duplicate, truncated: turns by their first fault: no text; the same
        role and text as an earlier turn; no mark at the end of a sentence.
    illegal: neighbours whose speakers may not follow each other.
    cost, audit: the cheapest repair, one initial for each edit.

    A null role or text is one blank, null turn numbers come first, and other
    columns are ignored. A task holds one byte for each turn of a conversation,
    as the audit does, and no texts.
    """
    # The last character that is no blank is all that a text's faults need.
    last = F.substring(F.rtrim(F.col("text"), F.lit(" \t\n\x0b\f\r")), -1, 1).alias("last")
    fault = (
        F.when(F.col("last") == "", _BLANK)
        .when(F.col("earlier") > 1, _DUPLICATE)
        .when(~F.col("last").isin(".", "!", "?"), _CUT_SHORT)
        .otherwise(_SOUND)
    )
    place = F.instr(F.lit(_SPEAKERS), F.substring("role", 1, 1))
    speaker = F.when((F.length("role") > 0) & (place > 0), place - 1).otherwise(len(_SPEAKERS))
    same = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    marked = (
        _ordered(turns, last)
        .withColumn("earlier", F.row_number().over(same))
        .select("conv_id", "turn", "role", "digest", (4 * speaker + fault).cast("int").alias("symbol"))
    )
    if conversations is not None:
        nothing = F.lit(None)
        marked = marked.union(conversations.select("conv_id", nothing, nothing, nothing, F.lit(_NOTHING)).distinct())
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = StructType(
        [marked.schema["conv_id"], *[StructField(n, LongType()) for n in names], StructField("audit", StringType())]
    )

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, parts in _conversations(batches):
            symbols, first, last, numbers = [], None, None, 0
            for part in parts:
                values = part.column(2).to_numpy()
                symbols.append(values[values != _NOTHING].astype(np.uint8).tobytes())
                for turn in part.column(1).drop_null().unique().to_pylist():
                    numbers += turn != last
                    first, last = turn if first is None else first, turn
            whole = b"".join(symbols)
            cost, audit = cheapest_edits(whole)
            yield key, last - first + 1 - numbers if numbers else 0, *_judged(whole), cost, audit

    return _sorted(marked).select("conv_id", "turn", "symbol").mapInArrow(_rows(judge, schema), schema)


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[pa.RecordBatch]]]:
    """Each conversation's id and parts, as sorted batches bring them. The
    parts must be read before the next conversation."""
    waiting: list[tuple[object, pa.RecordBatch]] = []

    def cut() -> Iterator[tuple[object, pa.RecordBatch]]:
        for batch in batches:
            ids = batch.column(0).to_pylist()
            starts = [i for i in range(len(ids)) if not i or ids[i] != ids[i - 1]]
            for low, high in zip(starts, [*starts[1:], len(ids)]):
                yield ids[low], batch.slice(low, high - low)

    pieces = cut()

    def parts(key: object) -> Iterator[pa.RecordBatch]:
        yield waiting.pop()[1]
        for piece in pieces:
            if piece[0] != key:
                waiting.append(piece)
                return
            yield piece[1]

    waiting.extend([piece] if (piece := next(pieces, None)) else [])
    while waiting:
        key = waiting[0][0]
        yield key, parts(key)


def _rows(function: Callable, schema: StructType, held: int = 4096) -> Callable:
    """Turns a generator of tuples into one of record batches."""
    names = schema.names

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        types, rows = to_arrow_schema(schema).types, []
        for row in function(source):
            rows.append(row)
            if len(rows) >= held:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return batches


def repaired_turns(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """(conv_id, turn, edit, role, text): the turns of each repaired
    conversation, numbered from 0, by the ``edits`` that find_edits returns.

    Inserted turns have an empty text. Rows of a conversation stay together and
    in order. Texts stream through, one at a time.
    """
    nothing = F.lit(None)
    lists = edits.select("conv_id", nothing.cast("long"), nothing.cast("string"), nothing.cast("binary"), "audit", F.lit(0))
    rows = _sorted(lists.union(_ordered(turns, "text", F.lit(1))).toDF("conv_id", "turn", "role", "digest", "text", "kind"), "kind")
    schema = StructType([
        edits.schema["conv_id"], StructField("turn", LongType()), *[StructField(c, StringType()) for c in ("edit", "role", "text")]
    ])

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for key, parts in _conversations(batches):
            texts = ((r.as_py(), t.as_py()) for part in parts for r, t in zip(part.column(1), part.column(2)))
            number, due = 0, "user"
            for edit in next(texts)[1]:
                role, text = (due, "") if edit == "I" else next(texts)
                if edit != "D":
                    role = due if edit == "R" else role
                    yield key, number, edit, role, text
                    number, due = number + 1, "assistant" if role.startswith("u") else "user"
            for _ in texts:
                raise ValueError(f"conversation {key} has turns without an edit")

    return rows.select("conv_id", "role", "text").mapInArrow(_rows(repair, schema, 256), schema)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256): the digest of each conversation's lines
    ``role:text``, from rows in the order of repaired_turns."""
    schema = StructType([repaired.schema["conv_id"], StructField("repaired_sha256", StringType())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for key, parts in _conversations(batches):
            whole, between = hashlib.sha256(), ""
            for part in parts:
                for role, text in zip(part.column(1), part.column(2)):
                    whole.update(f"{between}{role.as_py()}:{text.as_py()}".encode())
                    between = "\n"
            yield key, whole.hexdigest()

    return repaired.select("conv_id", "role", "text").mapInArrow(_rows(digest, schema), schema)


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What find_edits says of each conversation, with the digest of the
    repaired one; that of an empty text if no turn is left."""
    edits = written(find_edits(turns, conversations))
    digests = conversation_digests(repaired_turns(turns, edits)).withColumnRenamed("conv_id", "id")
    joined = edits.join(digests, F.col("conv_id").eqNullSafe(F.col("id")), "left").drop("id")
    return joined.withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
