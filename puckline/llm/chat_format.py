"""Format conversations as token trees for training.

Conversations that begin with the same turns share them. Sorted by their turns,
they come depth first through the prefix tree, so a task builds the tree while
it reads and holds one training row at a time. A row has each shared turn's
tokens once. Every token has its position in its own conversation, and every
turn the intervals of its ancestors' tokens, which are all it may attend to
besides itself.

A turn is written ``<turn ROLE>TEXT</turn>``. Within a text, a backslash goes
before anything that reads like a mark, and backslashes right before a mark or
at the end are doubled, so the texts can be read back exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from puckline.llm import tokens

ROW_TOKENS = 8_192
"""Tokens from which a training row is closed; the next one repeats the shared turns it needs."""

TREE = (
    "tokens array<int>, positions array<int>, "
    "turns array<struct<begin: int, text_begin: int, text_end: int, end: int, loss: boolean, ancestors: array<struct<begin: int, end: int>>>>, "
    "leaves array<struct<conversation: long, turn: int>>"
)

_MARK = re.compile(r"(\\*)(</?turn|\Z)")



def escape(text: str) -> str:
    return _MARK.sub(lambda m: m[1] * 2 + ("\\" if m[2] else "") + m[2], text)


def unescape(text: str) -> str:
    return _MARK.sub(lambda m: m[1][: len(m[1]) // 2] + m[2], text)


def opening(role: str) -> str:
    return f"<turn {quote(role, safe='')}>"


CLOSING = "</turn>"
_TURN = re.compile(r"<turn ([^>]*)>(.*?(?<!\\)(?:\\\\)*)</turn>", re.DOTALL)


def parse(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation."""
    return [(unquote(m[1]), unescape(m[2])) for m in _TURN.finditer(formatted)]


def _trees(vocabulary: str, row_tokens: int, learned: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokens.load(vocabulary)[0].encode_ordinary
        row: dict = {}
        path: list[tuple[tuple[str, str], int]] = []  # the turns from the root to the last conversation's end, with their places in the row

        def add(turn: tuple[str, str]) -> None:
            before = [row["turns"][at] for _, at in path]
            begin, position = len(row["tokens"]), sum(t["end"] - t["begin"] for t in before)
            parts = [encode(opening(turn[0])), encode(escape(turn[1])), encode(CLOSING)]
            cuts = [begin]
            for part in parts:
                row["tokens"] += part
                cuts.append(len(row["tokens"]))
            row["positions"] += range(position, position + cuts[-1] - begin)
            ancestors = []
            for t in before:  # neighbours become one interval
                if ancestors and ancestors[-1]["end"] == t["begin"]:
                    ancestors[-1]["end"] = t["end"]
                else:
                    ancestors.append({"begin": t["begin"], "end": t["end"]})
            row["turns"].append({"begin": begin, "text_begin": cuts[1], "text_end": cuts[2], "end": cuts[3], "loss": turn[0] == learned, "ancestors": ancestors})
            path.append((turn, len(row["turns"]) - 1))

        def flush() -> Iterator[pa.RecordBatch]:
            if row.get("leaves"):
                yield pa.RecordBatch.from_pylist([row], schema=_SCHEMA)
            row.update(tokens=[], positions=[], turns=[], leaves=[])
            path.clear()

        yield from flush()
        for batch in batches:
            for number, turns in zip(batch.column("conversation"), batch.column("turns")):
                own = [(t["role"], t["text"]) for t in turns.as_py()]
                shared = 0
                while shared < min(len(own), len(path)) and path[shared][0] == own[shared]:
                    shared += 1
                if len(row["tokens"]) >= row_tokens:
                    yield from flush()
                    shared = 0
                del path[shared:]
                for turn in own[shared:]:
                    add(turn)
                row["leaves"].append({"conversation": number.as_py(), "turn": path[-1][1]})
        yield from flush()

    return run


_SPAN = pa.struct([("begin", pa.int32()), ("end", pa.int32())])
_SCHEMA = pa.schema(
    [
        ("tokens", pa.list_(pa.int32())),
        ("positions", pa.list_(pa.int32())),
        ("turns", pa.list_(pa.struct([*((n, pa.int32()) for n in ("begin", "text_begin", "text_end", "end")), ("loss", pa.bool_()), ("ancestors", pa.list_(_SPAN))]))),
        ("leaves", pa.list_(pa.struct([("conversation", pa.int64()), ("turn", pa.int32())]))),
    ]
)


def format_conversations(rows: DataFrame, vocabulary: str | None = None, row_tokens: int = ROW_TOKENS, learned: str = "assistant") -> DataFrame:
    """Training rows for conversations given as ``conv_id, turn, role, text``.

    Returns ``tokens``, ``positions``, ``turns`` (where each turn and its text
    begin and end, whether the loss counts the text, and which tokens before it
    it sees) and ``leaves`` (each conversation and its last turn). Trees
    without a common turn may stand in one row; they don't see each other.
    Turns go by ``turn``, equal ones by role and text. Null roles and texts are
    empty. Rows without a ``conv_id`` are one conversation. Only the turns of a
    single conversation are gathered in one place. Other columns are ignored.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = rows.groupBy(F.col("conv_id").cast("long").alias("conversation")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    # equal beginnings have equal hashes, so conversations with the same first turns stand side by side
    path = F.transform("turns", lambda t: F.xxhash64(t.role, t.text))
    ordered = whole.withColumn("path", path).repartitionByRange("path", "conversation").sortWithinPartitions("path", "conversation")
    return ordered.select("conversation", "turns").mapInArrow(_trees(vocabulary or tokens.default_vocabulary(), row_tokens, learned), TREE)


def read_conversations(trees: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """The conversations in training rows: ``conversation``, ``formatted``,
    ``turns`` (role, text) and ``learned``, the texts that the loss counts."""
    path = vocabulary or tokens.default_vocabulary()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tokens.load(path)[0]
        schema = pa.schema([("conversation", pa.int64()), ("formatted", pa.string()), ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))), ("learned", pa.list_(pa.string()))])
        for batch in batches:
            for row in (x for i in range(len(batch)) for x in batch.slice(i, 1).to_pylist()):
                ids, held = row["tokens"], []
                decode = lambda begin, end: encoding.decode_bytes(ids[begin:end])
                for leaf in row["leaves"]:
                    last = row["turns"][leaf["turn"]]
                    seen = [*last["ancestors"], last]
                    formatted = b"".join(decode(s["begin"], s["end"]) for s in seen).decode()
                    inside = lambda t: any(s["begin"] <= t["begin"] and t["end"] <= s["end"] for s in seen)
                    learned = [unescape(decode(t["text_begin"], t["text_end"]).decode()) for t in row["turns"] if t["loss"] and inside(t)]
                    held.append({"conversation": leaf["conversation"], "formatted": formatted, "turns": [{"role": r, "text": x} for r, x in parse(formatted)], "learned": learned})
                yield pa.RecordBatch.from_pylist(held, schema=schema)

    return trees.mapInArrow(run, "conversation long, formatted string, turns array<struct<role: string, text: string>>, learned array<string>")


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Formats conversations, reads them back and digests what was read."""
    back = read_conversations(format_conversations(rows))
    learned = F.array_join("learned", "")
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return back.select(
        F.col("conversation").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
