"""Words and rolling hashes of many texts at once.

Spark hands the tasks Arrow batches; the functions here view a batch's texts
as one UTF-8 byte array and work on all of them with NumPy, so no Python loop
runs per word. Hashes depend only on content, never on where it stands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 3 << 20
"""Text handled at a time, so that a task's arrays stay small. One longer text is still handled whole."""

WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_STEP = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))


def _grow(n: int) -> None:
    global _powers, _inverses
    if len(_powers) <= n:
        size = max(n + 1, BLOCK_BYTES)
        for name, base in (("_powers", _STEP), ("_inverses", pow(_STEP, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            globals()[name] = np.multiply.accumulate(steps)


def running_hash(codes: np.ndarray) -> np.ndarray:
    """Sums from which ``span_hash`` takes the hash of any span of ``codes``."""
    _grow(len(codes) + 1)
    out = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _powers[: len(codes)], out=out[1:])
    return out


def span_hash(sums: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    return mix((sums[stops] - sums[starts]) * _inverses[starts])


def gram_hash(sums: np.ndarray, length: int) -> np.ndarray:
    """The hash of every span of ``length`` codes."""
    n = max(len(sums) - length, 0)
    return mix((sums[length:] - sums[:n]) * _inverses[:n])


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours, by doubling the span."""
    span = 1
    while span < width:
        step = min(span, width - span)
        x = np.minimum(x[:-step], x[step:]) if len(x) > step else x[:0]
        span += step
    return x


def text_blocks(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of a batch with the bytes of their texts and where each text
    starts in them; null texts are empty."""
    texts = pc.fill_null(batch.column(column), "").cast(pa.large_string())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + BLOCK_BYTES, "right")) - 1)
        stop = min(stop, len(texts))
        yield batch.slice(start, stop - start), data[offsets[start] : offsets[stop]], offsets[start : stop + 1] - offsets[start]
        start = stop


def word_spans(data: np.ndarray, offsets: np.ndarray, white: np.ndarray = WHITE):
    """Where words start and stop in ``data``, and the first word of each text."""
    inside = ~white[data]
    starts, stops = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    filled = offsets[1:] > offsets[:-1]
    first, last = offsets[:-1][filled], offsets[1:][filled] - 1
    starts[first], stops[last] = inside[first], inside[last]
    starts, stops = np.flatnonzero(starts), np.flatnonzero(stops) + 1
    return starts, stops, np.searchsorted(starts, offsets)


def word_codes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    return span_hash(running_hash(BYTE_CODES[data]), starts, stops)


def owners(offsets: np.ndarray) -> np.ndarray:
    """The text that each unit belongs to."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def take_spans(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """The bytes of all spans, one span after the other."""
    lengths = stops - starts
    shift = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return data[shift + np.arange(len(shift))]


def as_strings(data: np.ndarray, offsets: np.ndarray, kind: pa.DataType = pa.string()) -> pa.Array:
    width = np.int64 if kind in (pa.large_string(), pa.large_binary()) else np.int32
    return pa.Array.from_buffers(
        kind, len(offsets) - 1, [None, pa.py_buffer(offsets.astype(width)), pa.py_buffer(np.ascontiguousarray(data))]
    )


def signed(x: np.ndarray) -> np.ndarray:
    return x.view(np.int64)


def anchored_segments(codes: np.ndarray, offsets: np.ndarray, gram: int, window: int, allowed: np.ndarray | None = None):
    """Cut every text's windows into runs that share an anchor.

    The anchor of a window is its span of ``gram`` codes with the smallest
    hash, so equal windows have equal anchors at the same place, and each run
    of windows with one anchor needs a single row. ``allowed`` marks the
    windows to take, by their first code (default: all).

    Returns the text, first window and number of windows of each run, the
    hash of its anchor and the hash of all that its windows cover.
    """
    windows = len(codes) - window + 1
    if windows <= 0:
        none = np.zeros(0, np.int64)
        return none, none, none, none.view(np.uint64), none.view(np.uint64)
    text = owners(offsets)
    fits = text[:windows] == text[window - 1 :]
    if allowed is not None:
        fits &= allowed[:windows]
    sums = running_hash(codes)
    grams = gram_hash(sums, gram)
    low = np.uint64((1 << int(len(codes)).bit_length()) - 1)
    ranked = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    anchor = (sliding_min(ranked, window - gram + 1) & low).astype(np.int64)
    at = np.flatnonzero(fits)
    anchor = anchor[at]
    new = np.ones(len(at), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (at[1:] != at[:-1] + 1)
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(at)))
    start = at[first]
    return text[start].astype(np.int64), start - offsets[text[start]], count, grams[anchor[first]], span_hash(sums, start, start + count - 1 + window)


def covered(offsets: np.ndarray, text: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Marks the units of all texts that lie in the given spans of their texts."""
    total = int(offsets[-1])
    change = np.zeros(total + 1, np.int64)
    np.add.at(change, offsets[text] + start, 1)
    np.add.at(change, offsets[text] + stop, -1)
    return np.cumsum(change[:-1]) > 0


def list_parts(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The row of each list element, and the elements; null lists are empty."""
    parts = pc.list_parent_indices(column)
    return np.asarray(parts, np.int64), pc.list_flatten(column)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int = 20_000) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by ``key`` so that no group is split between
    two of them, each with ``rows`` rows or a little more."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if sum(b.num_rows for b in held) < rows:
            continue
        table = pa.concat_batches(held)
        keys = table.column(key)
        cut = int(np.flatnonzero(np.asarray(pc.equal(keys, keys[-1])))[0])
        if cut:
            yield table.slice(0, cut)
        held = [table.slice(cut)]
    if held:
        yield pa.concat_batches(held)
