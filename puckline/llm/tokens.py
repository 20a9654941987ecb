"""Byte-pair tokens of many texts at once.

White space that follows a word always starts a new token, so a text can be
cut there and each distinct piece be tokenized once for a whole batch.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import tiktoken

from puckline.llm import bytetext as bt

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_vocabulary() -> str:
    """The rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=2)
def load(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The tokenizer of a rank file and the number of bytes of each of its tokens."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        sizes[rank] = len(token)
    return tiktoken.Encoding("byte pairs", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), sizes


def encode(path: str, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts one after the other, and where each text's begin."""
    encoding, sizes = load(path)
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    white = bt.WHITE[data]
    # white space outside ASCII ends in one of these bytes; a text isn't cut after them
    blank = white | np.isin(data, [*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF])
    cut = white.copy()
    cut[1:] &= ~blank[:-1]
    filled = np.diff(offsets) > 0
    cut[offsets[:-1][filled]] = True
    starts = np.flatnonzero(cut)
    stops = np.append(starts[1:], len(data))
    codes = bt.word_codes(data, starts, stops)
    _, first, which = np.unique(codes, return_index=True, return_inverse=True)
    # pieces that begin but don't end with white space can stand in a row; the rest are tokenized one by one
    bare = ~white[starts[first]] | blank[stops[first] - 1]
    order = np.argsort(bare, kind="stable")
    joined, alone = first[order[: int((~bare).sum())]], first[order[int((~bare).sum()) :]]
    ids = np.array(encoding.encode_ordinary(bt.take_spans(data, starts[joined], stops[joined]).tobytes().decode()), np.int64)
    ends = np.searchsorted(np.cumsum(sizes[ids]), np.cumsum(stops[joined] - starts[joined])) + 1
    more = encoding.encode_ordinary_batch([data[a:b].tobytes().decode() for a, b in zip(starts[alone], stops[alone])], num_threads=1)
    ids = np.concatenate([ids, *[np.array(x, np.int64) for x in more]]) if more else ids
    ends = np.concatenate([ends, (ends[-1] if len(ends) else 0) + np.cumsum([len(x) for x in more], dtype=np.int64)])
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    begins = np.concatenate([[0], ends[:-1]])
    chosen = place[which]
    counts = np.concatenate([[0], np.cumsum(ends[chosen] - begins[chosen])])
    return bt.take_spans(ids, begins[chosen], ends[chosen]), counts[np.searchsorted(starts, offsets)]
