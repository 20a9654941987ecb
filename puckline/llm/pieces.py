"""Sentence-piece tokens of many texts at once.

No token of the models read here goes on after white space or over a line
break, so texts can be cut there and each distinct part be tokenized once for
a whole batch.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
from sentencepiece import SentencePieceProcessor

from puckline.llm import bytetext as bt

SPACE_SIGN = "▁"
SPACE, LINE_BREAK = 0x20, 0x0A


class Vocabulary(NamedTuple):
    model: SentencePieceProcessor
    sizes: np.ndarray
    """Bytes that each token stands for."""
    single_bytes: np.ndarray
    """Tokens for one byte of a character that has no token itself."""
    line_break: int


def default_vocabulary() -> str:
    """The model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@lru_cache(maxsize=2)
def load(path: str) -> Vocabulary:
    model = SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    single = np.array([model.is_byte(i) for i in range(len(pieces))])
    if any(SPACE_SIGN in p.lstrip(SPACE_SIGN) or "\n" in p for p in pieces) or not single.any():
        raise ValueError(f"{path} has no single-byte tokens, or has tokens that go on after white space")
    sizes = np.array([len(p.replace(SPACE_SIGN, " ").encode()) for p in pieces])
    sizes[single] = 1
    return Vocabulary(model, sizes, single, model.piece_to_id("<0x0A>"))


def with_space(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts with a space before each that isn't empty, as the models see them."""
    filled = np.diff(offsets) > 0
    return np.insert(data, offsets[:-1][filled], np.uint8(SPACE)), offsets + np.concatenate([[0], np.cumsum(filled)])


def encode(path: str, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts one after the other, and where each text's begin.

    Texts are taken as they stand: no space is put before them.
    """
    model = load(path)
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    space, line = data == SPACE, data == LINE_BREAK
    cut = space | line
    cut[1:] &= ~space[:-1] | line[1:]
    cut[1:] |= line[:-1]
    cut[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(cut)
    stops = np.append(starts[1:], len(data))
    _, first, which = np.unique(bt.word_codes(data, starts, stops), return_index=True, return_inverse=True)
    broken = line[starts[first]]
    parts = first[~broken]
    text = bt.take_spans(data, starts[parts], stops[parts]).tobytes()
    at = np.cumsum(stops[parts] - starts[parts]).tolist()
    # the model puts a space before each part; the line break keeps the two apart
    found = model.model.encode(["\n" + text[i:j].decode() for i, j in zip([0, *at], at)], num_threads=1)
    ids = np.fromiter(chain(chain.from_iterable(found), [model.line_break]), np.int64)
    ends = np.cumsum([len(f) for f in found], dtype=np.int64)
    begin, end = np.full(len(first), len(ids) - 1), np.full(len(first), len(ids))
    begin[~broken], end[~broken] = np.concatenate([[0], ends])[: len(ends)] + 2, ends
    counts = np.concatenate([[0], np.cumsum((end - begin)[which])])
    return bt.take_spans(ids, begin[which], end[which]), counts[np.searchsorted(starts, offsets)]
