"""Removes long byte strings that also occur in an earlier document, with enhanced suffix arrays.

Passages that may repeat are gathered by `repeats`. The suffixes of those that meet are sorted,
and the lengths of the common prefixes of neighbours form an interval tree: a stack scan finds
each interval of suffixes that share a prefix of at least the threshold, the deeper ones first.
An interval whose occurrences have different bytes to their left is a maximal repeat, and all of
its occurrences are at hand, not just neighbours in the array. Every occurrence outside the
earliest document is removed.

Null texts count as empty. Rows with the same id never remove from each other, and rows without
an id come after all others. What is left can begin or end inside a character, so it is binary. An empty table gives an empty
result. An existing column named like `into` is replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from cumbre.llm import repeats

SLICE = 1 << 16  # suffixes compared at a time, which bounds the memory
RESULT = "n_bytes long, n_removed long, n_spans long, kept {kind}"


def maximal_repeats(texts: list[bytes], least: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Length, texts and places of all occurrences of each maximal repeat of at least `least` bytes."""
    count = np.array([max(0, len(t) - least + 1) for t in texts], dtype=np.int64)
    if not count.sum():
        return
    text = np.repeat(np.arange(len(texts)), count)
    place = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    sizes = np.array([len(t) for t in texts])
    width = int(sizes.max())
    # zeros after each text fill up its suffixes; of equal ones the shorter comes first, as in a suffix array
    padded = np.frombuffer(b"".join([t.ljust(len(t) + width, b"\0") for t in texts]), dtype=np.uint8)
    begin = (np.cumsum(sizes + width) - sizes - width)[text] + place
    size = sizes[text] - place
    by_size = np.argsort(size, kind="stable")
    text, place, begin, size = (x[by_size] for x in (text, place, begin, size))
    suffixes = np.lib.stride_tricks.sliding_window_view(padded, width)
    order = np.argsort(suffixes[begin].view(f"S{width}").ravel(), kind="stable")
    text, place, begin, size = (x[order] for x in (text, place, begin, size))
    left = np.where(place > 0, padded[begin - 1].astype(np.int64), -1 - text)
    common = np.zeros(len(text) - 1, dtype=np.int64)
    for i in range(0, len(common), SLICE):
        letters = suffixes[begin[i : i + SLICE + 1]]
        differ = letters[1:] != letters[:-1]
        common[i : i + SLICE] = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    common = np.minimum(common, np.minimum(size[1:], size[:-1]))
    turns = np.r_[0, np.cumsum(left[1:] != left[:-1])]  # equal at two ends: all bytes between are equal

    opened: list[tuple[int, int]] = []  # prefix length and first suffix of each interval still open
    for i, shared in enumerate([*common.tolist(), 0], 1):
        shared, start = shared if shared >= least else 0, i - 1
        while opened and opened[-1][0] > shared:
            length, start = opened.pop()
            if turns[start] != turns[i - 1]:
                yield length, text[start:i], place[start:i]
        if shared and (not opened or opened[-1][0] < shared):
            opened.append((shared, start))


def remove_long_repeats(docs: DataFrame, least: int = 50, id_col: str = "doc_id", text_col: str = "text", into: str = "deduplicated",
                        as_text: bool = False) -> DataFrame:
    """Replaces the text column by a struct `into`: n_bytes, n_removed, n_spans and the bytes kept,
    or with `as_text` the whole characters among them.

    A byte goes if it lies in a string of `least` bytes (17 to 78) that also begins in a document
    with a smaller id, judged on the input.
    """
    if not 17 <= least <= 78:
        raise ValueError("least must be from 17 to 78")

    def resolve(texts: list[bytes], ids: np.ndarray) -> np.ndarray:
        masks = np.zeros(len(texts), dtype=np.uint64)
        for length, text, place in maximal_repeats(texts, least):
            later = ids[text] > ids[text].min()
            windows = np.uint64((1 << (length - least + 1)) - 1)
            np.bitwise_or.at(masks, text[later], windows << place[later].astype(np.uint64))
        return masks

    def finish(units: repeats.Units, doc: int, removed: np.ndarray) -> tuple[int, int, int, bytes | str]:
        a, b = units.first[doc], units.first[doc + 1]
        gone = removed[a:b]
        kept = np.frombuffer(units.text, dtype=np.uint8)[a:b][~gone].tobytes()
        return int(b - a), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()), kept.decode("utf-8", "ignore") if as_text else kept

    search = repeats.Search(repeats.byte_units, window=least, gram=16, within_document=False, resolve=resolve)
    return repeats.remove_repeats(docs, search, finish, RESULT.format(kind="string" if as_text else "binary"), id_col, text_col, into)
