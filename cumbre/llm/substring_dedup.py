"""Removes passages of words that occurred earlier, with suffix automata of reference shards.

Passages that may repeat are gathered by `repeats` into shards, so that equal passages share a
shard. Each shard streams its passages, in the order of their first occurrence, into a suffix
automaton of the words. With every word, the automaton knows the longest suffix that it has seen
before: the matching statistic of that place against everything earlier. Where it reaches the
threshold, a window ends that began earlier, and its words are removed.

Null texts count as empty. Rows with the same id count as one document, told apart by the place
of a window only. Rows without an id come after all others. An empty table gives an empty
result. An existing column named like `into` is replaced.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from cumbre.llm import repeats

RESULT = "n_words long, n_removed long, kept string"


class SuffixAutomaton:
    """Recognises all substrings of the symbols added so far."""

    def __init__(self):
        self.next: list[dict] = [{}]
        self.link, self.length = [-1], [0]
        self.last = 0

    def add(self, symbol) -> int:
        """Appends a symbol; returns the length of the longest suffix that occurred before."""
        follow, link, length = self.next, self.link, self.length
        state, new = self.last, len(follow)
        follow.append({}), length.append(length[state] + 1), link.append(0)
        while state >= 0 and symbol not in follow[state]:
            follow[state][symbol] = new
            state = link[state]
        if state >= 0:
            target = follow[state][symbol]
            if length[target] != length[state] + 1:  # its longer strings haven't just occurred: split them off
                split = len(follow)
                follow.append(follow[target].copy()), length.append(length[state] + 1), link.append(link[target])
                link[target] = split
                while state >= 0 and follow[state].get(symbol) == target:
                    follow[state][symbol] = split
                    state = link[state]
                target = split
            link[new] = target
        self.last = new
        return length[link[new]]


def remove_repeated_passages(docs: DataFrame, least: int = 20, id_col: str = "doc_id", text_col: str = "text", into: str = "deduplicated") -> DataFrame:
    """Replaces the text column by a struct `into`: n_words, n_removed and the kept words, joined
    by one space.

    A word goes if it lies in a window of `least` words (5 to 67) that also begins earlier, in a
    document with a smaller id or before it in the same one, judged on the input.
    """
    if not 5 <= least <= 67:
        raise ValueError("least must be from 5 to 67")

    def resolve(texts: list[bytes], ids: np.ndarray) -> np.ndarray:
        seen = SuffixAutomaton()
        masks = np.zeros(len(texts), dtype=np.uint64)
        for i, text in enumerate(texts):
            mask = 0
            for end, word in enumerate(text.split(), 1 - least):
                if seen.add(word) >= least:
                    mask |= 1 << end
            seen.add(i)  # no match goes across the end of a passage
            masks[i] = mask
        return masks

    def finish(units: repeats.Units, doc: int, removed: np.ndarray) -> tuple[int, int, str]:
        a, b = units.first[doc], units.first[doc + 1]
        left = np.flatnonzero(~removed[a:b]) + a
        words = [units.text[x:y] for x, y in zip(units.start[left].tolist(), units.end[left].tolist())]
        return int(b - a), int(b - a - len(left)), b" ".join(words).decode("utf-8", "replace")

    search = repeats.Search(repeats.word_units, window=least, gram=4, within_document=True, resolve=resolve)
    return repeats.remove_repeats(docs, search, finish, RESULT, id_col, text_col, into)
