"""Rule-based quality filter that stops at the first rule a document breaks.

Each rule has a price (time per document) and a yield (documents it rejects). Both are
measured on a sample, and the rules then run in the order of rejections per unit of time among
the documents that the earlier rules leave over. The order changes the cost, never the verdict:
a document is kept if it breaks no rule.

Texts: null counts as empty; an empty text has no words and fails the base rules. Repeated rows
are judged one by one, and all other columns pass through unchanged, but for one named like `into`,
which is replaced. Texts of any length are judged whole. An empty table gives an empty result.
"""

import time
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumbre.llm.text import WHITE_SPACE, bounded_sample, byte_texts

SYMBOLS = b"#*$%&|<>"
UPPER, LOWER, DIGITS = bytes(range(65, 91)), bytes(range(97, 123)), b"0123456789"
_NOT_A_CHARACTER = WHITE_SPACE + bytes(range(0x80, 0xC0))  # white space and UTF-8 continuation bytes

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class TextProfile:
    """Statistics of one text, each computed when first asked for."""

    def __init__(self, text: bytes):
        self.text = text

    def count(self, characters: bytes) -> int:
        return len(self.text) - len(self.text.translate(None, characters))

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.text.translate(None, _NOT_A_CHARACTER))

    @cached_property
    def n_symbols(self) -> int:
        return self.count(SYMBOLS)

    @cached_property
    def lines(self) -> list[bytes]:
        return [x for x in self.text.split(b"\n") if x.strip()]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside three-word windows that occur twice or more in the text."""
        if self.n_words < 4:
            return 0
        seen: dict[bytes, int] = {}
        ids = np.array([seen.setdefault(w, len(seen)) for w in self.words], dtype=np.int64)
        pairs = np.unique(ids[:-1] * len(seen) + ids[1:], return_inverse=True)[1]
        _, window, times = np.unique(pairs[:-1] * len(seen) + ids[2:], return_inverse=True, return_counts=True)
        repeated = times[window] > 1
        covered = np.zeros(len(ids), dtype=bool)
        for k in range(3):
            covered[k : k + len(repeated)] |= repeated
        return int(covered.sum())

    @cached_property
    def n_upper(self) -> int:
        return self.count(UPPER)

    @cached_property
    def n_lower(self) -> int:
        return self.count(LOWER)


#: Name of each rule and the test that rejects a text.
RULES: dict[str, Callable[[TextProfile], bool]] = {
    "symbols": lambda t: 10 * t.n_symbols > t.n_words,
    "duplicate_lines": lambda t: 10 * t.n_dup_lines > 3 * len(t.lines),
    "shouting": lambda t: t.n_upper > t.n_lower,
    "exclamations": lambda t: 5 * t.count(b"!") > t.n_words,
    "digits": lambda t: 3 * t.count(DIGITS) > t.word_chars,
    "word_length": lambda t: not 2 * t.n_words <= t.word_chars <= 15 * t.n_words,
    "few_distinct_words": lambda t: len(set(t.words)) ** 2 < t.n_words,
}


def base_failed(t: TextProfile) -> bool:
    """Too short, or more than half of the words lie in repeated three-word windows."""
    return t.n_words < 50 or 100 * t.n_repeat_words > 50 * t.n_words


def rule_order(sample: DataFrame, text_col: str = "text") -> list[str]:
    """Rules by rejections per second on the sample, each counted on what the earlier ones keep."""
    names = list(RULES)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rejects, seconds = [], []
            for text in byte_texts(batch.column(0)):
                if base_failed(TextProfile(text)):
                    continue
                row, spent = [], []
                for name in names:
                    fresh = TextProfile(text)
                    base_failed(fresh)  # a rule isn't charged for what the base rules have computed
                    began = time.perf_counter()
                    row.append(bool(RULES[name](fresh)))
                    spent.append(time.perf_counter() - began)
                rejects.append(row)
                seconds.append(spent)
            yield pa.record_batch([pa.array(rejects, pa.list_(pa.bool_())), pa.array(seconds, pa.list_(pa.float64()))],
                                  ["rejects", "seconds"])

    rows = sample.select(text_col).mapInArrow(measure, "rejects array<boolean>, seconds array<double>").collect()
    if not rows:
        return names
    rejects, price = np.array([r.rejects for r in rows]), np.array([r.seconds for r in rows]).mean(axis=0) + 1e-9
    order: list[int] = []
    left = np.ones(len(rejects), dtype=bool)
    while len(order) < len(names):
        gain = rejects[left].sum(axis=0) / price
        gain[order] = -1
        # rules that reject nothing more on the sample go last, the cheapest first
        best = int(gain.argmax()) if gain.max() > 0 else min(set(range(len(names))) - set(order), key=price.__getitem__)
        order.append(best)
        left &= ~rejects[:, best]
    return [names[i] for i in order]


def judge_quality(docs: DataFrame, text_col: str = "text", sample_rows: int = 1000, into: str = "quality") -> DataFrame:
    """Adds a struct column `into` with the text's statistics, base_failed and kept.

    At most about `sample_rows` documents are used to order the rules.
    """
    order = rule_order(bounded_sample(docs.select(text_col), sample_rows), text_col)
    fields = [pa.field(n, pa.int64()) for n in STATISTICS] + [pa.field(n, pa.bool_()) for n in ("base_failed", "kept")]

    @F.arrow_udf(", ".join(f"{n} long" for n in STATISTICS) + ", base_failed boolean, kept boolean")
    def judge(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            rows = []
            for text in byte_texts(batch):
                t = TextProfile(text)
                failed = base_failed(t)
                kept = not failed and not any(RULES[name](t) for name in order)
                rows.append([*(getattr(t, n) for n in STATISTICS), failed, kept])
            columns = zip(*rows) if rows else [[] for _ in fields]
            yield pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], fields=fields)

    return docs.withColumn(into, judge.asNondeterministic()(F.col(text_col)))
