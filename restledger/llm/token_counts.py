"""Exact token counts at every prefix of a text.

``token_counts`` walks each text once and keeps, for every prefix length in
characters, how many tokens that prefix has on its own. The table answers
"how many tokens is this?", "does it fit?" and "where must it be cut?"
without encoding again.

Byte-pair encoding has a property that makes this a dynamic programme: the
encoding of a prefix is the encoding of a shorter prefix plus one last token,
and exactly one vocabulary entry ending there may follow the shorter prefix's
last token. So ``count[i] = count[i - len(last)] + 1``, in time linear in the
text. Words repeat, so each worker keeps the finished rows of short words.
"""

from __future__ import annotations

from array import array
from functools import lru_cache
from operator import sub

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from restledger.llm.tokens import SPLIT, default_tokenizer, encoder

_SPLIT = regex.compile(SPLIT)
# Between two words: one single space. Encodings never join across it.
_GAP = regex.compile(r"(?<=\S) (?=\S)")
_LOOSE = regex.compile(r"\s (?:\s|$)")
# Finished words and prefixes kept per worker, and the longest of them.
KEPT_WORDS, KEPT_STEPS, KEPT_CHARS = 600_000, 800_000, 48


class PrefixCounter:
    """Token counts of every prefix of a text, for a byte-level BPE file."""

    def __init__(self, path: str):
        self.encoder = encoder(path)
        if self.encoder.fast is None:
            raise ValueError(f"{path} is not plain byte-level BPE")
        core = self.encoder.fast._core_bpe
        self.single = lru_cache(maxsize=200_000)(lambda b: tuple(core.encode_single_piece(b)))
        self.ranks = self.encoder.fast._mergeable_ranks
        self.longest = max(map(len, self.ranks))
        self.tails = {t[-k:] for t in self.ranks for k in range(1, len(t) + 1)}
        self.kept: dict[str, bytes] = {}
        self.steps: dict[bytes, tuple[int, bytes]] = {}

    def _follows(self, before: bytes, token: bytes) -> bool:
        """Whether BPE leaves ``before`` and ``token`` side by side."""
        if not before:
            return len(self.single(token)) == 1
        return self.single(before + token) == (self.ranks[before], self.ranks[token])

    def _step(self, data: bytes, end: int) -> tuple[int, bytes]:
        """Count and last token of ``data[:end]``, from those of shorter prefixes."""
        for size in range(1, min(end, self.longest) + 1):
            token = data[end - size : end]
            if token not in self.tails:  # no entry ends this way
                break
            if token in self.ranks:
                count, last = self.steps[data[: end - size]] if size < end else (0, b"")
                if self._follows(last, token):
                    return count + 1, token
        raise ValueError("the vocabulary lacks single bytes")

    def piece(self, text: str) -> list[int]:
        """Counts of every character prefix of one undivided piece."""
        data = text.encode()
        if len(data) > KEPT_CHARS:
            return self._long_piece(data)
        steps, out = self.steps, []
        if len(steps) > KEPT_STEPS:
            steps.clear()
        for end in range(1, len(data) + 1):
            head = data[:end]
            step = steps.get(head)
            if step is None:
                step = steps[head] = self._step(data, end)
            if end == len(data) or data[end] & 0xC0 != 0x80:
                out.append(step[0])
        return out

    def _long_piece(self, data: bytes) -> list[int]:
        """The same for a long piece, whose prefixes are not worth keeping."""
        last, count = [b""], [0]
        for end in range(1, len(data) + 1):
            for size in range(1, min(end, self.longest) + 1):
                token = data[end - size : end]
                if token in self.ranks and self._follows(last[end - size], token):
                    last.append(token)
                    count.append(count[end - size] + 1)
                    break
        return [count[i] for i in range(1, len(data)) if data[i] & 0xC0 != 0x80] + [count[-1]]

    def _plain(self, text: str) -> list[int]:
        """Counts of every prefix of a text without special strings."""
        parts = _SPLIT.findall(text)
        if len(parts) == 1 and text[0] != "'":
            return self.piece(text)
        out: list[int] = []
        base = before = 0
        previous = ""
        for part in parts:
            counts = self.piece(part)
            whole = counts[-1]
            if previous.isspace() and part[0].isspace():
                # Up to here the white space is still one undivided run.
                counts[0] = self.piece(previous + part[0])[-1] - (base - before)
            if part in ("'re", "'ve", "'ll"):
                counts[1] = 2  # an apostrophe and a letter, until the suffix is complete
            out += [base + c for c in counts]
            before, base, previous = base, base + whole, part
        return out

    def word(self, text: str) -> bytes:
        """Changes of the count from one prefix to the next, as 32-bit integers."""
        counts = self._special(text) if any(s in text for s in self.encoder.special) else self._plain(text)
        return array("i", map(sub, counts, [0, *counts])).tobytes()

    def _special(self, text: str) -> list[int]:
        """Counts for a text that holds special strings: before one is complete, its
        characters are ordinary text that may join what stands before them."""
        mark = regex.compile("|".join(regex.escape(s) for s in sorted(self.encoder.special, key=len, reverse=True)))
        out: list[int] = []
        base = at = 0
        for m in mark.finditer(text):
            head = text[at : m.end()]
            counts = self._plain(head)[:-1]
            out += [base + c for c in counts]
            base += (self._plain(text[at : m.start()]) or [0])[-1] + 1
            out.append(base)
            at = m.end()
        return out + [base + c for c in self._plain(text[at:])]

    def prefixes(self, text: str | None) -> np.ndarray:
        """``prefixes(t)[i]`` is the exact number of tokens of ``t[:i]``."""
        if not text:
            return np.zeros(1, np.int64)
        words = _GAP.split(text) if _LOOSE.search(text) else text.split(" ")
        rows, kept = [self.word(words[0])], self.kept
        for w in words[1:]:
            row = kept.get(w)
            if row is None:
                row = self.word(" " + w)
                if len(w) <= KEPT_CHARS and len(kept) < KEPT_WORDS:
                    kept[w] = row
            rows.append(row)
        return np.concatenate([[0], np.cumsum(np.frombuffer(b"".join(rows), np.int32), dtype=np.int64)])


@lru_cache(maxsize=2)
def prefix_counter(path: str) -> PrefixCounter:
    return PrefixCounter(path)


def longest_prefix(counts: np.ndarray, budget: int) -> int:
    """Length of the longest prefix that has at most ``budget`` tokens."""
    return int(np.flatnonzero(counts <= budget)[-1])


def token_counts(docs: DataFrame, tokenizer: str | None = None, limit: int = 1024, keep_table: bool = False) -> DataFrame:
    """Token counts of every text in ``docs`` (doc_id, text).

    Returns per row doc_id, n_bytes, n_tokens, over_limit (more than ``limit``
    tokens), limit_chars (characters of the longest prefix within the limit)
    and, with ``keep_table``, prefix_tokens: the count at every prefix. A null
    text is empty and has no tokens; repeated rows are counted each; a null
    doc_id is passed on; other columns of ``docs`` are ignored.
    """
    path = tokenizer or default_tokenizer()
    schema = "doc_id long, n_bytes long, n_tokens long, over_limit boolean, limit_chars long"

    def count(batches):
        counter = prefix_counter(path)
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                text = text.as_py() or ""
                table = counter.prefixes(text)
                n = int(table[-1])
                cut = len(text) if n <= limit and table.max() <= limit else longest_prefix(table, limit)
                rows.append((len(text.encode()), n, n > limit, cut, table[1:] if keep_table else None))
            columns = list(zip(*rows)) or [()] * 5
            arrays = [batch.column("doc_id").cast(pa.int64()), *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.bool_(), pa.int64())))]
            names = ["doc_id", "n_bytes", "n_tokens", "over_limit", "limit_chars"]
            if keep_table:
                arrays.append(pa.array(columns[4], pa.list_(pa.int64())))
                names.append("prefix_tokens")
            yield pa.RecordBatch.from_arrays(arrays, names)

    return docs.select("doc_id", "text").mapInArrow(count, schema + ", prefix_tokens array<long>" * keep_table)


def document_token_counts(spark, folder: str) -> DataFrame:
    """Exact token counts of every document, and where 1,024 tokens end."""
    return token_counts(spark.read.parquet(f"{folder}/documents.parquet"))
