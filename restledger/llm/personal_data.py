"""Find personal data: exact patterns, and a conditional random field for the rest.

Four kinds are found by rule: e-mail addresses, IPv4 addresses, payment cards
that pass the Luhn check and international phone numbers. A linear-chain
conditional random field adds spans the rules miss, such as a phone number
without its country code. It sees only the shape of each word and of its
neighbours (how many digits, dots, at signs, ...) and is trained on a small
labelled table of lines.

Nearly all words are plain. When the weights prove that no label but "other"
can win at a plain word between plain words, sequences are cut there without
changing the best path, and Viterbi runs in numpy over all remaining stretches
of a batch at once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restledger.llm.words import Words, slices

KINDS = ["email", "ip", "card", "phone"]
# Documents whose lines train the model, and sequences taken from them, at most.
TRAINING_DOCS, TRAINING_LINES = 400, 3_000

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]{2}|[0-9][\x20-][0-9]|[0-9]\.[0-9]")


def luhn(digits: str) -> bool:
    """The check-digit rule of payment card numbers."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            end = found.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


def rule_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind number and end of everything found by rule, in order."""
    spans = [(a, 0, b) for a, b in _emails(text)]
    if _DIGITS.search(text):
        for m in _IP.finditer(text):
            parts = [p.lstrip("0") for p in m.group().split(".")]
            if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
                spans.append((m.start(), 1, m.end()))
        for m in _CARD.finditer(text):
            digits = m.group().replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                spans.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= sum(c.isdigit() for c in m.group()) <= 15:
                spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def turned_down(piece: str) -> bool:
    """Whether a rule has judged ``piece`` and found it no personal data. Bare numbers
    of eight digits or fewer are turned down too: dates and spans of years look so."""
    if _CARD.fullmatch(piece):
        n = sum(c.isdigit() for c in piece)
        return n <= 8 or 14 <= n <= 19
    return bool(_IP.fullmatch(piece) or _PHONE.fullmatch(piece))


# Character classes counted per word, 10 bits each in one integer.
_CLASS = np.zeros(256, np.int64)
for _i, _chars in enumerate(["0123456789", ".", "@", "+", "()-", "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"]):
    _CLASS[[ord(c) for c in _chars]] = 1 << 10 * _i
_DIGIT_STEPS = np.array([1, 2, 4, 5, 9, 13, 20])
N_SHAPES = 8 * 3 * 2 * 2 * 2 * 2
# Words of this many bytes or more are counted one by one, as 10 bits could overflow.
LONG_WORD = 1 << 10


def word_shapes(words: Words) -> np.ndarray:
    """A small number for the shape of each word; 0 or 1 for words without digits,
    at signs, plus signs, brackets, hyphens or inner dots."""
    total = np.concatenate([[0], np.cumsum(_CLASS[words.data])])
    n = total[words.ends] - total[words.starts]
    counts = np.stack([(n >> 10 * i) & 1023 for i in range(6)])
    for w in np.flatnonzero(words.ends - words.starts >= LONG_WORD):
        classes = _CLASS[words.data[words.starts[w] : words.ends[w]]]
        counts[:, w] = [(classes == 1 << 10 * i).sum() for i in range(6)]
    digits, dots, ats, pluses, marks, letters = counts
    shape = np.searchsorted(_DIGIT_STEPS, digits, "right")
    for value, size in ((np.minimum(dots, 5) // 2, 3), (ats > 0, 2), (pluses > 0, 2), (marks > 0, 2), (letters > 0, 2)):
        shape = shape * size + value
    return shape


class Field:
    """A linear-chain conditional random field over word shapes; label 0 is "other"."""

    def __init__(self, own: np.ndarray, before: np.ndarray, after: np.ndarray, moves: np.ndarray):
        self.own, self.before, self.after, self.moves = own, before, after, moves
        # How much any label can gain over "other" from its neighbours' labels.
        gain = (moves[:, 1:] - moves[:, :1]).max(0) + (moves[1:] - moves[:1]).max(1)
        plain = self.own[:2, None, None] + self.before[None, :2, None] + self.after[None, None, :2]
        self.cuts = bool(((plain[..., 1:] + np.maximum(gain, 0)).max(-1) < plain[..., 0]).all())

    def decode(self, shapes: np.ndarray, edge: np.ndarray) -> np.ndarray:
        """The most likely labels of sequences laid end to end (Viterbi)."""
        labels = np.zeros(len(shapes), np.int64)
        if not len(shapes):
            return labels
        live = np.ones(len(shapes), bool)
        if self.cuts:
            odd = shapes > 1
            live = odd | np.roll(odd, 1) | np.roll(odd, -1)
        first = live & (edge | ~np.roll(live, 1))
        first[0] = live[0]
        begin = np.flatnonzero(first)
        if not len(begin):
            return labels
        place = np.flatnonzero(live)
        length = np.diff(np.append(np.searchsorted(place, begin), len(place)))
        order = np.argsort(-length, kind="stable")
        begin, length = begin[order], length[order]
        left = np.where(edge[place], 0, shapes[np.maximum(place - 1, 0)])
        last = np.append(edge[1:], True)[place]
        right = np.where(last, 0, shapes[np.minimum(place + 1, len(shapes) - 1)])
        score = self.own[shapes[place]] + self.before[left] + self.after[right]
        at = np.searchsorted(place, begin)
        # A cut stretch stands between words labelled "other".
        best = score[at] + np.where(edge[begin][:, None], 0, self.moves[0])
        back = []
        for step in range(1, int(length[0])):
            n = int(np.searchsorted(-length, -step, "left"))
            paths = best[:n, :, None] + self.moves
            back.append(paths.argmax(1))
            best[:n] = paths.max(1) + score[at[:n] + step]
        end = begin + length
        closed = (end < len(shapes)) & ~edge[np.minimum(end, len(shapes) - 1)]
        now = (best + np.where(closed[:, None], self.moves[:, 0], 0)).argmax(1)
        for step in range(int(length[0]) - 1, -1, -1):
            n = int(np.searchsorted(-length, -step, "left"))
            labels[begin[:n] + step] = now[:n]
            if step:
                now[:n] = back[step - 1][np.arange(n), now[:n]]
        return labels


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def train(lines: list[tuple[np.ndarray, np.ndarray]], rounds: int = 120, rate: float = 0.3, decay: float = 1e-3) -> Field:
    """Fit a field to ``lines`` (shapes and labels of each word) by maximum likelihood,
    with adaptive gradient steps; forward and backward sums run over all lines at once."""
    k = len(KINDS) + 1
    size = max((len(s) for s, _ in lines), default=1)
    shape, label, mask = (np.zeros((len(lines), size + 2), np.int64) for _ in range(3))
    for i, (s, y) in enumerate(lines):
        shape[i, 1 : len(s) + 1], label[i, 1 : len(s) + 1], mask[i, 1 : len(s) + 1] = s, y, 1
    own, left, right, y, on = shape[:, 1:-1], shape[:, :-2], shape[:, 2:], label[:, 1:-1], mask[:, 1:-1].astype(bool)
    tables = [np.zeros((N_SHAPES, k)) for _ in range(3)] + [np.zeros((k, k))]
    tables[0][:, 0] = 1.0  # a shape never seen is "other"
    past = [np.full_like(t, 1e-6) for t in tables]
    pair = on[:, 1:] & on[:, :-1]
    for _ in range(rounds if lines else 0):
        score = tables[0][own] + tables[1][left] + tables[2][right]
        ahead, behind = score.copy(), np.zeros_like(score)
        for t in range(1, size):
            step = _log_sum(ahead[:, t - 1, :, None] + tables[3], 1) + score[:, t]
            ahead[:, t] = np.where(on[:, t, None], step, ahead[:, t - 1])
        for t in range(size - 2, -1, -1):
            step = _log_sum(tables[3] + (score[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
            behind[:, t] = np.where(on[:, t + 1, None], step, 0)
        total = _log_sum(ahead[:, -1], 1)
        error = np.exp(np.where(on[..., None], ahead + behind - total[:, None, None], -np.inf))
        both = ahead[:, :-1, :, None] + tables[3] + (score + behind)[:, 1:, None, :] - total[:, None, None, None]
        moves = np.exp(np.where(pair[..., None, None], both, -np.inf)).sum((0, 1))
        np.subtract.at(moves, (y[:, :-1][pair], y[:, 1:][pair]), 1)
        error[on, y[on]] -= 1
        slopes = []
        for where in (own, left, right):
            g = np.zeros((N_SHAPES, k))
            np.add.at(g, where[on], error[on])
            slopes.append(g)
        for table, seen, slope in zip(tables, past, [*slopes, moves]):
            slope = slope / len(lines) + decay * table
            seen += slope**2
            table -= rate * slope / np.sqrt(seen)
    return Field(*tables)


def word_labels(words: Words, spans: list[tuple[int, int, int]]) -> np.ndarray:
    """Label of each word from byte spans (start, kind number, end)."""
    labels = np.zeros(len(words.starts), np.int64)
    for start, kind, end in spans:
        labels[np.searchsorted(words.ends, start, "right") : np.searchsorted(words.starts, end, "left")] = kind + 1
    return labels


def local_numbers(text: str, start: int, end: int) -> Iterator[tuple[str, list[tuple[int, int, int]]]]:
    """The words around an international phone number with the number written without
    its country code, in three ways, and the spans in them."""
    area, *rest = re.findall("[0-9]+", text[start:end])[1:] or [""]
    if rest:
        before, after = text[max(start - 60, 0) : start], text[end : end + 60]
        for number in ("-".join([area, *rest]), " ".join([area, *rest]), f"{area} {''.join(rest)}"):
            a, b = len(before), len(before) + len(number)
            line = before + number + after
            yield line, sorted([*(s for s in rule_spans(line) if s[2] <= a or s[0] >= b), (a, 3, b)])


def labelled_lines(docs: DataFrame) -> list[tuple[np.ndarray, np.ndarray]]:
    """Training lines: stretches of words around what the rules find, in at most
    ``TRAINING_DOCS`` documents drawn by a hash of their id and text. Phone numbers
    come once more without their country code."""
    hashed = docs.where(F.col("text").rlike("[0-9@]")).select("text", F.xxhash64("doc_id", "text").alias("h"))
    # The hashes are drawn first, so that only the drawn texts leave their tasks.
    drawn = [r.h for r in hashed.select("h").distinct().orderBy("h").limit(TRAINING_DOCS).collect()]
    texts = hashed.where(F.col("h").isin(drawn)).dropDuplicates(["h"]).select("h", F.substring("text", 1, 100_000).alias("text"))
    lines: list[tuple[np.ndarray, np.ndarray]] = []
    for row in sorted(texts.collect()) if drawn else []:
        found = rule_spans(row["text"])
        local = [x for a, k, b in found if k == 3 for x in local_numbers(row["text"], a, b)]
        for text, spans in [(row["text"], found), *local]:
            words = Words(pa.array([text]))
            shapes, labels = word_shapes(words), word_labels(words, [(len(text[:a].encode()), k, len(text[:b].encode())) for a, k, b in spans])
            for a in range(0, len(shapes), 24):
                if (shapes[a : a + 24] > 1).any() or a == 0:
                    lines.append((shapes[a : a + 24], labels[a : a + 24]))
    return lines[:TRAINING_LINES]


@lru_cache(maxsize=1)
def _digest_of(spans: str) -> str:
    return hashlib.sha256(spans.encode()).hexdigest()


def spans_of(texts: pa.Array, field: Field) -> Iterator[tuple[str, list, list]]:
    """For each text: the text, the rule spans and all spans, as (start, kind, end)."""
    words = Words(texts)
    edge = np.zeros(len(words.starts), bool)
    edge[words.first[:-1][words.counts > 0]] = True
    labels = field.decode(word_shapes(words), edge)
    tagged = np.flatnonzero(labels)
    bounds = np.searchsorted(tagged, words.first)
    for i, text in enumerate(texts):
        text = text.as_py() or ""
        rules = rule_spans(text)
        every = list(rules)
        found = tagged[bounds[i] : bounds[i + 1]]
        if len(found):
            data = text.encode()
            runs = np.split(found, np.flatnonzero((np.diff(found) > 1) | (np.diff(labels[found]) != 0)) + 1)
            for run in runs:
                a, b = words.starts[run[0]] - words.offsets[i], words.ends[run[-1]] - words.offsets[i]
                start = len(data[:a].decode())
                piece = data[a:b].decode()
                start += len(piece) - len(piece.lstrip(".,;:!?\"'<[{"))
                end = start + len(piece.strip(".,;:!?\"'<>[]{}"))
                if start < end and not turned_down(text[start:end]) and not any(s < end and start < e for s, _, e in rules):
                    every.append((start, int(labels[run[0]]) - 1, end))
        yield text, rules, sorted(every)


def joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)


def find_personal_data(docs: DataFrame, field: Field) -> DataFrame:
    """Personal data in every text of ``docs`` (doc_id, text).

    Returns per row doc_id, n_email, n_ip, n_card, n_phone and base_sha256 for
    what the rules find, and spans: those and what ``field`` adds, as
    ``kind:start:end`` in characters. An added span never overlaps a rule's, nor is
    it a number that a rule has turned down, such as one that fails the Luhn check.
    Null and empty texts hold nothing; repeated rows are read each; a null doc_id
    is passed on; other columns are ignored.
    """

    def find(batches):
        for batch in batches:
            for part in slices(batch):
                rows = []
                for _, rules, every in spans_of(part.column("text"), field):
                    kinds = [k for _, k, _ in rules]
                    rows.append((*(kinds.count(k) for k in range(4)), _digest_of(joined(rules)), joined(every)))
                types = [pa.int64()] * 4 + [pa.string()] * 2
                names = ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"]
                yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.int64()), *(pa.array(c, t) for c, t in zip(zip(*rows), types))], names)

    schema = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
    return docs.select("doc_id", "text").mapInArrow(find, schema)


def hide_personal_data(docs: DataFrame, field: Field) -> DataFrame:
    """``docs`` with every span in text replaced by its kind in brackets."""
    column = docs.columns.index("text")

    def hide(batches):
        for batch in batches:
            for part in slices(batch):
                texts = []
                for (text, _, every), was in zip(spans_of(part.column("text"), field), part.column("text")):
                    out, at = [], 0
                    for a, k, b in every:
                        if a >= at:
                            out += [text[at:a], f"[{KINDS[k]}]"]
                        at = max(at, b)
                    texts.append("".join([*out, text[at:]]) if was.is_valid else None)
                yield part.set_column(column, "text", pa.array(texts, pa.string()))

    return docs.mapInArrow(hide, docs.schema)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return find_personal_data(docs, train(labelled_lines(docs)))
