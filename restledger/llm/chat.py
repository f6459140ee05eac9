"""Chat turns as training text with a loss mask.

Each turn becomes ``<|im_start|>role\\n``, its text and ``<|im_end|>\\n``. Texts
and roles cannot forge those marks: a backslash is doubled and ``<|`` is
written ``<\\|``, which reading undoes. Whole batches are laid out in numpy:
the length of every segment, where each one goes, and one copy per kind of
segment into a single buffer.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

START, END = b"<|im_start|>", b"<|im_end|>\n"
# A conversation longer than this is written in several parts.
PART_BYTES = 8_000_000

FORMATTED = "conv_id long, part int, n_turns long, formatted string, loss_starts array<long>, loss_ends array<long>"


def escape(texts: pa.Array, one_line: bool = False) -> pa.Array:
    texts = pc.replace_substring(texts.cast(pa.large_string()).fill_null(""), "\\", "\\\\")
    texts = pc.replace_substring(texts, "<|", "<\\|")
    return pc.replace_substring(texts, "\n", "\\n") if one_line else texts


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text)


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts end to end, and their lengths."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], np.diff(offsets)


def lay_out(roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The formatted bytes of all turns, each turn's begin (and the end), and the
    begin and end of each turn's text."""
    (role, role_len), (text, text_len) = _bytes(escape(roles, True)), _bytes(escape(texts))
    n = len(roles)
    lengths = np.stack([np.full(n, len(START)), role_len, np.ones(n, np.int64), text_len, np.full(n, len(END))], axis=1)
    begins = np.concatenate([[0], np.cumsum(lengths.ravel())])
    out = np.empty(begins[-1], np.uint8)
    at = begins[:-1].reshape(n, 5)
    for column, fixed in ((0, START), (2, b"\n"), (4, END)):
        out[at[:, column, None] + np.arange(len(fixed))] = np.frombuffer(fixed, np.uint8)
    for column, source, size in ((1, role, role_len), (3, text, text_len)):
        shift = at[:, column] - (np.cumsum(size) - size)
        out[np.repeat(shift, size) + np.arange(len(source))] = source
    return out, np.append(at[:, 0], begins[-1]), at[:, 3], at[:, 4]


def _conversations(rows: pa.RecordBatch, parts: dict) -> pa.RecordBatch:
    """Format sorted rows; ``parts`` remembers how often the last one was begun."""
    ids = rows.column("conv_id")
    known = ids.fill_null(0).to_numpy(zero_copy_only=False)
    missing = ids.is_null().to_numpy(zero_copy_only=False)
    first = np.flatnonzero(np.concatenate([[True], (known[1:] != known[:-1]) | (missing[1:] != missing[:-1])]))
    stop = np.append(first[1:], len(rows))
    data, turn, text_begin, text_end = lay_out(rows.column("role"), rows.column("text"))
    spoken = np.flatnonzero(pc.equal(rows.column("role"), "assistant").fill_null(False).to_numpy(zero_copy_only=False))
    owner = np.searchsorted(first, spoken, "right") - 1
    lists = np.searchsorted(owner, np.arange(len(first) + 1)).astype(np.int32)
    offsets = np.append(turn[first], turn[-1]).astype(np.int32)
    names = ids.take(pa.array(first))
    number = [parts.pop(c, 0) if i == 0 else 0 for i, c in enumerate(names.to_pylist())]
    parts.clear()
    parts[names[-1].as_py()] = number[-1] + 1
    return pa.RecordBatch.from_arrays(
        [
            names,
            pa.array(number, pa.int32()),
            pa.array(stop - first, pa.int64()),
            pa.StringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(data)),
            pa.ListArray.from_arrays(lists, pa.array(text_begin[spoken] - turn[first][owner], pa.int64())),
            pa.ListArray.from_arrays(lists, pa.array(text_end[spoken] - turn[first][owner], pa.int64())),
        ],
        ["conv_id", "part", "n_turns", "formatted", "loss_starts", "loss_ends"],
    )


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, parts = None, {}
    for batch in batches:
        table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
        rows = table.to_batches()[0] if table.num_rows else None
        if rows is None:
            continue
        # The last conversation may go on in the next batch.
        last = rows.column("conv_id")[-1].as_py()
        same = pc.is_null(rows.column("conv_id")) if last is None else pc.equal(rows.column("conv_id"), last).fill_null(False)
        begin = len(rows) - pc.sum(same).as_py()
        held = rows.slice(begin)
        if begin:
            yield _conversations(rows.slice(0, begin), parts)
        if held.nbytes > PART_BYTES:
            yield _conversations(held, parts)
            held = None
    if held is not None:
        yield _conversations(held, parts)


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format ``turns`` (conv_id, turn, role, text), one row per conversation.

    Returns conv_id, part (0, but for conversations of many megabytes, whose
    parts follow each other), n_turns, formatted, and the bytes of ``formatted``
    that count for the loss: what assistants say. Turns with equal numbers
    follow role and text; repeated rows are repeated turns; null texts and roles
    are empty; rows without conv_id form one conversation. Other columns are
    ignored.
    """
    ordered = turns.select(turns["conv_id"].cast("long"), "turn", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(_format, FORMATTED)


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Role and text of every turn of a formatted conversation."""
    start, end = START.decode(), END.decode()
    at = 0
    while at < len(formatted):
        line = formatted.index("\n", at)
        stop = formatted.index(end, line)
        yield unescape(formatted[at + len(start) : line]), unescape(formatted[line + 1 : stop])
        at = stop + len(end)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: one row each, with SHA-256 digests of all
    turns and of the text under the loss mask. ``formatted`` must come straight
    from ``format_conversations``, whose rows hold a conversation's parts in order."""

    def digest(batches):
        current, state = object(), None

        def done():
            name, turns, every, n_loss, loss, chars = state
            row = [name, turns, every.hexdigest(), n_loss, loss.hexdigest(), chars]
            types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names)

        for batch in batches:
            done_rows = []
            for row in batch.to_pylist():
                if state is None or row["part"] == 0 or row["conv_id"] != current:
                    if state is not None:
                        done_rows.append(done())
                    current = row["conv_id"]
                    state = [current, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in read_turns(row["formatted"]):
                    state[1] += 1
                    state[2].update(f"{role}\n{text}\n".encode())
                data = row["formatted"].encode()
                for a, b in zip(row["loss_starts"], row["loss_ends"]):
                    said = unescape(data[a:b].decode())
                    state[3] += len(said)
                    state[4].update(said.encode())
                state[5] += len(row["formatted"])
            yield from done_rows
        if state is not None:
            yield done()

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.mapInArrow(digest, schema)
