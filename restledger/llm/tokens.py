"""Token ids of whole texts, fast enough to run over a corpus.

A vocabulary file (``.json`` of the tokenizers library) is loaded once per
Python worker. When it is plain byte-level BPE whose ids follow the merge
order, texts are encoded by tiktoken built from that same file, about five
times as fast and with the same ids; any other file, and any text tiktoken's
splitter refuses (a white-space run of a million characters), goes to the
tokenizers library itself. Special strings inside a text become their
special id, the tokenizers library's default.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# The split pattern of byte-level BPE vocabularies of this family.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_chars() -> dict[str, int]:
    """The printable stand-ins byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def default_tokenizer() -> str:
    """The 50k byte-level vocabulary in the folder TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Encoder:
    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.fast = self._fast(spec)
        self.size = self.library.get_vocab_size(with_added_tokens=True)

    def _fast(self, spec: dict) -> tiktoken.Encoding | None:
        model, split = spec["model"], spec.get("pre_tokenizer") or {}
        plain = (
            model.get("type") == "BPE"
            and not model.get("dropout")
            and spec.get("normalizer") is None
            and split.get("type") == "ByteLevel"
            and split.get("use_regex", True)
            and not split.get("add_prefix_space")
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec.get("added_tokens", []))
        )
        if not plain:
            return None
        chars = byte_chars()
        ranks = {}
        for token, i in model["vocab"].items():
            if token not in self.special:
                if any(c not in chars for c in token):
                    return None
                ranks[bytes(chars[c] for c in token)] = i
        merged = [m if isinstance(m, str) else "".join(m) for m in model["merges"]]
        order = [model["vocab"][m.replace(" ", "")] for m in merged]
        if order != sorted(order):
            return None
        return tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=self.special)

    def ids(self, text: str | None) -> np.ndarray:
        """Ids of a whole text as unsigned 32-bit integers; null counts as empty."""
        if not text:
            return np.zeros(0, np.uint32)
        if self.fast is not None:
            try:
                return self.fast.encode_to_numpy(text, allowed_special="all", disallowed_special=()).astype(np.uint32)
            except ValueError:  # the splitter ran out of stack on a very long run
                pass
        return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    return Encoder(path)
