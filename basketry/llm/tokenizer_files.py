"""Readers of tokenizer files, kept once per Python worker."""

from __future__ import annotations

import json
import re
from functools import lru_cache

import tiktoken

# Words of the byte-level split: English clitics, letters, digits, other signs (each with one blank before), white space.
_SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


# Longer white space than this is cut out of a text before the split, which would run out of stack.
_LONG_SPACE = re.compile(r"(?<![\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000])"
                         r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}+")


def _byte_of_char() -> dict[str, int]:
    """Bytes by the printable character that stands for them in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(rest)}


class ByteLevelEncoder:
    """Token ids of texts, the same for any text as those of the tokenizer that it was read from."""

    def __init__(self, name: str, ranks: dict[bytes, int], added: dict[str, int]):
        self.split = tiktoken.Encoding(name, pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=added)
        self.whole = tiktoken.Encoding(f"{name} unsplit", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        """Ids of `text`, with added tokens recognised in it."""
        ids, at = [], 0
        for run in _LONG_SPACE.finditer(text):
            # White space is one piece, but its last character goes with the word after it.
            end = run.end() - (run.end() < len(text))
            ids += self.split.encode(text[at:run.start()], allowed_special="all")
            ids += self.whole.encode(text[run.start():end], disallowed_special=())
            at = end
        return ids + self.split.encode(text[at:], allowed_special="all")


@lru_cache(maxsize=4)
def byte_level_encoding(path: str) -> ByteLevelEncoder:
    """A byte-level BPE tokenizer JSON file as an encoder that gives the same ids several times faster.

    Only files whose merges are numbered in the order in which they apply can be read
    this way; any other raises an error.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model, added = spec["model"], {t["content"]: t["id"] for t in spec["added_tokens"]}
    split = spec["pre_tokenizer"] or {}
    if (model["type"] != "BPE" or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True)
            or spec["normalizer"]):
        raise ValueError(f"{path} is no plain byte-level BPE tokenizer")
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"{path} doesn't number its merges in the order in which they apply")
    byte = _byte_of_char()
    ranks = {bytes(byte[c] for c in piece): i for piece, i in model["vocab"].items() if piece not in added}
    return ByteLevelEncoder(path, ranks, added)
