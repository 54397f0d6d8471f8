"""Byte-level BPE token ids of whole texts from a public ``tokenizers`` vocabulary file."""

from __future__ import annotations

import json
import re

import numpy as np
import tiktoken

#: How the vocabulary's byte-level model splits text before merging (possessive, so linear in the text).
SPLIT = (r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s""")

_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: White space that is too long for the model's own search. Its last character belongs to what follows.
LONG_SPACE = re.compile(rf"(?<![{_SPACE}])[{_SPACE}]{{9999,}}+(?=[^{_SPACE}])")


def read_vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Token bytes with their ids, and special tokens, from a byte-level BPE JSON file."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    # Printable bytes stand for themselves in the file, the others for the code points from 256 on.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in model.get("added_tokens", [])}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
    return ranks, special


class Encoder:
    """Encodes texts as the vocabulary's own library does: special tokens written in a text get their ids."""

    def __init__(self, ranks: dict[bytes, int], special: dict[str, int]) -> None:
        self.model = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")

    def ids(self, text: str | None, end: int) -> np.ndarray:
        """Ids of ``text`` (null: none) followed by the id ``end``."""
        text = text or ""
        cuts = [m.end() - 1 for m in LONG_SPACE.finditer(text)] if len(text) > 9999 else []
        found = []
        for a, b in zip([0, *cuts], [*cuts, len(text)]):
            part = text[a:b] if cuts else text
            found += self.model.encode(part, allowed_special="all") if self.special.search(part) else self.model.encode_ordinary(part)
        found.append(end)
        return np.array(found, np.uint32)
