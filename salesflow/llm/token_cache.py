"""Token ids of whole texts from the remembered ids of their words.

A tokenizer spends most of its time on words that it has met before. Where a
text may be cut without changing its ids, the ids of each word are kept as
bytes, and a text's ids are those of its words joined. Each Python worker
keeps its own bounded store.
"""

from __future__ import annotations

import re
import struct
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

# Words that one worker remembers before it starts afresh, and the longest of them; others are encoded each time.
REMEMBERED = 500_000
LONGEST = 64

# A space after white space belongs to the run before it.
UNSAFE = re.compile(r"^ |\s ")
SAFE_SPACE = re.compile(r"(?<=\S) ")
# One or two line feeds between other characters are encoded one by one; longer runs are not.
SAFE_BREAK = re.compile(r"(?<=\S)(\n\n?)(?=\S)")

# Latin letters, then ASCII marks but no apostrophe: split patterns cut such a word between the two and nowhere else.
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


def byte_characters() -> list[str]:
    """The character of each byte: itself where Latin-1 shows one, else the next from code point 256 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(rest)) for b in range(256)]


def packed(ids: list[int]) -> bytes:
    """Ids as four little-endian bytes each."""
    return struct.pack(f"<{len(ids)}I", *ids)


class WordIds(dict):
    """Word -> its ids as bytes, each word with `before` in front of it.

    The tokenizer spends more time on preparing a word than on its ids, so
    plain words go straight to its model.
    """

    def __init__(self, tokenizer: Tokenizer, before: str = ""):
        super().__init__()
        self.encode = lambda text: packed(tokenizer.encode(text, add_special_tokens=False).ids)
        self.marks = lru_cache(maxsize=10_000)(self.encode)
        self.model, self.before = tokenizer.model, before
        table = byte_characters()
        self.lead = "".join(table[b] for b in before.encode())
        self.lowers = tokenizer.normalizer is not None and tokenizer.normalizer.normalize_str("A") == "a"
        self.names = {i: "".join(table[b] for b in chr(i).encode()) for i in range(0x80, 0x100)}

    def __missing__(self, word: str) -> bytes:
        plain = PLAIN.fullmatch(word)
        if plain:
            letters, marks = plain.groups()
            name = letters.lower() if self.lowers else letters
            name = name if name.isascii() else name.translate(self.names)
            ids = packed([token.id for token in self.model.tokenize(self.lead + name)])
            if marks:
                ids += self.marks(marks)
        else:
            ids = self.encode(self.before + word)
        if len(word) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = ids
        return ids


class TextEncoder:
    """Encodes texts with a byte-level tokenizer, whose words keep the space before them."""

    def __init__(self, tokenizer: Tokenizer):
        self.first, self.after_space = WordIds(tokenizer), WordIds(tokenizer, " ")

    def ids(self, text: str) -> bytes:
        """The ids of `text`, each as four little-endian bytes."""
        lines = SAFE_BREAK.split(text)
        ids = [self.line(lines[0])]
        for breaks, line in zip(lines[1::2], lines[2::2]):
            ids += [self.first["\n"] * len(breaks), self.line(line)]
        return b"".join(ids)

    def line(self, text: str) -> bytes:
        first, *words = SAFE_SPACE.split(text) if UNSAFE.search(text) else text.split(" ")
        return self.first[first] + b"".join(map(self.after_space.__getitem__, words))


class WordEncoder:
    """Encodes texts with a byte-level tokenizer that drops white space between words."""

    def __init__(self, tokenizer: Tokenizer):
        self.words = WordIds(tokenizer)

    def ids(self, text: str) -> bytes:
        """The ids of `text`, each as four little-endian bytes."""
        return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=4)
def load_encoder(path: str) -> TextEncoder | WordEncoder:
    """The encoder of a tokenizer file, kept by each Python worker; strings of special tokens are ordinary text."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    # Only a tokenizer that sees white space encodes it.
    return TextEncoder(tokenizer) if tokenizer.encode(" ", add_special_tokens=False).ids else WordEncoder(tokenizer)


def narrow(ids: bytes) -> bytes:
    """Ids of four bytes each, as two bytes where all fit, after a byte with the width."""
    wide = np.frombuffer(ids, "<u4")
    return b"\x02" + wide.astype("<u2").tobytes() if wide.max(initial=0) < 65536 else b"\x04" + ids


def widen(ids: bytes) -> np.ndarray:
    return np.frombuffer(ids, f"<u{ids[0]}", offset=1).astype("<u4")
