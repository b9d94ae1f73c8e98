"""Byte-level BPE from a file of ranks, through the tokenizers library.

The library works on characters, so each of the 256 bytes gets a character of
its own, and the ranked byte strings become a vocabulary of such characters.
Decoding turns ids back into bytes; characters that several tokens share come
out whole, because bytes are joined before they are read as text.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from salesflow.llm.token_cache import TextEncoder, byte_characters

# Splits a text into the pieces that are encoded separately.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte strings and their ranks, which are their ids: a base64 word and a number per line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


@lru_cache(maxsize=4)
def load_tokens(path: str) -> list[bytes]:
    """The bytes of every id, which is all that decoding needs; kept by each Python worker."""
    ranks = read_ranks(path)
    tokens = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


@lru_cache(maxsize=4)
def load_encoder(path: str, pattern: str = PATTERN) -> TextEncoder:
    """The encoder of a rank file, kept by each Python worker.

    A pair merges when its bytes together have a rank, lower ranks first, so
    every way to split a ranked string in two ranked ones is a merge. The
    pattern must begin a new piece at a space behind a non-space.
    """
    ranks = read_ranks(path)
    table = byte_characters()
    name = {token: "".join(table[b] for b in token) for token in ranks}
    merges = [(name[token[:i]], name[token[i:]]) for token in sorted(ranks, key=ranks.get)
              for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
    tokenizer = Tokenizer(models.BPE({name[t]: r for t, r in ranks.items()}, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(pattern), "isolated"),
        pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    return TextEncoder(tokenizer)


def encode(text: Column, ranks: str) -> Column:
    """Ids of whole texts as little-endian 32-bit integers; none for an empty or null text."""
    @F.pandas_udf("binary")
    def ids_of(texts: pd.Series) -> pd.Series:
        return pd.Series([encoded(t, load_encoder(ranks)) for t in texts])

    # Ids that several expressions read are made once; Spark would repeat a deterministic function in each.
    return ids_of.asNondeterministic()(text)


def decode(ids: Column, ranks: str) -> Column:
    """The bytes of encoded texts; `decode(...).cast("string")` reads them as text."""
    @F.pandas_udf("binary")
    def bytes_of(column: pd.Series) -> pd.Series:
        return pd.Series([decoded(x, load_tokens(ranks)) for x in column])

    return bytes_of(ids)


def offsets(ids: Column, ranks: str) -> Column:
    """(start, end) code points of every token; tokens that share a character all cover it."""
    @F.pandas_udf("array<struct<start:int,end:int>>")
    def places(column: pd.Series) -> pd.Series:
        return pd.Series([spans(x, load_tokens(ranks)) for x in column])

    return places(ids)


def encoded(text: str | None, encoder: TextEncoder) -> bytes:
    return encoder.ids(text) if text else b""


def decoded(ids: bytes, tokens: list[bytes]) -> bytes:
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def spans(ids: bytes, tokens: list[bytes]) -> list[dict[str, int]]:
    ends = np.cumsum([len(tokens[i]) for i in np.frombuffer(ids, "<u4").tolist()], dtype=np.int64)
    # Characters begun up to and including each byte; continuation bytes begin none.
    begun = np.cumsum((np.frombuffer(decoded(ids, tokens), np.uint8) & 0xC0) != 0x80)
    starts = np.r_[0, ends[:-1]]
    return [{"start": int(begun[a]) - 1, "end": int(begun[b - 1])} for a, b in zip(starts, ends)]
