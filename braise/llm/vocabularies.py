"""Public tokenizer files, loaded once per Python worker from their bytes.

The driver reads a file and ships its bytes with the task, so executors need
no copy of it.
"""

from __future__ import annotations

import base64
import json
import os
from functools import lru_cache
from pathlib import Path

import sentencepiece
import tiktoken

#: How byte-level BPE splits a text before it merges bytes.  Possessive, so a long run is scanned once.
SPLIT_PATTERN = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


def read_vocabulary(name: str, folder: str | None = None) -> bytes:
    """The bytes of tokenizer file ``name`` in ``folder``, by default the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def parse_ranks(vocabulary: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks, from lines of base64 and rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else the next from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=2)
def byte_level_encoding(tokenizer_json: bytes) -> tiktoken.Encoding:
    """An encoder for a byte-level BPE tokenizer file whose ids follow the order of its merges.

    Special strings inside a text become their own ids, which is how the
    file's own library treats them by default.
    """
    spec = json.loads(tokenizer_json)
    if spec["model"]["type"] != "BPE" or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["normalizer"]:
        raise ValueError("the tokenizer file is not plain byte-level BPE")
    letters = byte_letters()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    vocab = spec["model"]["vocab"]
    merged = [vocab["".join(m.split(" ") if isinstance(m, str) else m)] for m in spec["model"]["merges"]]
    if any(a >= b for a, b in zip(merged, merged[1:])):
        raise ValueError("the tokenizer's ids do not follow its merges")
    ranks = {bytes(letters[c] for c in token): i for token, i in vocab.items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def sentence_pieces(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)
