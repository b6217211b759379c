"""Vocabulary files of public tokenizers, read once and shared with the tasks.

A vocabulary is bounded (tens of thousands of entries, a few megabytes), so its
text is broadcast; tasks need no copy of the file.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

from pyspark.sql import SparkSession

# How byte-level vocabularies split text before merging bytes.
BYTE_LEVEL_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                      r"|\s+(?!\S)|\s+")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of vocabulary file ``name`` in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def share_vocabulary(spark: SparkSession, path: str):
    """Broadcast of the file's text."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


@lru_cache(maxsize=1)
def byte_characters() -> dict[int, str]:
    """The character a byte-level vocabulary writes for each byte.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = (b for b in range(256) if b not in visible)
    return {b: chr(b) for b in visible} | {b: chr(0x100 + i) for i, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def byte_level_encoder(vocabulary: str):
    """Function giving the ids of a text under a byte-level vocabulary file's text.

    The merges must rank tokens in id order, as such files do.  Strings of the
    added tokens inside a text become those tokens.
    """
    import tiktoken

    spec = json.loads(vocabulary)
    byte_of = {c: b for b, c in byte_characters().items()}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items()
             if token not in special}
    merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
    ids = [spec["model"]["vocab"][a + b] for a, b in merges]
    if ids != sorted(ids):
        raise ValueError("the vocabulary's merges are not in id order")
    encoding = tiktoken.Encoding("shared", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks,
                                 special_tokens=special)

    def encode(text: str) -> list[int]:
        if any(s in text for s in special):
            return encoding.encode(text, allowed_special="all")
        return encoding.encode_ordinary(text)

    return encode
