"""Locate tokenizer files, broadcast them and load them on the executors."""

import hashlib
import os
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from roadledger.llm.arrays import counts_to_offsets
from roadledger.llm.fragments import (
    TOKEN_ID,
    Encode,
    FragmentCache,
    make_concatenating_encoder,
)

_TEXTS_PER_CALL = 1024


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"pass the folder that holds {name}, or set TOKENIZER_DIR")
    return str(Path(directory) / name)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file, versioned by content hash and broadcast so that executors need no local copy."""

    version: str
    content: Broadcast

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Vocabulary":
        content = Path(path).read_bytes()
        version = f"{Path(path).stem}@{hashlib.sha256(content).hexdigest()[:12]}"
        return cls(version, spark.sparkContext.broadcast(content))


@lru_cache(maxsize=1)
def json_encoder(content: bytes) -> Encode:
    """Build an encoder from a ``tokenizers`` JSON file, cached across tasks on the same worker.

    No special tokens are added, and special-token strings in the input are encoded as ordinary text.
    """
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        token_ids = []
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = [
                text.decode(errors="replace")
                for text in texts[start : start + _TEXTS_PER_CALL]
            ]
            token_ids += [
                encoding.ids
                for encoding in tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
        return np.fromiter(chain.from_iterable(token_ids), TOKEN_ID), counts_to_offsets(
            [len(ids) for ids in token_ids]
        )

    if not _only_splits_by_pattern(tokenizer):
        return encode
    # A byte-level token string has one character per byte.
    token_lengths = np.array(
        [
            len(tokenizer.id_to_token(token_id) or "")
            for token_id in range(tokenizer.get_vocab_size())
        ]
    )
    return FragmentCache(make_concatenating_encoder(encode, token_lengths)).encode


def _only_splits_by_pattern(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
