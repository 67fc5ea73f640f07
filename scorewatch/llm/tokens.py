"""Encode text to token IDs using the vocabulary in a ``tokenizers`` file."""

import json
import os
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

DEFAULT_FILE = "byte_bpe_50k.json"
# Split pattern used by the byte-level pre-tokenizer.
_PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Matches characters outside long-stable Unicode blocks (European scripts, punctuation, kana, common Han and Hangul).
_FAST_PATH_UNSAFE_CHARS = re.compile(r"[^\x00-ԯḀ-⁯€　-ヿ一-龥가-힣]")
# Above this many characters, a single whitespace run could overflow tiktoken's stack.
_FAST_PATH_LIMIT = 500_000


def _byte_ranks(definition: dict) -> dict[bytes, int] | None:
    """Map token bytes to ranks. Return None unless the model is a plain byte-level BPE with IDs in merge order."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    is_plain_bpe = (
        (model["type"], pre_tokenizer.get("type"), pre_tokenizer.get("use_regex"))
        == ("BPE", "ByteLevel", True)
        and not (definition["normalizer"] or pre_tokenizer["add_prefix_space"])
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
    )
    if not is_plain_bpe:
        return None
    merge_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    if merge_ids != list(range(256, 256 + len(merge_ids))):
        return None
    # Visible bytes are stored as their Latin-1 character; the rest are mapped to code points starting at 256.
    remapped_bytes = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    byte_decoder = {256 + i: byte for i, byte in enumerate(remapped_bytes)}
    tokens = (
        (token, rank)
        for token, rank in model["vocab"].items()
        if rank < 256 + len(merge_ids)
    )
    return {
        token.translate(byte_decoder).encode("latin-1"): rank for token, rank in tokens
    }


class Encoder:
    """Encode text to the same IDs as ``tokenizers``, without adding special tokens.

    A plain byte-level vocabulary is also loaded into tiktoken, which applies the same merges five times faster. This
    fast path is used only where the results must match: texts with no added tokens or recent Unicode characters.
    """

    def __init__(self, definition: str):
        config = json.loads(definition)
        self._exact = Tokenizer.from_str(definition)
        self._exact.no_truncation()
        self._exact.no_padding()
        self._added = [token["content"] for token in config["added_tokens"]]
        ranks = _byte_ranks(config)
        self._fast = ranks and tiktoken.Encoding(
            "", pat_str=_PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def __call__(self, text: str) -> np.ndarray:
        needs_fallback = (
            len(text) > _FAST_PATH_LIMIT
            or _FAST_PATH_UNSAFE_CHARS.search(text)
            or any(token in text for token in self._added)
        )
        if self._fast and not needs_fallback:
            return self._fast.encode_to_numpy(text, disallowed_special=())
        return np.array(
            self._exact.encode(text, add_special_tokens=False).ids, np.uint32
        )


def shared_encoder(
    spark: SparkSession, path: str | None = None
) -> Callable[[], Encoder]:
    """Return a getter for the worker's cached ``Encoder``. The definition is broadcast, so executors need no file.

    ``path`` defaults to ``byte_bpe_50k.json`` in the ``TOKENIZER_DIR`` directory.
    """
    tokenizer_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    )
    broadcast = spark.sparkContext.broadcast(
        {"definition": tokenizer_path.read_text("utf-8")}
    )

    def get_encoder() -> Encoder:
        worker_cache = broadcast.value
        if "encoder" not in worker_cache:
            worker_cache["encoder"] = Encoder(worker_cache["definition"])
        return worker_cache["encoder"]

    return get_encoder
