"""Byte-level BPE vocabularies, read from the JSON files of the `tokenizers` library."""

import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np

from tallyline.llm.pretokens import character_classes

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_FILE = "byte_bpe_50k.json"
END_OF_TEXT = b"<|endoftext|>"

# Bytes that map to their own code point in a tokenizer file. Others map to U+0100 and up, in order.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes by id, (left, right, result) merges in rank order, and special token ids.

    `classes` holds the `character_classes` used to pre-tokenize text before merging.
    """

    tokens: list[bytes]
    merges: list[tuple[int, int, int]]
    specials: dict[bytes, int]
    classes: np.ndarray


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a local tokenizer file, by default from `TOKENIZER_DIR`. Only the driver needs it."""
    path = path or os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_FILE)
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in _UNSUPPORTED_OPTIONS)
        or any(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    non_printable_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    byte_decoder = {
        0x100 + index: byte for index, byte in enumerate(non_printable_bytes)
    }
    token_to_id = model["vocab"]
    special_tokens = {token["content"].encode(): token["id"] for token in added_tokens}
    id_to_token = {token_id: token for token, token_id in special_tokens.items()}
    for token_str, token_id in token_to_id.items():
        if token_id not in id_to_token:
            id_to_token[token_id] = token_str.translate(byte_decoder).encode("latin-1")
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    return Vocabulary(
        [id_to_token.get(token_id, b"") for token_id in range(max(id_to_token) + 1)],
        [
            (token_to_id[left], token_to_id[right], token_to_id[left + right])
            for left, right in pairs
        ],
        special_tokens,
        character_classes(),
    )
