"""Encode text as token ids from a ``tokenizers`` file, using the fastest compatible backend."""

import json
import re

import numpy as np
import tiktoken
from tokenizers import Tokenizer

ID_DTYPE = np.dtype("<u4")

# The byte-level pre-tokenizer's split pattern, and the bytes that map to themselves in the vocab.
_BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_LONG_RUN_LENGTH = 50_000
_LONG_RUN_PATTERN = re.compile(
    rf"(?<!\S)\S{{{_LONG_RUN_LENGTH}}}|(?<!\s)\s{{{_LONG_RUN_LENGTH}}}"
)


class Encoder:
    """Produces the same ids as the tokenizer, without truncating or adding special tokens.

    Plain byte-level BPE models use ``tiktoken``, which is about six times as fast. The encoder
    falls back to ``tokenizers`` for other models, for texts that contain a special token, and for
    texts with a run of characters so long that ``tiktoken``'s regex engine could fail.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self.special_tokens = [token["content"] for token in config["added_tokens"]]
        self.faster = (
            _as_tiktoken(config["model"]) if _is_plain_byte_bpe(config) else None
        )

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids for ``text``."""
        if (
            self.faster is None
            or any(token in text for token in self.special_tokens)
            or (len(text) >= _LONG_RUN_LENGTH and _LONG_RUN_PATTERN.search(text))
        ):
            return np.array(
                self.tokenizer.encode(text, add_special_tokens=False).ids, ID_DTYPE
            )
        return self.faster.encode_to_numpy(text, disallowed_special=())


def _is_plain_byte_bpe(config: dict) -> bool:
    """Check for a byte-level BPE that leaves its input unmodified and ranks merges by token id."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        config["normalizer"]
        or model.get("type") != "BPE"
        or any(map(model.get, unsupported_options))
    ):
        return False
    if pre_tokenizer.get("type") != "ByteLevel" or pre_tokenizer["add_prefix_space"]:
        return False
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return pre_tokenizer.get("use_regex", True) and merge_ids == sorted(set(merge_ids))


def _as_tiktoken(model: dict) -> tiktoken.Encoding:
    non_printable_bytes = sorted(set(range(256)).difference(_PRINTABLE_BYTES))
    byte_decoder = dict(enumerate(non_printable_bytes, 256))
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): i
        for token, i in model["vocab"].items()
    }
    return tiktoken.Encoding(
        "byte-level",
        pat_str=_BYTE_LEVEL_SPLIT,
        mergeable_ranks=ranks,
        special_tokens={},
    )
