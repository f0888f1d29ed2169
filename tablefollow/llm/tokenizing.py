"""Encode text as token ids using a ``tokenizers`` definition file.

Plain byte-level BPE tokenizers run on ``tiktoken``, which applies the same merges several times
faster. Other tokenizers, and any text on which the libraries could disagree, fall back to
``tokenizers``.
"""

import json
import os
import re
from collections.abc import Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

# The regex a byte-level tokenizer uses to split text before applying BPE merges.
_PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Characters so new that the libraries' Unicode tables may differ, and runs too long for tiktoken.
_FALLBACK_PATTERNS = (
    r"[^\p{L}\p{M}\p{N}\p{P}\p{S}\p{Z}\p{Cc}\p{Cf}]",
    r"\S{500}|[\s\v\x85\p{Z}]{500}",
)
_SENTENCE_END = re.compile(r"""[.!?。！？]["')\]”]*$|\n""")


def default_tokenizer_file() -> str:
    """Return the path of the byte-level BPE tokenizer file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def load_vocabulary(tokenizer_file: str) -> tuple:
    """Load the :class:`Encoder` arguments as plain values to broadcast (a few megabytes)."""
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(definition)
    config = json.loads(definition)
    texts = (tokenizer.decode([token]) for token in range(tokenizer.get_vocab_size()))
    ends_sentence = np.array([bool(_SENTENCE_END.search(text)) for text in texts])
    added_tokens = [token["content"] for token in config["added_tokens"]]
    return definition, _extract_bpe_ranks(config), added_tokens, ends_sentence


class Encoder:
    """Tokenizes texts without adding special tokens. ``ends_sentence`` is indexed by token id."""

    def __init__(
        self,
        definition: str,
        ranks: dict[bytes, int] | None,
        added: list[str],
        ends_sentence: np.ndarray,
    ):
        self.ends_sentence = ends_sentence
        self._delicate = "|".join(
            [*_FALLBACK_PATTERNS, *(rf"\Q{token}\E" for token in added)]
        )
        self._general = cache(lambda: Tokenizer.from_str(definition))
        self._fast = ranks and tiktoken.Encoding(
            "byte-level",
            pat_str=_PRETOKENIZER_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text. Texts must not be null."""
        fallback_mask = pc.match_substring_regex(texts, self._delicate).to_pylist()
        for text, needs_fallback in zip(texts, fallback_mask, strict=True):
            if self._fast and not needs_fallback:
                yield self._fast.encode_to_numpy(text.as_py(), disallowed_special=())
            else:
                encoded = self._general().encode(text.as_py(), add_special_tokens=False)
                yield np.array(encoded.ids, np.uint32)


def _extract_bpe_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for a plain byte-level BPE in merge order; otherwise return None."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(config[step] for step in ("normalizer", "truncation", "padding"))
        or any(model.get(option) for option in unsupported_options)
    ):
        return None
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    ids = [model["vocab"][token] for token in merged_tokens]
    # Printable bytes map to their own code points; the rest map to code points starting at 256.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = dict(enumerate(sorted(set(range(256)) - set(printable)), start=256))
    alphabet = [chr(code) for code in [*printable, *non_printable]]
    if ids != sorted(ids) or not model["vocab"].keys() >= set(alphabet):
        return None
    return {
        token.translate(non_printable).encode("latin-1"): model["vocab"][token]
        for token in alphabet + merged_tokens
    }
