"""Encode text with the tokenizers library, caching ids per word when the tokenizer allows it."""

import json
import re
from collections.abc import Callable

import numpy as np
import tokenizers
from pyspark.sql import SparkSession

# Per-worker cache limits: maximum entries and maximum word size in bytes (about 150 MB in total).
_REMEMBERED_WORDS = 1_000_000
_REMEMBERED_BYTES = 32

# Tokenizer steps that lowercase a text and split it into runs of letters, single digits and runs
# of other symbols. They drop whitespace, and no step depends on context across whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# These steps map each Latin-1 letter independently and split off trailing punctuation.
_LETTER = "[A-Za-zÀ-ÖØ-öø-ÿ]"
_PLAIN_WORD = re.compile(f"({_LETTER}+)([.,;:!?]*)")
# Added tokens of this form contain no whitespace and cannot occur inside a plain word.
_BRACKETED = re.compile(r"[<\[][!-~]*[>\]]")

EncodeFn = Callable[[bytes], bytes]


def load_tokenizer(definition: str) -> tokenizers.Tokenizer:
    """Load a deterministic tokenizer from JSON, with truncation, padding and dropout disabled."""
    tokenizer = tokenizers.Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if isinstance(tokenizer.model, tokenizers.models.BPE):
        tokenizer.model.dropout = None
    return tokenizer


def build_text_encoder(definition: str) -> EncodeFn:
    """Return a function that encodes UTF-8 text to token ids, as little-endian 32-bit integers."""
    tokenizer = load_tokenizer(definition)
    if not _supports_per_word_encoding(json.loads(definition)):
        return lambda text: _encode_to_bytes(tokenizer, text.decode())
    encode_word = _WordCache(tokenizer).__getitem__
    return lambda text: b"".join(map(encode_word, text.split()))


def get_shared_text_encoder(spark: SparkSession, definition: str) -> EncodeFn:
    """Wrap ``build_text_encoder`` for Spark tasks, building the encoder once per Python worker.

    The encoder and its word cache are stored in the worker's copy of the broadcast value, so they
    are reused across tasks.
    """
    broadcast_state = spark.sparkContext.broadcast({"definition": definition})

    def encode(text: bytes) -> bytes:
        worker_state = broadcast_state.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = build_text_encoder(worker_state["definition"])
        return worker_state["encoder"](text)

    return encode


class _WordCache(dict):
    """Cache of token ids by word. Plain words go directly to the model, which is 4x as fast."""

    def __init__(self, tokenizer: tokenizers.Tokenizer):
        self._tokenizer = tokenizer
        self._tokenize = tokenizer.model.tokenize
        normalize = tokenizer.normalizer.normalize_str
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        letters = re.findall(_LETTER, bytes(range(256)).decode("latin-1"))
        self._spelling = {
            ord(letter): pre_tokenize(normalize(letter))[0][0] for letter in letters
        }

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if (plain_match := _PLAIN_WORD.fullmatch(text)) is None:
            ids = _encode_to_bytes(self._tokenizer, text)
        elif (letters := plain_match[1].lower()) != text:
            ids = self[letters.encode()] + self[plain_match[2].encode()]
        else:
            tokens = self._tokenize(letters.translate(self._spelling))
            ids = b"".join([token.id.to_bytes(4, "little") for token in tokens])
        if len(word) <= _REMEMBERED_BYTES and len(self) < _REMEMBERED_WORDS:
            self[word] = ids
        return ids


def _encode_to_bytes(tokenizer: tokenizers.Tokenizer, text: str) -> bytes:
    return np.array(
        tokenizer.encode(text, add_special_tokens=False).ids, "<u4"
    ).tobytes()


def _supports_per_word_encoding(config: dict) -> bool:
    return (
        config["normalizer"] == {"type": "Sequence", "normalizers": _WORD_NORMALIZERS}
        and config["pre_tokenizer"]
        == {"type": "Sequence", "pretokenizers": _WORD_PRE_TOKENIZERS}
        and all(
            _BRACKETED.fullmatch(token["content"]) for token in config["added_tokens"]
        )
    )
