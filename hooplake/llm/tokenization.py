"""Executor-side tokenization that encodes each distinct pre-token only once.

Texts are split into pre-tokens (roughly, words with their leading space) at boundaries that no
token spans, so a text's ids are the concatenation of its pre-tokens' ids. This property is checked
when a tokenizer is loaded; if the check fails, the encoder falls back to encoding whole texts.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from collections.abc import Callable, Iterable
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hooplake.llm.execution import binary_array, lengths_to_offsets, flatten_bytes

# Per-worker cache limits: the number of entries, and the byte length of a cacheable pre-token.
CACHE_ENTRIES = 500_000
_LONGEST_CACHED = 48
_ENCODED_AT_ONCE = 4_096

_GAP = 1
_BEFORE_GAP = 2
_AFTER_GAP = 4
_LETTER = 8
_STOP = 16

# Sample texts used to detect whether pre-tokenization changes the token ids.
_PROBES = [
    "One two, three. Four!\nFive?\n\nSix: e.g. it's 1,234.5; we'll see...",
    " lead  and   trail \n x\ty\r\nz. ",
    "café é ΟΔΟΣ. Straße    wide ▁ a▁ b 日本語。 www.example.com, 'so.' (a.) b,\n",
]

_LATIN = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD = re.compile(f" ?[{_LATIN}]+")

# Concatenated protobuf messages merge. This one sets ``normalizer_spec.add_dummy_prefix`` to false.
_NO_LEADING_SPACE = b"\x1a\x02\x18\x00"

Encode = Callable[[list[str]], list[list[int]]]


def read_tokenizer_file(path: str, folder: str | None = None) -> tuple[str, bytes]:
    """Return the name and content of a ``.json`` or ``.model`` file, for shipping to executors.

    A bare file name is resolved against ``folder``, which defaults to ``$TOKENIZER_DIR``.
    """
    if not os.path.dirname(path):
        path = os.path.join(folder or os.environ["TOKENIZER_DIR"], path)
    if not path.endswith((".json", ".model")):
        raise ValueError(
            f"{path} is neither a tokenizers .json nor a sentencepiece .model file"
        )
    return os.path.basename(path), Path(path).read_bytes()


def _classify_byte(byte: int) -> int:
    # Multi-byte whitespace and SentencePiece's word marker start with one of the four lead bytes
    # below, and the marker ends in 0x81. An adjacent separator may be in a longer whitespace run.
    return (
        _GAP * (byte in b" \n")
        | _BEFORE_GAP * (byte > 0x20 and byte != 0x81)
        | _AFTER_GAP * (byte > 0x20 and byte not in b"\xc2\xe1\xe2\xe3")
        | _LETTER * bytes([byte]).isalpha()
        | _STOP * (byte in b".,;:!?")
    )


_KINDS = bytes(map(_classify_byte, range(256)))


def _find_pretoken_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Find split points: text starts, single spaces or newlines, and punctuation after a letter."""
    flags = np.frombuffer(data.tobytes().translate(_KINDS), np.uint8)
    previous = flags[:-2]
    current = flags[1:-1]
    following = flags[2:]
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-2] = (
        (current & _GAP > 0)
        & (previous & _BEFORE_GAP > 0)
        & (following & _AFTER_GAP > 0)
    )
    is_start[1:-2] |= (current & _STOP > 0) & (previous & _LETTER > 0)
    is_start[offsets - 1] = False
    is_start[offsets] = True
    return np.flatnonzero(is_start)


class Encoder:
    """Tokenizer wrapper with a bounded cache. Does not add special tokens or truncate."""

    def __init__(self, name: str, content: bytes):
        load = _load_sentencepiece if name.endswith(".model") else _load_tokenizers
        self.size, encode_texts, self._encode, self._leading_space, protected_tokens = (
            load(content)
        )
        self.dtype = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")
        self._cache: dict[bytes, bytes] = {}
        self.cuts_texts = True
        if not self._cuts_keep_ids(encode_texts, protected_tokens):
            self.cuts_texts = False
            self._leading_space = False
            self._encode = encode_texts

    def _cuts_keep_ids(self, encode_texts: Encode, protected_tokens: list[str]) -> bool:
        data, offsets = flatten_bytes(
            pa.array([f"{token}0" for token in protected_tokens], pa.string())
        )
        if len(_find_pretoken_starts(data, offsets)) > len(offsets):
            return False
        pre_tokens, text_offsets = self.pre_tokens(pa.array(_PROBES))
        ids = self._encode(pre_tokens.cast(pa.string()).to_pylist())
        return [
            list(chain(*ids[start:end])) for start, end in pairwise(text_offsets)
        ] == encode_texts(_PROBES)

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the flattened pre-tokens of non-null texts and the offsets delimiting each text."""
        data, offsets = flatten_bytes(texts)
        if self._leading_space:
            non_empty = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][non_empty], ord(" "))
            offsets = offsets + lengths_to_offsets(non_empty)
        starts = (
            _find_pretoken_starts(data, offsets)
            if self.cuts_texts
            else np.unique(offsets)
        )
        return binary_array(data, starts), np.searchsorted(starts, offsets)

    def lookup(self, pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of ``pre_tokens`` and the offsets delimiting each one."""
        dict_encoded = pre_tokens.dictionary_encode()
        distinct = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        packed_ids = list(map(self._cache.get, distinct))
        misses = [i for i, ids in enumerate(packed_ids) if ids is None]
        for start in range(0, len(misses), _ENCODED_AT_ONCE):
            indices = misses[start : start + _ENCODED_AT_ONCE]
            texts = [distinct[i].decode(errors="replace") for i in indices]
            for i, ids in zip(indices, self._encode(texts)):
                packed_ids[i] = array(self.dtype.char, ids).tobytes()
            self._remember((distinct[i], packed_ids[i]) for i in indices)
        data, offsets = flatten_bytes(
            pa.array(packed_ids, pa.binary()).take(dict_encoded.indices)
        )
        return data.view(self.dtype), offsets // self.dtype.itemsize

    def _remember(self, entries: Iterable[tuple[bytes, bytes]]) -> None:
        self._cache.update(
            entry for entry in entries if len(entry[0]) <= _LONGEST_CACHED
        )
        # Frequent pre-tokens tend to be cached early, so evict the newest entries first.
        if len(self._cache) > CACHE_ENTRIES:
            for _ in range(len(self._cache) - CACHE_ENTRIES * 3 // 4):
                self._cache.popitem()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of non-null texts and the offsets delimiting each text."""
        pre_tokens, text_offsets = self.pre_tokens(texts)
        ids, offsets = self.lookup(pre_tokens)
        return ids, offsets[text_offsets]


def _load_sentencepiece(content: bytes) -> tuple[int, Encode, Encode, bool, list[str]]:
    """Load a SentencePiece model. Return its vocabulary size, text and pre-token encoders, whether
    it prepends a space to texts, and the tokens that pre-tokenization must not split.
    """
    model = SentencePieceProcessor(model_proto=content, num_threads=1)
    no_prefix_model = SentencePieceProcessor(
        model_proto=content + _NO_LEADING_SPACE, num_threads=1
    )
    protected_tokens = [
        model.id_to_piece(token_id).replace("▁", " ") for token_id in range(len(model))
    ]
    return (
        len(model),
        model.encode,
        no_prefix_model.encode,
        model.normalize("a") != "a",
        protected_tokens,
    )


def _load_tokenizers(content: bytes) -> tuple[int, Encode, Encode, bool, list[str]]:
    """Load a Hugging Face tokenizer and return the same fields as ``_load_sentencepiece``."""
    # Spark already runs one worker per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    protected_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    char_map = (
        None
        if any(map(_PLAIN_WORD.fullmatch, protected_tokens))
        else _build_char_map(tokenizer)
    )
    tokenize = tokenizer.model.tokenize

    def encode_pre_tokens(texts: list[str]) -> list[list[int]]:
        """Encode pre-tokens, passing plain words directly to the model, which is 4x faster."""
        plain_mask = [char_map and _PLAIN_WORD.fullmatch(text) for text in texts]
        fallback_ids = iter(
            encode([text for text, is_plain in zip(texts, plain_mask) if not is_plain])
        )
        return [
            (
                [token.id for token in tokenize(text.translate(char_map))]
                if is_plain
                else next(fallback_ids)
            )
            for text, is_plain in zip(texts, plain_mask)
        ]

    return (
        tokenizer.get_vocab_size(),
        encode,
        encode_pre_tokens,
        False,
        protected_tokens,
    )


def _build_char_map(tokenizer: Tokenizer) -> dict[int, str] | None:
    """Build a translation table that reproduces the tokenizer's preprocessing of plain words.

    Returns ``None`` if preprocessing splits such words or is not a per-character mapping.
    """

    def preprocess(text: str) -> list[str]:
        if tokenizer.normalizer is not None:
            text = tokenizer.normalizer.normalize_str(text)
        if tokenizer.pre_tokenizer is None:
            return [text]
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    char_map = {ord(letter): "".join(preprocess(letter)) for letter in _LATIN}
    char_map[ord(" ")] = "".join(preprocess(" a")).removesuffix(char_map[ord("a")])
    words = [
        prefix + word
        for prefix in ("", " ")
        for word in (*_LATIN, _LATIN, _LATIN[::-1])
    ]
    return (
        char_map
        if all(preprocess(word) == [word.translate(char_map)] for word in words)
        else None
    )
