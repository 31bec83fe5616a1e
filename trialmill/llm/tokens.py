"""Tokenise columns of text with a Hugging Face `tokenizers` file."""

import json
import os
from collections.abc import Iterator, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from trialmill.errors import MissingInputError
from trialmill.llm.arrays import pack, prefix_sums, unpack

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
_WORD_BATCH_SIZE = 512
# Encoder cache size. Token ids are cached for the first words seen, which include the common ones.
KNOWN_WORDS = 360_000
_CLOSING_PUNCTUATION = b".,!?;:"
_WHITESPACE = b" \t\n\r"


def read_tokenizer(path: str | None = None) -> str:
    """Read a local tokenizer file, defaulting to `DEFAULT_TOKENIZER` in TOKENIZER_DIR."""
    file = Path(
        path or os.path.join(os.environ.get("TOKENIZER_DIR", ""), DEFAULT_TOKENIZER)
    )
    if not file.is_file():
        raise MissingInputError(
            f"tokenizer not found at {file}; give a path or set TOKENIZER_DIR"
        )
    return file.read_text(encoding="utf-8")


def get_max_token_id(tokenizer_json: str) -> int:
    """Return the highest token id in the tokenizer's vocabulary."""
    return max(Tokenizer.from_str(tokenizer_json).get_vocab().values(), default=0)


class Encoder:
    """Batch encoder that produces the ids of `Tokenizer.encode(text, add_special_tokens=False)`.

    Byte-level BPE never merges across word boundaries, so each distinct word is encoded only once,
    which is much faster. Other tokenizers fall back to encoding the full texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_lengths(json.loads(tokenizer_json))
        self._known_words = self._known_ids = pa.array([], pa.binary())

    def encode(
        self, batches: Sequence[pa.Array]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield flat token ids and per-text offsets for each batch. Null text is treated as empty.

        Words are deduplicated across batches and cached between calls, but only one batch's token
        ids are held in memory at a time.
        """
        if self._token_bytes is None:
            for texts in batches:
                id_arrays = [
                    np.array(ids, np.uint32)
                    for ids in self._encode_whole(texts.fill_null(""))
                ]
                yield np.concatenate(id_arrays), prefix_sums(
                    np.array([len(ids) for ids in id_arrays])
                )
            return
        words, bounds_per_batch = zip(
            *(_split_words(texts.fill_null("")) for texts in batches)
        )
        n_cached = len(self._known_words)
        words = pa.chunked_array([self._known_words, *words]).dictionary_encode()
        distinct_words = words.chunks[0].dictionary if len(words) else self._known_words
        encoded = pa.concat_arrays(
            [self._known_ids, self._encode_words(distinct_words[n_cached:])]
        )
        self._known_words, self._known_ids = (
            distinct_words[:KNOWN_WORDS],
            encoded[:KNOWN_WORDS],
        )
        indices = pa.chunked_array(
            [chunk.indices for chunk in words.chunks], pa.int32()
        )[n_cached:]
        for text_bounds in bounds_per_batch:
            batch_indices = indices[: text_bounds[-1]]
            indices = indices[text_bounds[-1] :]
            ids, bounds = unpack(
                encoded.take(batch_indices.combine_chunks()), np.uint32
            )
            yield ids, bounds[text_bounds]

    def _encode_whole(self, texts: pa.Array) -> Iterator[list[int]]:
        # Single-item batches skip offset tracking and keep the work on the task's own core.
        for text in texts.to_pylist():
            yield self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                0
            ].ids

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of each word.

        Adjacent words are encoded together if concatenating them preserves the word boundary.
        Token byte lengths are then used to split the ids by word.
        """
        data, bounds = unpack(words, np.uint8)
        is_batch_boundary = ~np.append(_is_word_end(data), False)[bounds]
        is_batch_boundary[::_WORD_BATCH_SIZE] = True
        word_batches = pack(data, bounds[is_batch_boundary]).view(pa.string())
        ids = np.fromiter(
            chain.from_iterable(self._encode_whole(word_batches)), np.uint32
        )
        return pack(ids, np.searchsorted(prefix_sums(self._token_bytes[ids]), bounds))


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words, including their leading whitespace, and each text's word offsets."""
    data, offsets = unpack(texts, np.uint8)
    is_boundary = np.append(_is_word_end(data), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return pack(data, boundaries), np.searchsorted(boundaries, offsets)


def _token_lengths(config: dict) -> np.ndarray | None:
    """Return the byte length per token id, or None if word-by-word encoding is unsafe."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    added_bytes = [
        np.frombuffer(token["content"].encode(), np.uint8) for token in added_tokens
    ]
    if (
        config["normalizer"]
        or (pre_tokenizer.get("type"), model.get("type")) != ("ByteLevel", "BPE")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        or sum(len(token) == 1 for token in model["vocab"]) < 256
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        or any(_is_word_end(np.insert(content, 0, 0)).any() for content in added_bytes)
    ):
        return None
    lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    lengths |= {
        token["id"]: len(content) for token, content in zip(added_tokens, added_bytes)
    }
    return np.bincount(list(lengths), list(lengths.values())).astype(np.int32)


def _is_word_end(data: np.ndarray) -> np.ndarray:
    """Flag whitespace bytes after a visible character and closing punctuation after a letter.

    Only boundaries detectable from the previous one or two bytes are flagged. A missed boundary
    is harmless, as it just produces a longer word.
    """

    def is_one_of(characters: bytes) -> np.ndarray:
        return np.logical_or.reduce([data[2:] == character for character in characters])

    prev_bytes = data[1:-1]
    is_visible = (prev_bytes - 0x21 < 0x5E) | (data[:-2] - 0xC3 < 0x1D)
    is_letter = (prev_bytes | 0x20) - ord("a") < 26
    is_end = np.zeros(len(data), bool)
    is_end[2:] = is_visible & is_one_of(_WHITESPACE) | is_letter & is_one_of(
        _CLOSING_PUNCTUATION
    )
    return is_end
