"""Cached word-level encoding for tokenizers that encode each word independently.

A few common words make up most of a corpus. Their token IDs are cached in Arrow arrays, so only
cache misses reach the tokenizer, which makes encoding several times faster.
"""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

TOKEN_DTYPE = np.dtype("<u4")

# The pre-tokenizer pattern for vocabularies with an end-of-word suffix. It drops whitespace and
# always splits between a letter and a punctuation mark.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
# Normalizers that do not depend on context beyond a word boundary.
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_MAX_KNOWN_WORDS = 300_000
_MAX_CACHED_WORD_BYTES = 48
# Latin, Greek and Cyrillic, where no letter combines with the preceding one.
_NON_COMBINING_CODE_POINTS = range(0x530)
_WORDS_PER_CALL = 256


class WordEncoder:
    """Caching encoder that matches its tokenizer's output, provided :func:`is_wordwise` holds."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_binary())

        added_chars = "".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        self._is_letter = _build_byte_mask(set(string.ascii_letters))
        self._is_mark = _build_byte_mask(set(string.punctuation) - set(added_chars))

        self._model_alone = Tokenizer(tokenizer.model)
        self._model_alone.pre_tokenizer = WhitespaceSplit()
        vocabulary = tokenizer.get_vocab()
        suffix = tokenizer.model.end_of_word_suffix
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
        self._spellings = self._spell_letters()

    def __len__(self) -> int:
        """Return the number of cached words."""
        return len(self._words)

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        words_by_text = self._split(texts)
        encoded = pa.concat_arrays(
            [self._words, pc.list_flatten(words_by_text)]
        ).dictionary_encode()
        words = encoded.dictionary
        word_indices = encoded.indices[len(self) :]
        ids = pa.concat_arrays([self._ids, self._encode_new(words[len(self) :])])

        # Cache the words seen first, since they tend to be the most frequent.
        is_short = pc.less_equal(pc.binary_length(words), _MAX_CACHED_WORD_BYTES)
        self._words, self._ids = (
            array.filter(is_short)[:_MAX_KNOWN_WORDS] for array in (words, ids)
        )
        ids_by_text = pa.ListArray.from_arrays(
            words_by_text.offsets, ids.take(word_indices)
        )
        return pc.binary_join(ids_by_text, pa.scalar(b"", ids.type)).to_pylist()

    def _split(self, texts: Sequence[bytes]) -> pa.ListArray:
        """Split on whitespace and before punctuation after a letter, so ``a,`` reuses ``a``."""
        text_bytes = np.frombuffer(b"".join(texts), np.uint8)
        punct_positions = np.flatnonzero(self._is_mark.take(text_bytes))
        split_points = punct_positions[self._is_letter[text_bytes[punct_positions - 1]]]
        offsets = np.cumsum([0, *map(len, texts)])
        buffers = offsets + np.searchsorted(split_points, offsets), np.insert(
            text_bytes, split_points, ord(" ")
        )
        spaced_texts = pa.LargeStringArray.from_buffers(
            len(texts), *map(pa.py_buffer, buffers)
        )
        return pc.ascii_split_whitespace(spaced_texts)

    def _encode_new(self, words: pa.Array) -> pa.Array:
        """Encode uncached words. Plain-letter words bypass the much slower preprocessing stages."""
        is_plain = pc.match_substring_regex(
            words, f"^[{''.join(map(chr, self._spellings))}]+$"
        )
        other_words = (
            words.filter(pc.invert(is_plain)).cast(pa.large_binary()).to_pylist()
        )
        id_arrays = [
            pa.array(
                encode_full_texts(self._tokenizer, other_words), pa.large_binary()
            ),
            self._encode_plain(words.filter(is_plain).to_numpy(zero_copy_only=False)),
        ]
        order = np.argsort(is_plain.to_numpy(zero_copy_only=False), kind="stable")
        return pa.concat_arrays(id_arrays).take(np.argsort(order, kind="stable"))

    def _encode_plain(self, words: np.ndarray) -> pa.Array:
        ids = [np.zeros(0, TOKEN_DTYPE)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            text = " ".join(words[start : start + _WORDS_PER_CALL]).translate(
                self._spellings
            )
            ids.append(
                np.array(
                    self._model_alone.encode_batch_fast([text])[0].ids, TOKEN_DTYPE
                )
            )
        ids = np.concatenate(ids)
        offsets = (
            np.append(0, np.flatnonzero(self._ends_word[ids]) + 1)
            * TOKEN_DTYPE.itemsize
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
        return pa.Array.from_buffers(pa.large_binary(), len(words), buffers)

    def _spell_letters(self) -> dict[int, str]:
        """Map each letter that does not split a word to its normalized, pre-tokenized form."""
        normalizer = self._tokenizer.normalizer
        translation_table = {}
        for letter in filter(str.isalpha, map(chr, _NON_COMBINING_CODE_POINTS)):
            word = (
                normalizer.normalize_str(f"a{letter}a") if normalizer else f"a{letter}a"
            )
            (piece, _), *extra_pieces = self._tokenizer.pre_tokenizer.pre_tokenize_str(
                word
            )
            can_end_word = (
                self._ends_word[self._model_alone.encode(piece[:-1]).ids].sum() == 1
            )
            if can_end_word and not extra_pieces and piece[0] == piece[-1] == "a":
                translation_table[ord(letter)] = piece[1:-1]
        return translation_table


def encode_full_texts(tokenizer: Tokenizer, texts: Sequence[bytes]) -> list[bytes]:
    """Return the token IDs of each UTF-8 text, calling the tokenizer directly without caching."""
    decoded = [text.decode(errors="replace") for text in texts]
    encodings = tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
    return [np.array(encoding.ids, TOKEN_DTYPE).tobytes() for encoding in encodings]


def is_wordwise(config: dict) -> bool:
    """Return whether a tokenizer config guarantees that words are encoded independently."""

    def get_steps(component: dict | None, sequence_key: str) -> list[dict]:
        return component.get(sequence_key, [component]) if component else []

    def is_context_independent(token: dict) -> bool:
        is_wordlike = token["content"].isalpha() or any(
            map(str.isspace, token["content"])
        )
        return not (is_wordlike or token["normalized"] or token["single_word"])

    normalizers = get_steps(config["normalizer"], "normalizers")
    pre_tokenizers = get_steps(config["pre_tokenizer"], "pretokenizers")
    return (
        all(step in _WORDWISE_NORMALIZERS for step in normalizers)
        and pre_tokenizers[:1] == [_WORD_SPLIT]
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and bool(config["model"].get("end_of_word_suffix"))
        and not config["model"].get("dropout")
        and all(map(is_context_independent, config["added_tokens"]))
    )


def _build_byte_mask(characters: set[str]) -> np.ndarray:
    return np.array([chr(byte) in characters for byte in range(256)])
