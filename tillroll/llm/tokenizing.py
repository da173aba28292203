"""Batch text tokenization using a tokenizer file from the `tokenizers` library."""

import re
import string
from array import array
from collections.abc import Iterable, Sequence
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillroll.llm.arrays import lengths_to_offsets, concat_ranges, slices_by_weight
from tillroll.llm.texts import TEXT_BATCH_BYTES, WordSequences

_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([{re.escape(string.punctuation)}]*)")
_PROBE_TEXT = f" It's {_LETTERS},  1024 more\tof\r\nthem "
_PROBE_TEXT += " ".join(f"end{c}" for c in string.punctuation)


class TextEncoder:
    """Encodes texts like `Tokenizer.encode` without special tokens, appending `eos_id` to each.

    Words repeat throughout a corpus, and the library spends most of its time preprocessing them.
    If a probe text shows that words are tokenized independently of context, each distinct word is
    encoded once, and runs of Latin letters are passed directly to the tokenizer's model.
    """

    def __init__(self, tokenizer_json: str, eos_id: int):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._end_id = eos_id
        self._spelling = str.maketrans(
            {letter: self._prepared(letter) for letter in _LETTERS}
        )
        self.by_word = self._word_ids(_PROBE_TEXT.encode().split())[
            1
        ] == self._library_ids(_PROBE_TEXT)

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text token counts and concatenated token ids. Requires at least one text."""
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        batches = [
            texts[batch_slice]
            for batch_slice in slices_by_weight(sizes, TEXT_BATCH_BYTES)
        ]
        encoded = (
            self._by_word(batches) if self.by_word else map(self._by_text, batches)
        )
        lengths, ids = zip(*encoded)
        return np.concatenate(lengths), np.concatenate(ids)

    def _by_text(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            (*self._library_ids(text.decode(errors="replace")), self._end_id)
            for text in texts
        ]
        return np.array(list(map(len, ids))), np.fromiter(
            chain.from_iterable(ids), np.uint32
        )

    def _by_word(
        self, batches: list[Sequence[bytes]]
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        word_counts, word_arrays = zip(
            *((words.counts, words.spelled()) for words in map(WordSequences, batches))
        )
        dict_array = pa.concat_arrays(word_arrays).dictionary_encode()
        del word_arrays
        word_offsets, word_token_ids = map(
            np.asarray, self._word_ids(dict_array.dictionary.to_numpy(False))
        )
        tokens_per_word = np.diff(word_offsets)
        encoded = []
        batch_ends = np.cumsum([counts.sum() for counts in word_counts])
        for counts, word_indices in zip(
            word_counts, np.split(dict_array.indices.to_numpy(), batch_ends)
        ):
            token_counts = tokens_per_word[word_indices]
            text_offsets = lengths_to_offsets(token_counts)[lengths_to_offsets(counts)]
            ids = word_token_ids[
                concat_ranges(word_offsets[word_indices], token_counts)
            ]
            encoded.append(
                (
                    np.diff(text_offsets) + 1,
                    np.insert(ids, text_offsets[1:], self._end_id),
                )
            )
        return encoded

    def _word_ids(self, words: Iterable[bytes]) -> tuple[array, array]:
        """Encode `words` and return per-word offsets and the concatenated token ids."""
        encode_letters = cache(self._model_ids)
        encode_punctuation = cache(self._library_ids)
        offsets, ids = array("q", [0]), array("I")
        for word in words:
            word = word.decode(errors="replace")
            if word_match := _PLAIN_WORD.fullmatch(word):
                ids += encode_letters(word_match[1].translate(self._spelling))
                ids += encode_punctuation(word_match[2])
            else:
                ids += self._library_ids(word)
            offsets.append(len(ids))
        return offsets, ids

    def _library_ids(self, text: str) -> array:
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _model_ids(self, piece: str) -> array:
        return array("I", [token.id for token in self._model.tokenize(piece)])

    def _prepared(self, text: str) -> str:
        """Normalize and pre-tokenize `text` into the form the tokenizer's model receives."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is not None:
            text = normalizer.normalize_str(text)
        if pre_tokenizer is None:
            return text
        return "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(text))
