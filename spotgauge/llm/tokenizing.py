"""Text encoding with a `tokenizers` file and a word-level cache.

The pre-tokenizer always splits between a word and the whitespace or punctuation after it. Texts are split at the same
boundaries, only fragments missing from the worker's cache are encoded, and the ids are reassembled in order. This gives
the same ids as encoding whole texts in a fraction of the time, and avoids building a huge encoding for a long text.
"""

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

_CHUNK_BYTES = 2 * 1024 * 1024
# A full cache uses about 90 MB per Python worker.
_REMEMBERED_FRAGMENTS = 690_000
_LONGEST_REMEMBERED = 48

_PUNCTUATION = '!"#$%&()*,.:;?'
_IS_PUNCTUATION = np.isin(np.arange(256), list(_PUNCTUATION.encode()))
_LATIN_GREEK_CYRILLIC = [
    letter for letter in map(chr, range(0x530)) if letter.isalpha()
]

# Synthetic text that detects tokenizers whose tokens span a split point, or that split a run of letters.
_PROBE = (
    "It's one of the 12.5%, or so.\n\nÉté  à\u00a0 Köln,\tthe U.S. said...\r\n'll end.) www.example.com\nnext.\nLine "
    f"camelCase HTTPServer ΟΔΟΣ mixedслово {'long' * 50} {'x'.join(_PUNCTUATION)}x "
)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder` (default `$TOKENIZER_DIR`). It must also exist on executors."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def as_binary(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the slices of `ids` between consecutive `offsets` as a binary array, without copying."""
    byte_offsets = (offsets * ids.itemsize).astype(np.int64)
    slices = pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, *map(pa.py_buffer, (byte_offsets, ids))],
    )
    return slices.cast(pa.binary())


def _flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a large-binary array and the offsets that delimit its values."""
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask indicating, for each byte except the first, whether the text can be split before it.

    Splits are allowed before a space or line feed that follows a visible character, before punctuation that follows a
    letter, and before a letter that follows a single line feed.
    """
    previous, current = data[:-1], data[1:]
    after_visible = (previous > 0x20) & (previous < 0x7F)
    # Two-byte characters from U+00C0 onward are never whitespace.
    after_visible[1:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    ends_line = after_visible & (current == ord("\n"))
    is_boundary = (
        ends_line
        | after_visible & (current == ord(" "))
        | is_letter[:-1] & _IS_PUNCTUATION[current]
    )
    is_boundary[1:] |= ends_line[:-1] & is_letter[2:]
    return is_boundary


def _spellings(tokenizer: Tokenizer) -> dict[str, str]:
    """Map a leading space, and each letter that does not split a word, to its normalized, pre-tokenized form."""

    def pre_tokenize(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return (
            [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]
            if tokenizer.pre_tokenizer
            else []
        )

    char_map = {
        char: pieces[0][1:-1]
        for char in _LATIN_GREEK_CYRILLIC
        if len(pieces := pre_tokenize(f"a{char}a")) == 1
    }
    return char_map | {" ": "".join(pre_tokenize(" a"))[:-1]}


class CachedEncoder:
    """A tokenizer with a bounded fragment cache. Falls back to whole texts if splitting changes a probe text's ids.

    A `memory_share` below 1 shrinks the cache, which slows encoding but does not change the output.
    """

    def __init__(self, path: str, end_id: int, memory_share: float = 1.0):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._end_id = end_id
        self.id_count = max(self._tokenizer.get_vocab_size(), end_id + 1)
        self.id_type = np.dtype("<u2" if self.id_count <= 1 << 16 else "<u4")

        char_map = _spellings(self._tokenizer)
        self._spellings = str.maketrans(char_map)
        self._plain_word = re.compile(f" ?[a{''.join(char_map).strip()}]+")
        self._known: dict[bytes, bytes] = {}
        self._capacity = int(memory_share * _REMEMBERED_FRAGMENTS)
        self._cuts_words = True
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = " ".join([_PROBE, *added_tokens, "end"])
        expected = self._tokenizer.encode(probe, add_special_tokens=False).ids
        self._cuts_words = self.encode(pa.array([probe]))[0][:-1].tolist() == expected
        self._known.clear()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids, with `end_id` after each text, and per-text offsets. Nulls count as empty."""
        data, text_offsets = _flatten_binary(
            texts.cast(pa.large_binary()).fill_null(b"")
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._cuts_words:
            is_boundary[1:-1] = _find_word_boundaries(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        fragments = as_binary(data, boundaries).dictionary_encode()
        encoded = self._recall(
            fragments.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        id_bytes, byte_offsets = _flatten_binary(
            pa.array(encoded, pa.large_binary()).take(fragments.indices)
        )
        offsets = (
            byte_offsets[np.searchsorted(boundaries, text_offsets)]
            // self.id_type.itemsize
        )
        return np.insert(
            id_bytes.view(self.id_type), offsets[1:], self._end_id
        ), offsets + np.arange(len(offsets))

    def encode_batches(
        self, batches: Iterator[pa.RecordBatch], chunk_bytes: int = _CHUNK_BYTES
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Encode the `text` column in chunks of about `chunk_bytes`, yielding each chunk with its ids and offsets."""
        for batch in batches:
            chunk_numbers = (
                np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy())
                // chunk_bytes
            )
            for start, end in pairwise(
                [*np.unique(chunk_numbers, return_index=True)[1], len(batch)]
            ):
                chunk = batch.slice(start, end - start)
                yield chunk, *self.encode(chunk["text"])

    def _recall(self, fragments: list[bytes]) -> list[bytes]:
        cache = self._known
        if len(cache) + len(fragments) > self._capacity:
            # Frequent words tend to be cached early, so evict the newest entries first.
            while len(cache) > self._capacity * 3 // 4:
                cache.popitem()
        encoded = list(map(cache.get, fragments))
        for i in [i for i, ids in enumerate(encoded) if ids is None]:
            fragment = fragments[i]
            encoded[i] = array(
                self.id_type.char, self._ids_of(fragment.decode(errors="replace"))
            ).tobytes()
            if len(fragment) <= _LONGEST_REMEMBERED:
                cache[fragment] = encoded[i]
        return encoded

    def _ids_of(self, fragment: str) -> list[int]:
        # Fast path: normalization and pre-tokenization dominate the runtime, so pass plain words directly to the model.
        if self._cuts_words and self._plain_word.fullmatch(fragment):
            return [
                token.id
                for token in self._model.tokenize(fragment.translate(self._spellings))
            ]
        return self._tokenizer.encode(fragment, add_special_tokens=False).ids


@lru_cache(maxsize=1)
def load_encoder(path: str, end_id: int, memory_share: float = 1.0) -> CachedEncoder:
    """Return the per-process encoder, whose cache is reused across tasks."""
    return CachedEncoder(path, end_id, memory_share)
