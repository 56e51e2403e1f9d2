"""Encode text as token ids, packed as little-endian unsigned 32-bit integers."""

import os
from collections.abc import Sequence
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

ID_TYPE = np.dtype("<u4")
# Cache size limit per Python worker; enough for over a million words.
MAX_REMEMBERED_BYTES = 48 << 20

_KNOWN_WORDS = pa.schema({"word": pa.string(), "ids": pa.binary()})
_WORDS_AT_ONCE = 2_000
_SPACING_PROBE = " It's  two\twords,\r\n\nor 34 (é) . "


class Encoder:
    """Wraps a ``tokenizers`` model to encode text without adding special tokens.

    A model that discards whitespace encodes each word independently. In that case each distinct word is
    encoded once and cached, which produces the same ids several times faster.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._known = _KNOWN_WORDS.empty_table()
        self._ignores_spacing = self._whole(_SPACING_PROBE) == b"".join(
            map(self._whole, _SPACING_PROBE.split())
        )

    @classmethod
    def load(cls, file_name: str, directory: str | None = None) -> "Encoder":
        """Load a tokenizer file from ``directory`` (default ``$TOKENIZER_DIR``). Executors do not need the file."""
        return cls(
            Tokenizer.from_file(
                str(Path(directory or os.environ["TOKENIZER_DIR"]) / file_name)
            )
        )

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Return the packed token ids for each UTF-8 text."""
        if not self._ignores_spacing:
            return [self._whole(text.decode()) for text in texts]
        word_lists = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
        words = word_lists.flatten().dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids), b""
        ).to_pylist()

    def _whole(self, text: str) -> bytes:
        return pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        """Return the packed token ids for each word, tokenizing only cache misses."""
        indices = pc.index_in(self._known["word"], distinct_words)
        hit_indices = indices.drop_null().to_numpy()
        cached_ids = self._known["ids"].filter(indices.is_valid())
        miss_indices = np.delete(np.arange(len(distinct_words)), hit_indices)
        new_entries = self._tokenise(distinct_words.take(miss_indices))
        # Evict the newest entries first, since frequent words tend to be cached early.
        while self._known.nbytes > MAX_REMEMBERED_BYTES:
            self._known = pa.Table.from_batches(
                self._known.to_batches()[:-1], _KNOWN_WORDS
            )
        self._known = pa.concat_tables([self._known, new_entries])
        ids = pa.concat_arrays([*cached_ids.chunks, *new_entries["ids"].chunks])
        return ids.take(np.concatenate([hit_indices, miss_indices]).argsort())

    def _tokenise(self, words: pa.Array) -> pa.Table:
        packed = []
        for batch in batched(words.to_numpy(zero_copy_only=False), _WORDS_AT_ONCE):
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids = pack_ids(encoded.ids)
            offsets = ID_TYPE.itemsize * np.searchsorted(
                encoded.word_ids, np.arange(len(batch) + 1)
            )
            packed += [ids[start:end] for start, end in pairwise(offsets.tolist())]
        return pa.table([words, packed], schema=_KNOWN_WORDS)


def pack_ids(ids: Sequence[int]) -> bytes:
    """Serialize token ids to bytes. Deserialize with ``numpy.frombuffer(packed, ID_TYPE)``."""
    return np.array(ids, ID_TYPE).tobytes()
