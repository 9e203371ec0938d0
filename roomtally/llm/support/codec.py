"""A ``tokenizers`` wrapper for Spark tasks that encodes each distinct word in a batch once.

Token ids are packed into bytes as consecutive little-endian unsigned 32-bit integers.
"""

import json
import os
from itertools import chain, islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from roomtally.llm.support import arrays
from roomtally.llm.support.ranks import build_fast_encoder
from roomtally.llm.support.texts import Texts, to_binary_array

TOKEN_ID_DTYPE = np.dtype("<u4")

# Encoding uses larger slices than the default because each word is looked up once per slice.
ENCODE_BATCH_BYTES = 2 * 1024 * 1024

# Limits of the per-task word cache: number of entries and bytes per word.
_WORD_CACHE_SIZE = 500_000
_MAX_CACHED_WORD_BYTES = 40

# Words per tokenizer call. Larger batches are slower because their results overflow the CPU cache.
_WORDS_PER_CALL = 128

# Bytes that cannot begin a whitespace character in UTF-8.
_NON_WHITESPACE_BYTES = np.array(
    [b > 0x20 and b not in (0xC2, 0xE1, 0xE2, 0xE3) for b in range(256)]
)

_PROBE_TEXT = "It's 12  o'clock,\n\nsaid  \n Zoë.\nNew York\t ΟΔΟΣ 東京 "


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Check that a tokenizer encodes words independently, then broadcast its JSON definition."""
    definition = Path(path).read_text(encoding="utf-8")
    codec = Codec(definition)
    expected_ids = codec.tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
    if (
        codec.encode(pa.array([_PROBE_TEXT]))[0].as_py()
        != np.array(expected_ids, TOKEN_ID_DTYPE).tobytes()
    ):
        raise ValueError(f"the tokens of {path} depend on the neighbouring words")
    return spark.sparkContext.broadcast(definition)


def find_word_boundaries(texts: Texts) -> np.ndarray:
    """Return offsets that no token spans: text boundaries and the space or newline before a word.

    Whitespace is not split at the end of a text or before the ``<`` of a special token.
    """
    data = texts.data
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    separators = np.flatnonzero((data[:-1] == 0x20) | (data[:-1] == 0x0A))
    next_bytes = data[separators + 1]
    is_trailing = (next_bytes == ord("<")) & (
        (data[separators - 1] <= 0x20) | (data[separators - 1] >= 0x80)
    )
    is_boundary[separators[_NON_WHITESPACE_BYTES[next_bytes] & ~is_trailing]] = True
    is_boundary[texts.bounds - 1] = False
    is_boundary[texts.bounds] = True
    return np.flatnonzero(is_boundary)


class Codec:
    """Encodes and decodes Arrow arrays, without special tokens, truncation or padding."""

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._ranks = build_fast_encoder(self.tokenizer, json.loads(definition))
        self.narrow_type = np.min_scalar_type(max(self.tokenizer.get_vocab().values()))
        self._known: dict[bytes, bytes] = {}
        self._tokens: pa.Array | None = None

    def encode(self, values: pa.Array) -> pa.Array:
        """Encode each text as packed token ids. Texts must be valid UTF-8; nulls yield no ids."""
        texts = Texts(values)
        word_bounds = find_word_boundaries(texts)
        words = to_binary_array(texts.data, word_bounds).dictionary_encode()
        ids = Texts(self._word_ids(words.dictionary).take(words.indices))
        return to_binary_array(
            ids.data, ids.bounds[np.searchsorted(word_bounds, texts.bounds)]
        )

    def decode(self, values: pa.Array) -> pa.Array:
        """Decode each row of token ids, keeping special tokens and skipping unknown ids."""
        packed = Texts(values)
        ids = packed.data.view(TOKEN_ID_DTYPE)
        bounds = packed.bounds // TOKEN_ID_DTYPE.itemsize
        if self._tokens is None:
            vocab_size = self.tokenizer.get_vocab_size()
            self._tokens = pa.array(
                map(self.tokenizer.id_to_token, range(vocab_size)), pa.string()
            )
        all_in_vocab = not self._tokens.null_count and ids.max(initial=0) < len(
            self._tokens
        )
        if all_in_vocab and self.tokenizer.decoder is None:
            return pc.binary_join(
                pa.ListArray.from_arrays(bounds, self._tokens.take(ids)), " "
            )
        rows = [ids[start:stop].tolist() for start, stop in pairwise(bounds)]
        return pa.array(
            self.tokenizer.decode_batch(rows, skip_special_tokens=False), pa.string()
        )

    def narrowed(self, values: pa.Array) -> pa.Array:
        """Downcast ids to the smallest dtype that fits the vocabulary, for storage and shuffles."""
        return cast_packed(values, TOKEN_ID_DTYPE, self.narrow_type)

    def widened(self, values: pa.Array) -> pa.Array:
        return cast_packed(values, self.narrow_type, TOKEN_ID_DTYPE)

    def _word_ids(self, words: pa.Array) -> pa.Array:
        if not self._ranks:
            return self._remembered_ids(words)
        use_fast = self._ranks.takes(words)
        encoded = [
            self._ranks.encode(words.filter(use_fast)),
            self._remembered_ids(words.filter(~use_fast)),
        ]
        indices = (
            np.where(
                use_fast, np.cumsum(use_fast), use_fast.sum() + np.cumsum(~use_fast)
            )
            - 1
        )
        return pa.concat_arrays(encoded).take(indices)

    def _remembered_ids(self, distinct_words: pa.Array) -> pa.Array:
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(self._known.get, words))
        cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
        if len(self._known) > _WORD_CACHE_SIZE:
            # Keep the oldest entries, since words seen first are likely the most frequent.
            self._known = dict(islice(self._known.items(), _WORD_CACHE_SIZE // 2))
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            indices = cache_misses[start : start + _WORDS_PER_CALL]
            for index, ids in zip(
                indices, self._tokenize([words[index] for index in indices])
            ):
                encoded[index] = ids
                if len(words[index]) <= _MAX_CACHED_WORD_BYTES:
                    self._known[words[index]] = ids
        return pa.array(encoded, pa.binary())

    def _tokenize(self, words: list[bytes]) -> list[bytes]:
        texts = [word.decode() for word in words]
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        rows = [encoding.ids for encoding in encodings]
        ids = np.fromiter(chain.from_iterable(rows), TOKEN_ID_DTYPE).tobytes()
        bounds = arrays.counts_to_bounds(list(map(len, rows))) * TOKEN_ID_DTYPE.itemsize
        return [ids[start:stop] for start, stop in pairwise(bounds.tolist())]


def cast_packed(values: pa.Array, from_dtype: np.dtype, to_dtype: np.dtype) -> pa.Array:
    """Cast rows of packed numbers from ``from_dtype`` to ``to_dtype``."""
    rows = Texts(values)
    return to_binary_array(
        rows.data.view(from_dtype).astype(to_dtype),
        rows.bounds // from_dtype.itemsize * to_dtype.itemsize,
    )
