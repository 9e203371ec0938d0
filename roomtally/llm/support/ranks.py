"""Fast-path encoding of ordinary words for the two common kinds of byte-level BPE vocabulary.

Tokenizer run time is dominated by per-string overhead. Tokens in these vocabularies map directly
to the bytes of their text, so thousands of words can be merged by rank as one string, and the ids
split back into words by token length.
"""

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from tokenizers import Tokenizer

from roomtally.llm.support import arrays
from roomtally.llm.support.texts import Texts, to_binary_array

# The pre-tokenization pattern and character-to-byte mapping of byte-level BPE.
_BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODEPOINT_TO_BYTE = dict(
    enumerate(sorted(set(range(256)).difference(_PRINTABLE)), 256)
)


class ByteRanks:
    """Fast encoder for vocabularies that encode raw bytes without normalisation."""

    def __init__(
        self, vocabulary: dict[str, int], special_tokens: dict[str, int], pattern: str
    ) -> None:
        ranks = {
            token.translate(_CODEPOINT_TO_BYTE).encode("latin-1"): rank
            for token, rank in vocabulary.items()
        }
        self._encoding = tiktoken.Encoding(
            "ranks",
            pat_str=pattern,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )
        self._lengths = np.bincount(
            [*ranks.values()], [*map(self._spelled, ranks)]
        ).astype(int)
        # Exclude whitespace and scripts beyond Cyrillic, where letters vary by Unicode version.
        self._unusual = np.array(
            [b <= 0x20 or b == 0xC2 or b >= 0xD4 for b in range(256)]
        )
        self._unusual[[token.encode()[0] for token in special_tokens]] = True

    def takes(self, words: pa.Array) -> np.ndarray:
        """Return a mask of fast-path words: a space or newline followed by supported bytes."""
        texts = Texts(words)
        starts_with_separator = np.isin(texts.data[texts.bounds[:-1]], list(b" \n"))
        is_supported = texts.count(self._unusual.take(texts.data)) == 1
        return starts_with_separator & is_supported & (np.diff(texts.bounds) > 1)

    def encode(self, words: pa.Array) -> pa.Array:
        """Encode words accepted by ``takes`` as packed 32-bit token ids."""
        text, bounds = self._prepared(Texts(words))
        ids = self._encoding.encode_to_numpy(text, disallowed_special=())
        token_bounds = np.searchsorted(
            arrays.counts_to_bounds(self._lengths[ids]), bounds
        )
        return to_binary_array(ids, token_bounds * ids.itemsize)

    def _spelled(self, token: bytes) -> int:
        """Return the number of word bytes that a token represents."""
        return len(token)

    def _prepared(self, words: Texts) -> tuple[str, np.ndarray]:
        """Return the string to encode and the word bounds within the bytes its tokens represent."""
        return words.data.tobytes().decode(), words.bounds


class WordEndRanks(ByteRanks):
    """Fast encoder for vocabularies that normalise text, drop whitespace and mark word ends.

    A space represents the end-of-word suffix. Merging it with the preceding byte takes priority
    over all learned merges.
    """

    def __init__(
        self, tokenizer: Tokenizer, special_tokens: dict[str, int], pattern: str
    ) -> None:
        suffix = tokenizer.model.end_of_word_suffix
        tokens = tokenizer.get_vocab(with_added_tokens=False).items()
        super().__init__(
            {token.replace(suffix, " "): rank for token, rank in tokens},
            special_tokens,
            "[^ ]+ ",
        )
        self._normalizer = tokenizer.normalizer
        self._piece = regex.compile(pattern)

    def _spelled(self, token: bytes) -> int:
        return len(token) - token.endswith(b" ")

    def _prepared(self, words: Texts) -> tuple[str, np.ndarray]:
        # The normaliser is fastest on strings of a few dozen words.
        chunks = to_binary_array(
            words.data, np.append(words.bounds[::64], words.bounds[-1])
        )
        text = "".join(
            map(self._normalizer.normalize_str, chunks.cast(pa.string()).to_pylist())
        )
        separators = np.flatnonzero(
            np.frombuffer(f"{text} ".encode(), np.uint8) <= 0x20
        )
        return " ".join([*self._piece.findall(text), ""]), separators - np.arange(
            len(separators)
        )


def build_fast_encoder(tokenizer: Tokenizer, definition: dict) -> ByteRanks | None:
    """Return a fast encoder for a supported tokenizer with ids in merge order, otherwise None."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    special_tokens = {
        token["content"]: token["id"] for token in definition["added_tokens"]
    }
    if model["type"] != "BPE" or not special_tokens:
        return None
    merge_ids = [model["vocab"].get("".join(pair)) for pair in model["merges"]]
    if merge_ids != list(
        range(512 if model["end_of_word_suffix"] else 256, len(model["vocab"]))
    ):
        return None
    steps = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    match steps, definition["normalizer"], model["end_of_word_suffix"]:
        case (
            [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}],
            None,
            None,
        ):
            return ByteRanks(model["vocab"], special_tokens, _BYTE_LEVEL_SPLIT)
        case (
            [
                {
                    "type": "Split",
                    "behavior": "Removed",
                    "invert": True,
                    "pattern": {"Regex": pattern},
                },
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ],
            dict(),
            str(),
        ) if pattern.endswith(r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"):
            return WordEndRanks(tokenizer, special_tokens, pattern)
    return None
