"""Document-level counts used by quality heuristics written as Spark expressions."""

import numpy as np
import pyarrow as pa

from roomtally.llm.support import arrays
from roomtally.llm.support.texts import Texts, Words

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
STYLE_COUNTS = (
    "n_letters",
    "n_ascii_letters",
    "n_capitals",
    "n_exclamations",
    "n_lettered_words",
    "n_distinct_words",
    "n_echoed_words",
    "n_function_words",
)

SYMBOLS = b"#*$%&|<>"

# Frequent function words of English, French, German, Spanish, Italian, Portuguese and Dutch.
FUNCTION_WORDS = """
    the of and to a in is that it for on with as was be by are this from
    le la les de des du et un une en est que qui dans pour pas sur par
    der die das und den dem ein eine ist zu von mit nicht auf für sich im
    el los las y del con por para una no se su al lo es
    il di che e non per o os do da em um não het van een op te
"""

_FUNCTION_HASHES = np.unique(Words(Texts(pa.array([FUNCTION_WORDS]))).hashes)
_IS_SYMBOL = np.array([byte in SYMBOLS for byte in range(256)])


def compute_base_counts(texts: Texts, words: Words) -> dict[str, np.ndarray]:
    """Count words, code points in words, symbols, duplicate lines and repeated words per text.

    A duplicate line contains at least one word and equals an earlier line. A repeated word is part
    of a word trigram that occurs at least twice in the text.
    """
    word_bytes = arrays.row_sums(words.stops - words.starts, words.bounds)
    return {
        "n_words": words.counts,
        "word_chars": word_bytes - texts.count(texts.data & 0xC0 == 0x80),
        "n_symbols": texts.count(_IS_SYMBOL.take(texts.data)),
        "n_dup_lines": _count_repeated_lines(texts, words),
        "n_repeat_words": _count_repeated_words(words, 3),
    }


def compute_style_counts(texts: Texts, words: Words) -> dict[str, np.ndarray]:
    """Count characters and words by category. Any non-ASCII character counts as a letter."""
    is_ascii_letter = (texts.data | 32) - ord("a") < 26
    is_letter = is_ascii_letter | (texts.data >= 0xC0)
    has_letter = np.logical_or.reduceat(is_letter, words.starts)
    _, is_duplicate = arrays.flag_duplicates(
        _salt_hashes_by_text(words.hashes, words.bounds)
    )
    lookup_indices = np.searchsorted(_FUNCTION_HASHES[:-1], words.hashes)
    is_function_word = _FUNCTION_HASHES[lookup_indices] == words.hashes
    is_consecutive_repeat = ~arrays.run_starts(words.hashes, words.bounds)
    return {
        "n_letters": texts.count(is_letter),
        "n_ascii_letters": texts.count(is_ascii_letter),
        "n_capitals": texts.count(texts.data - ord("A") < 26),
        "n_exclamations": texts.count(texts.data == ord("!")),
        "n_lettered_words": arrays.row_sums(has_letter, words.bounds),
        "n_distinct_words": arrays.row_sums(~is_duplicate, words.bounds),
        "n_echoed_words": arrays.row_sums(is_consecutive_repeat, words.bounds),
        "n_function_words": arrays.row_sums(is_function_word, words.bounds),
    }


def _salt_hashes_by_text(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Salt hashes with their row index so that they match only within the same text."""
    return hashes + np.repeat(arrays.mix64(np.arange(len(bounds) - 1)), np.diff(bounds))


def _count_repeated_lines(texts: Texts, words: Words) -> np.ndarray:
    newlines = np.flatnonzero(texts.data == ord("\n"))
    starts = np.sort(np.concatenate([texts.bounds[:-1], newlines + 1]))
    stops = np.sort(np.concatenate([texts.bounds[1:], newlines]))
    has_words = np.searchsorted(words.starts, starts) < np.searchsorted(
        words.starts, stops
    )
    starts = starts[has_words]
    stops = stops[has_words]
    bounds = np.searchsorted(starts, texts.bounds)
    _, is_duplicate = arrays.flag_duplicates(
        _salt_hashes_by_text(arrays.hash_spans(texts.data, starts, stops), bounds)
    )
    return arrays.row_sums(is_duplicate, bounds)


def _count_repeated_words(words: Words, width: int) -> np.ndarray:
    shingles, bounds = words.shingles(width)
    is_repeated, _ = arrays.flag_duplicates(_salt_hashes_by_text(shingles, bounds))
    starts = arrays.concat_ranges(words.bounds[:-1], np.diff(bounds))[is_repeated]
    is_covered = np.zeros(len(words.hashes), bool)
    for offset in range(width):
        is_covered[starts + offset] = True
    return arrays.row_sums(is_covered, words.bounds)
