"""Licence detection by sentence matching (based on German, Manabe and Inoue, 2010).

Each text is split into sentences, which are normalised and mapped to the ids of the known licence
sentences they contain. The resulting id sequence is then matched against an ordered list of rules.
The scan runs in a single pass using built-in string functions, with no Python UDFs or shuffles.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtally.llm.licenses import catalog

# Split on blank lines or terminal punctuation followed by whitespace, except "v." and "inc.".
_SENTENCE_END_PATTERN = r"[.!?](?<!\bv\.)(?<!\binc\.)\s|\n[^\p{L}\p{N}\n]*+\n"

_WORD_PATTERN = r"\p{L}{2}"

# Placeholder for unmatched sentences. Known sentences are encoded as <id> and licences as [name].
_UNMATCHED_SENTENCE_ID = "-"


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``license``, ``category``, ``licenses`` and ``sentence_ids`` for each row.

    ``licenses`` lists SPDX identifiers (or Public-Domain, All-Rights-Reserved or Unknown) in order
    of appearance, and ``license`` is the most restrictive of them. Texts with no licence, including
    null or empty texts, get empty arrays and nulls. Texts are never truncated. Duplicate rows and
    null ids pass through, and other columns are ignored.
    """
    text = F.col("text")
    sequence = F.col("sequence")
    licenses = F.col("licenses")
    sentences = F.transform(F.split(text, _SENTENCE_END_PATTERN), _normalize_sentence)
    sentence_ids = F.array_join(F.transform(sentences, _match_sentence_ids), "")
    matched_licenses = F.regexp_extract_all(_apply_rules(sequence), F.lit(r"\[(.+?)\]"))

    rules_by_strictness = sorted(
        catalog.RULES, key=lambda rule: catalog.CATEGORIES.index(rule.category)
    )
    categories = {rule.license: rule.category for rule in rules_by_strictness}
    strictest_license = F.get(F.array_intersect(F.lit(list(categories)), licenses), 0)
    category_map = F.map_from_arrays(
        F.lit(list(categories)), F.lit(list(categories.values()))
    )
    return (
        docs.select("doc_id", F.lower("text").alias("text"))
        .select(
            "doc_id",
            F.when(_has_cue(text), sentence_ids).otherwise("").alias("sequence"),
        )
        .withColumn("licenses", F.array_distinct(matched_licenses))
        .select(
            "doc_id",
            strictest_license.alias("license"),
            F.try_element_at(category_map, strictest_license).alias("category"),
            licenses,
            F.regexp_extract_all(sequence, F.lit("<(.+?)>")).alias("sentence_ids"),
        )
    )


def _has_cue(text: Column) -> Column:
    return reduce(operator.or_, map(text.contains, catalog.CUES))


def _normalize_sentence(sentence: Column) -> Column:
    """Normalise a sentence for matching. Return null if it has no words, or "" if it has no cue."""
    normalized = F.regexp_replace(sentence, r"©|\(c\)(?= \d{4})", " copyright ")
    normalized = F.regexp_replace(normalized, r"(?<=\d)\+", " or later")
    normalized = F.regexp_replace(normalized, r"(?<!\d)\.|\.(?!\d)", " ")
    normalized = F.trim(F.regexp_replace(normalized, r"[^\p{L}\p{N}.]+", " "))
    normalized = F.replace(normalized, F.lit("licenc"), F.lit("licens"))
    normalized_or_null = F.when(normalized.rlike(_WORD_PATTERN), normalized)
    return F.when(_has_cue(sentence), normalized_or_null).when(
        sentence.rlike(_WORD_PATTERN), ""
    )


def _match_sentence_ids(sentence: Column) -> Column:
    """Concatenate the ids of all matching sentence patterns, ordered by match position.

    Several patterns can match because notices often run together without punctuation.
    """
    matches = F.array(
        *(
            F.struct(
                F.regexp_instr(sentence, F.lit(pattern)).alias("at"), F.lit(f"<{name}>")
            )
            for name, pattern in catalog.SENTENCE_PATTERNS.items()
        )
    )
    matched_ids = F.array_join(
        F.sort_array(F.filter(matches, lambda hit: hit["at"] > 0))["col2"], ""
    )
    fallback_id = F.when(
        sentence.rlike(catalog.UNKNOWN_GRANT_PATTERN), "<unknown>"
    ).otherwise(_UNMATCHED_SENTENCE_ID)
    first_non_empty = F.get(F.array_remove(F.array(matched_ids, fallback_id), ""), 0)
    return F.when(sentence == "", _UNMATCHED_SENTENCE_ID).when(
        sentence.isNotNull(), first_non_empty
    )


def _apply_rules(sequence: Column) -> Column:
    for rule in catalog.RULES:
        parts = (
            f"(?:<{name[:-1]}>)?" if name.endswith("?") else f"<{name}>"
            for name in rule.sentences.split()
        )
        # Treat an "all rights reserved" copyright line directly before a grant as part of the grant.
        pattern = f"(?:<copyright><reserved>)?{''.join(parts)}"
        sequence = F.regexp_replace(sequence, pattern, f"[{rule.license}]")
    return sequence
