"""Mask personal data (PII) and the words from which it could be inferred.

Regex patterns detect the protected entities. Corpus statistics then measure how much each word in a
document discloses about the entities in that document (Sánchez and Batet, "C-sanitized", 2016):

    disclosure = PMI(entity; word) / IC(entity),   IC(entity) = -log P(entity)

The score is 0 for an unrelated word and 1 for a word that occurs only with the entity. A word that reaches
the threshold is generalised to a prefix, or removed if the prefix also reaches the threshold.
Only built-in Spark functions are used.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestcast.functions.values import evaluate_once
from harvestcast.llm.frames import (
    content_digest,
    prepare_for_skew_join,
    materialise,
    text_or_empty,
    enrich_from_lookup,
    with_struct_fields,
    workspace,
)
from harvestcast.llm.spans import running_max_end, find_match_spans, replace_spans

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
REDACTION_PLACEHOLDER = "[REMOVED]"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_valid_ipv4(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_valid_card_number(value: Column) -> Column:
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    reversed_digits = F.split(F.reverse(_extract_digits(value)), "").cast("array<int>")
    luhn = F.transform(
        reversed_digits,
        lambda digit, i: F.when(i % 2 == 1, doubled[digit]).otherwise(digit),
    )
    return F.length(_extract_digits(value)).between(13, 19) & (
        F.aggregate(luhn, F.lit(0), lambda acc, x: acc + x) % 10 == 0
    )


@dataclass(frozen=True)
class EntityPattern:
    """Entity detector for matches of a Java regex `pattern` that pass `valid`; `identity` gives their entity key."""

    kind: str
    pattern: str
    valid: Callable[[Column], Column] = lambda value: F.lit(True)
    identity: Callable[[Column], Column] = F.lower
    needs: str = ""

    def mentions(self, text: Column) -> Column:
        return F.transform(
            F.filter(
                find_match_spans(text, self.pattern, self.needs),
                lambda match: self.valid(match["value"]),
            ),
            lambda match: F.struct(
                _make_span(
                    match["start"],
                    match["end"],
                    F.lit(self.kind),
                    F.lit(f"[{self.kind.upper()}]"),
                ).alias("span"),
                F.concat(F.lit(f"{self.kind}:"), self.identity(match["value"])).alias(
                    "entity"
                ),
            ),
        )


# The possessive quantifiers and lookbehinds do not change what matches. They prevent quadratic
# backtracking and stack overflows on long runs of letters or digits.
BASE_PATTERNS = (
    EntityPattern(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
    ),
    EntityPattern("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_valid_ipv4),
    EntityPattern(
        "card", r"[0-9](?:[\x20-]?[0-9])++", _is_valid_card_number, _extract_digits
    ),
    EntityPattern(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
        _extract_digits,
        "+",
    ),
)


@dataclass(frozen=True)
class DisclosurePolicy:
    """Settings for which entities to protect and when to mask words that disclose them.

    A word is masked if its disclosure score is at least `threshold`. Every word is scored against every
    entity in its text. If they co-occur in fewer than `firm_support` distinct texts, the score is smoothed
    by adding one to the word's document frequency. A masked word is generalised to its first
    `stem_letters` letters plus an asterisk, or removed if that prefix also reaches the threshold or is the
    whole word. `protected` lists additional names or phrases to treat as entities.
    """

    threshold: float = 0.8
    firm_support: int = 3
    stem_letters: int = 3
    protected: tuple[str, ...] = ()

    @property
    def patterns(self) -> tuple[EntityPattern, ...]:
        phrases = "|".join(
            map(re.escape, sorted(filter(None, self.protected), key=len, reverse=True))
        )
        phrase_pattern = EntityPattern(
            "protected", rf"(?iu)(?<![\p{{L}}\p{{N}}])(?:{phrases})(?![\p{{L}}\p{{N}}])"
        )
        return (*BASE_PATTERNS, phrase_pattern) if phrases else BASE_PATTERNS

    def mentions(self, text: Column) -> Column:
        return F.concat(*(pattern.mentions(text) for pattern in self.patterns))

    def stem(self, word: Column) -> Column:
        return F.concat(F.substring(word, 1, self.stem_letters), F.lit("*"))

    def terms(self, text: Column) -> Column:
        """Return the text's distinct lowercase words and their generalised prefixes."""
        words = F.transform(
            F.array_distinct(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)),
            lambda word: F.lower(word),
        )
        return evaluate_once(
            words,
            lambda tokens: F.array_union(
                tokens, F.transform(tokens, lambda word: self.stem(word))
            ),
        )


def sanitise(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Add the `private_spans` detected in each row's `text`, and `sanitised_text` with those spans replaced.

    Spans are (start, end, kind, replacement), with code point offsets, sorted by start. The kind is that
    of the pattern, or `generalised` or `removed` for a disclosing word. Spans from different patterns may
    overlap. Existing columns with either output name are overwritten; all others are passed through.

    Documents without entities are unchanged. Null text is treated as empty. Duplicate rows and texts
    count towards every probability and get identical results. Texts are never truncated.
    Empty input returns an empty result.
    """
    texts = docs.select(text_or_empty().alias("text"))
    with workspace(docs.sparkSession) as scratch:
        pii_texts = scratch.table(_find_texts_with_entities(texts, policy))
        text_entities = scratch.table(_with_entity_counts(pii_texts))
        cooccurrences = text_entities.select(
            "key",
            "copies",
            F.explode(policy.terms(F.col("text"))).alias("term"),
            "entities",
        ).select("key", "copies", "term", F.inline("entities"))
        num_docs = texts.count()
        candidates = scratch.table(
            _find_candidate_terms(texts, cooccurrences, num_docs, policy)
        )
        disclosing_terms = candidates.join(
            _find_disclosing_terms(candidates, num_docs, policy),
            ["entity", "term"],
            "left_semi",
        )
        word_spans = _find_disclosing_spans(
            text_entities,
            scratch.table(disclosing_terms.select("key", "term").distinct()),
            policy,
        )
        all_spans = F.concat(
            F.col("mentions")["span"], F.coalesce("word_spans", F.array())
        )
        spans = materialise(
            pii_texts.join(word_spans, "key", "left").select(
                "key", _sort_and_filter_spans(all_spans).alias("spans")
            ),
            "spans",
        )

    def redact(lookup_row: Column) -> Column:
        return F.struct(
            F.coalesce(lookup_row["spans"], F.array()).alias("private_spans"),
            replace_spans(text_or_empty(), lookup_row["spans"]).alias("sanitised_text"),
        )

    # Re-evaluating the patterns is cheaper than shuffling the many texts that have no matches.
    has_pii = F.size(policy.mentions(text_or_empty())) > 0
    redacted = enrich_from_lookup(
        docs.filter(has_pii),
        content_digest(text_or_empty()),
        spans.hint("merge"),
        redact,
    )
    return redacted.unionByName(
        with_struct_fields(
            docs.filter(~has_pii), redact(F.lit(None).cast(spans.schema.toNullable()))
        )
    )


def _make_span(start: Column, end: Column, kind: Column, replacement: Column) -> Column:
    return F.struct(
        start.alias("start"),
        end.alias("end"),
        kind.alias("kind"),
        replacement.alias("replacement"),
    )


def _find_texts_with_entities(texts: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Return one row per distinct text that mentions an entity, with key, text, mentions and copies."""
    mentions = policy.mentions(F.col("text"))
    # Use explode to drop texts without mentions; a row filter would make Spark evaluate the patterns twice.
    matched = texts.select(
        "text",
        F.explode(F.filter(F.array(mentions), lambda m: F.size(m) > 0)).alias(
            "mentions"
        ),
    )
    return matched.groupBy(content_digest(F.col("text")).alias("key")).agg(
        F.first("text").alias("text"),
        F.first("mentions").alias("mentions"),
        F.count("*").alias("copies"),
    )


def _with_entity_counts(pii_texts: DataFrame) -> DataFrame:
    """Return each text with its `entities` and their document counts.

    Entities that occur in exactly the same texts have the same statistics. They are merged so that a text
    such as an address directory does not produce a cross product of all its addresses and words.
    """
    mentions = pii_texts.select(
        "key",
        "copies",
        F.explode(F.array_distinct(F.col("mentions")["entity"])).alias("name"),
    )
    entities = mentions.groupBy("name").agg(
        F.bit_xor(F.xxhash64("key")).alias("entity"),
        F.sum("copies").alias("entity_docs"),
    )
    by_text = mentions.join(prepare_for_skew_join(entities, "name"), "name").groupBy(
        "key"
    )
    entity_sets = by_text.agg(
        F.collect_set(F.struct("entity", "entity_docs")).alias("entities")
    )
    return pii_texts.select("key", "text", "copies").join(entity_sets, "key")


def _disclosure_score(joint_docs: Column, term_docs: Column, num_docs: int) -> Column:
    information_content = F.log(F.lit(float(num_docs)) / F.col("entity_docs"))
    return F.try_divide(
        information_content + F.log(joint_docs / term_docs), information_content
    )


def _find_candidate_terms(
    texts: DataFrame, cooccurrences: DataFrame, num_docs: int, policy: DisclosurePolicy
) -> DataFrame:
    """Return the co-occurrences that could reach the threshold, with corpus-wide document frequency `term_docs`.

    Pruned terms are too common to reach the threshold even if they occurred in all of the entity's documents.
    """
    terms = texts.select(F.explode(policy.terms(F.col("text"))).alias("term"))
    doc_frequencies = terms.groupBy("term").agg(F.count("*").alias("term_docs"))
    max_score = _disclosure_score(
        F.least("entity_docs", "term_docs"), F.col("term_docs"), num_docs
    )
    return cooccurrences.join(
        prepare_for_skew_join(doc_frequencies, "term"), "term"
    ).filter(max_score >= policy.threshold)


def _find_disclosing_terms(
    candidates: DataFrame, num_docs: int, policy: DisclosurePolicy
) -> DataFrame:
    """Return the (entity, term) pairs whose disclosure score is at least the threshold."""
    joint_counts = candidates.groupBy("entity", "entity_docs", "term", "term_docs").agg(
        F.sum("copies").alias("joint_docs"), F.count("*").alias("support")
    )
    smoothed_term_docs = F.col("term_docs") + (
        F.col("support") < policy.firm_support
    ).cast("long")
    return joint_counts.filter(
        _disclosure_score(F.col("joint_docs"), smoothed_term_docs, num_docs)
        >= policy.threshold
    )


def _find_disclosing_spans(
    texts: DataFrame, disclosing_terms: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Return the spans of each text's disclosing words, with their replacements."""
    stems = disclosing_terms.select(
        "key", F.col("term").alias("stem"), F.lit(True).alias("stem_tells")
    )
    words = (
        texts.join(disclosing_terms, "key", "left_semi")
        .select("key", F.inline(find_match_spans(F.col("text"), WORD_PATTERN)))
        .withColumn("term", F.lower("value"))
        .join(disclosing_terms, ["key", "term"], "left_semi")
        .withColumn("stem", policy.stem(F.col("term")))
        .join(stems, ["key", "stem"], "left")
    )
    can_generalise = F.col("stem_tells").isNull() & (
        F.length("term") > policy.stem_letters
    )
    kind = F.when(can_generalise, "generalised").otherwise("removed")
    replacement = F.when(can_generalise, F.col("stem"))
    span = _make_span(
        F.col("start"), F.col("end"), kind, replacement.otherwise(REDACTION_PLACEHOLDER)
    )
    return words.groupBy("key").agg(F.collect_list(span).alias("word_spans"))


def _sort_and_filter_spans(spans: Column) -> Column:
    """Sort spans by start, longest first on ties, and drop word spans contained in an entity span."""

    def is_word(span: Column) -> Column:
        return span["kind"].isin("generalised", "removed")

    def with_sort_key(span: Column) -> Column:
        return F.struct(
            span["start"],
            (-span["end"]).alias("longest"),
            is_word(span).alias("word"),
            span.alias("span"),
        )

    def drop_contained_words(sorted_spans: Column) -> Column:
        return evaluate_once(
            running_max_end(sorted_spans),
            lambda max_ends: F.filter(
                sorted_spans,
                lambda span, i: ~is_word(span) | (span["end"] > max_ends[i]),
            ),
        )

    return evaluate_once(
        F.sort_array(F.transform(spans, with_sort_key))["span"], drop_contained_words
    )
