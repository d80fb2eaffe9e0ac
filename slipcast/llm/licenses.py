"""Find licence notices and texts by the Dice coefficient of word bigrams, in SQL expressions alone.

The scan is one projection: the templates are literals of the plan, and nothing is joined or shuffled. One pass over a
text's words finds the bigrams that it has in common with any template. No passage has others, so only a text with
enough of them for some template is cut into passages and windows.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence
from itertools import pairwise

import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    array_sort,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    concat,
    exists,
    expr,
    forall,
    from_json,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from slipcast.llm.license_templates import TEMPLATES, LicenseTemplate

MAX_TEMPLATE_CHARS = 8 << 20
NON_WORD_PATTERN = r"[^\p{L}\p{N}]+"
WORD_SPAN_PATTERN = r"[\p{L}\p{N}]*[^\p{L}\p{N}]*"
SENTENCE_END_PATTERN = r"[.!?]\s"
SENTENCE_BREAK_PATTERN = rf"[\n\r]|{SENTENCE_END_PATTERN}"
# A version becomes one word: 2.0 is the same as 2, and 2.1 has nothing in common with it.
VERSION_REPLACEMENTS = (
    (r"\.(?<=[0-9]\.)0(?!\.?[0-9])", ""),
    (r"\.(?<=[0-9]\.)(?=[0-9])", "point"),
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_dice: float = 0.8,
) -> DataFrame:
    """One row per input row: the ``licenses`` found in its text, and the best supported one with its ``dice``.

    A text is compared as a whole, sentence by sentence, and by runs of sentences that read like a template, so a
    notice or a file header is found inside a long document. Case, punctuation and the spelling "licence" are
    ignored. Each such passage takes its closest template if that reaches ``min_dice``. ``license`` is that of the
    passage which shares the most bigrams with its template. Ties go to the closer match, then to the first name.

    Other words in a notice's sentence do not hide it: each template is also compared with the windows of its own
    length that start at one of its bigrams. A window may span lines, but a full stop only if its template has several
    sentences. It counts as a passage unless an overlapping window matches some of the same bigrams more closely.

    A passage or window that lacks one of a template's marks does not match it however close it is otherwise, so an
    unknown licence or version is not taken for a known one.

    Without a match, as for a null or empty text, ``license`` and ``dice`` are null and ``licenses`` is empty. A null
    ``doc_id`` and repeated rows pass through, other columns are ignored, and an empty table gives an empty result.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1.")
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError("The templates are too large to travel with every task.")
    compiled = [_compile_template(template) for template in templates]
    if not compiled or not all(template["bigrams"] for template in compiled):
        raise ValueError("A scan needs templates, each of at least two words.")
    fields = "license: string, bigrams: array<string>, marks: array<string>, n_words: int, is_sentence: boolean"
    table = from_json(lit(json.dumps(compiled)), f"array<struct<{fields}>>")
    known = _to_sql_list(
        bigram for template in compiled for bigram in template["bigrams"]
    )
    vocabulary = _to_sql_list(
        word
        for template in compiled
        for bigram in template["bigrams"]
        for word in bigram.split()
    )

    lowered = replace(lower("text"), lit("licenc"), lit("licens"))
    for pattern, replacement in VERSION_REPLACEMENTS:
        lowered = regexp_replace(lowered, pattern, replacement)
    sentences = transform(
        split("text", SENTENCE_BREAK_PATTERN),
        lambda part: regexp_replace(part, NON_WORD_PATTERN, " "),
    )
    places = expr(
        f"filter(sequence(0, size(words) - 1), at -> words[at] IN {vocabulary} AND get(words, at + 1) IN {vocabulary})"
    )
    in_common = array_distinct(transform("places", _bigram_at))
    has_enough = exists(
        table,
        lambda template: _can_reach_min_dice(col("in_common"), template, min_dice),
    )
    is_mostly_known = expr(
        f"transform(bigrams, own -> 2 * size(filter(own, one -> one IN {known})) >= size(own))"
    )
    # Sentences that do not read like a template become the breaks between runs.
    in_runs = zip_with(
        "sentences",
        is_mostly_known,
        lambda sentence, stays: when(stays, sentence).otherwise("\n"),
    )
    passages = concat(
        "sentences",
        split(array_join(in_runs, " "), "\n"),
        array(array_join("sentences", " ")),
    )
    closest = transform(
        transform(array_distinct(passages), _distinct_bigrams),
        lambda own: _best_match(own, table, min_dice),
    )
    possible = F.filter(
        table,
        lambda template: _can_reach_min_dice(col("in_common"), template, min_dice),
    )
    windows = _let(possible, lambda some: _window_matches(some, min_dice))
    ranked = transform(
        "matches",
        lambda match: struct(-match.shared, -match.dice, match.alias("match")),
    )
    best = array_min(ranked).match
    return (
        docs.select("doc_id", lowered.alias("text"))
        .withColumn("words", split("text", NON_WORD_PATTERN))
        .withColumn("places", places)
        .withColumn("in_common", in_common)
        .withColumn("has_enough", has_enough)
        .select(
            "doc_id",
            when(col("has_enough"), sentences).alias("sentences"),
            when(col("has_enough"), windows).alias("windows"),
        )
        .withColumn("bigrams", transform("sentences", _distinct_bigrams))
        .select(
            "doc_id",
            coalesce(concat(array_compact(closest), "windows"), array()).alias(
                "matches"
            ),
        )
        .select(
            "doc_id",
            best.license.alias("license"),
            best.dice.alias("dice"),
            array_sort(array_distinct("matches.license")).alias("licenses"),
        )
    )


def _tokenize_template(text: str) -> list[str]:
    """A template's words, normalised as the scan does with the texts."""
    for pattern, replacement in (
        *VERSION_REPLACEMENTS,
        ("licenc", "licens"),
        (NON_WORD_PATTERN, " "),
    ):
        text = regex.sub(pattern, replacement, text.lower())
    return text.split()


def _compile_template(template: LicenseTemplate) -> dict:
    words = _tokenize_template(template.text)
    return {
        "license": template.license,
        "bigrams": sorted(set(map(" ".join, pairwise(words)))),
        "marks": sorted(
            {
                " ".join(pair)
                for mark in template.marks
                for pair in pairwise(_tokenize_template(mark))
            }
        ),
        "n_words": len(words),
        "is_sentence": not regex.search(SENTENCE_END_PATTERN, template.text.strip()),
    }


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once, however often ``use`` reads it."""
    return transform(array(value), lambda known: use(known))[0]


def _bigram_at(place: Column) -> Column:
    return array_join(F.slice("words", place + 1, 2), " ")


def _has_required_phrases(bigrams: Column, template: Column) -> Column:
    return forall(template.marks, lambda mark: array_contains(bigrams, mark))


def _can_reach_min_dice(bigrams: Column, template: Column, min_dice: float) -> Column:
    """Whether a passage made of just the template's share of these bigrams would reach ``min_dice``."""

    def reaches(n_shared: Column) -> Column:
        return 2 * n_shared / (n_shared + size(template.bigrams)) >= min_dice

    n_shared = size(array_intersect(template.bigrams, bigrams))
    return (
        reaches(size(bigrams))
        & _has_required_phrases(bigrams, template)
        & reaches(n_shared)
    )


def _to_sql_list(values: Iterable[str]) -> str:
    """The values hold only letters, digits and spaces, so they need no escaping."""
    return "(" + ", ".join(f"'{value}'" for value in sorted(set(values))) + ")"


def _distinct_bigrams(passage: Column) -> Column:
    """The distinct bigrams of words with spaces between them. Looking ahead lets the matches overlap."""
    spaced = concat(lit(" "), regexp_replace(passage, "  +", " "))
    return array_distinct(regexp_extract_all(spaced, lit(" (?=([^ ]+ [^ ]+))"), 1))


def _best_match(bigrams: Column, templates: Column, min_dice: float) -> Column:
    """A passage's best match as ``license``, ``dice`` and ``shared`` bigrams, or null."""

    def dice(n_shared: Column, template: Column) -> Column:
        return 2 * n_shared / (size(bigrams) + size(template.bigrams))

    def could_match(template: Column) -> Column:
        most = dice(least(size(bigrams), size(template.bigrams)), template)
        return (most >= min_dice) & _has_required_phrases(bigrams, template)

    def scored(template: Column) -> Column:
        n_shared = size(array_intersect(bigrams, template.bigrams))
        return struct(template.alias("template"), n_shared.alias("shared"))

    def ranked(score: Column) -> Column:
        value = dice(score.shared, score.template)
        match = struct(
            score.template.license.alias("license"),
            value.alias("dice"),
            score.shared.alias("shared"),
        )
        return when(value >= min_dice, struct(-value, match.alias("match")))

    return array_min(
        transform(transform(F.filter(templates, could_match), scored), ranked)
    ).match


def _window_matches(templates: Column, min_dice: float) -> Column:
    """The matches of the windows of ``text`` that start at ``places``, less those that a closer one explains."""

    def closest(spans: Column) -> Column:
        found = transform(
            "places",
            lambda at, number: _best_window_match(
                spans, at, number, templates, min_dice
            ),
        )
        return F.filter(found, lambda window: window.isNotNull())

    def unbeaten(windows: Column) -> Column:
        reach = array_max(templates.n_words)

        def stays(own: Column, number: Column) -> Column:
            near = F.slice(windows, greatest(number + 1 - reach, lit(1)), 2 * reach + 1)
            return ~exists(near, lambda other: _supersedes(other, own))

        return F.filter(windows, stays).match

    return _let(
        _let(regexp_extract_all("text", lit(WORD_SPAN_PATTERN), 0), closest), unbeaten
    )


def _best_window_match(
    spans: Column, at: Column, number: Column, templates: Column, min_dice: float
) -> Column:
    """The best window from word ``at``, entry ``number`` of ``places``, or null. A span is a word and its gap."""

    def could_match(template: Column) -> Column:
        n_needed = greatest(
            ceil(min_dice * size(template.bigrams) - 1e-9).cast("int"), lit(1)
        )
        is_dense = get("places", number + n_needed - 1) < at + template.n_words - 1
        return when(is_dense, array_contains(template.bigrams, _bigram_at(at)))

    def scored(template: Column) -> Column:
        window = array_join(F.slice(spans, at + 1, template.n_words), "")
        window = when(
            template.is_sentence, split(window, SENTENCE_END_PATTERN)[0]
        ).otherwise(window)
        return _let(
            _distinct_bigrams(regexp_replace(window, NON_WORD_PATTERN, " ")),
            lambda bigrams: ranked(bigrams, template),
        )

    def ranked(bigrams: Column, template: Column) -> Column:
        shared = array_intersect(bigrams, template.bigrams)
        n_wanted = size(template.bigrams)
        # A window that ends early counts at full size, or the mere beginning of a notice would pass for all of it.
        dice = 2 * size(shared) / (greatest(size(bigrams), n_wanted) + n_wanted)
        match = struct(
            template.license.alias("license"),
            dice.alias("dice"),
            size(shared).alias("shared"),
        )
        rank = struct(-dice, -size(shared), template.license)
        fields = {
            "rank": rank,
            "start": at,
            "end": at + template.n_words,
            "bigrams": shared,
            "match": match,
        }
        is_match = (dice >= min_dice) & _has_required_phrases(bigrams, template)
        return when(
            is_match, struct(*[value.alias(name) for name, value in fields.items()])
        )

    return array_min(transform(F.filter(templates, could_match), scored))


def _supersedes(other: Column, own: Column) -> Column:
    overlaps = (other.start < own.end) & (own.start < other.end)
    return (
        overlaps & (other.rank < own.rank) & arrays_overlap(other.bigrams, own.bigrams)
    )
