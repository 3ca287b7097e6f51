"""Reject documents that do not look like their language, in DataFrame operations alone.

A document's histograms of character classes and of common words are compared with its language's
reference by Jensen-Shannon distance. Shouting, tables and markup shift the first; keyword lists
and text in another language shift the second.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.frames import (
    WORD_PATTERN,
    array_sum,
    carried,
    prepare_join_side,
    evaluate_once,
    restore_columns,
    checkpoint_frame,
)
from lapsewatch.operators.ordering import top_k

NUM_COMMON_WORDS = 16
SYMBOL_PATTERN = r"[#*$%&|<>]"

_DOCUMENT_WEIGHT_SCALE = 1_000_000
_FULL_VOCABULARY = 100
_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
# The character classes: small letters, white space, stops, capitals, digits, and letters without
# case. All other characters form a last class.
_CHAR_CLASS_PATTERNS = (
    r"\p{Ll}",
    _WHITESPACE_PATTERN,
    r"[.,;:]",
    r"\p{Lu}",
    r"\p{N}",
    r"[\p{L}\p{M}]",
)


@dataclass(frozen=True)
class QualityRules:
    """When a document is rejected.

    The base rules want ``min_words`` words, of which at most ``max_repeat_percent`` lie in windows
    of ``repeat_window`` words that occur twice or more.

    A distance counts only from ``min_measured_chars`` characters or ``min_measured_words`` words
    on. Even then a short sample strays from its distribution by chance, so the squared limit is
    widened by ``chance_allowance`` times the divergence that chance alone is expected to cause.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_char_distance: float = 0.2
    max_word_distance: float = 0.25
    min_measured_chars: int = 100
    min_measured_words: int = 50
    chance_allowance: float = 2.0


def build_language_references(
    docs: DataFrame,
    common_words: int = NUM_COMMON_WORDS,
    max_letters: int = 5,
    min_documents: int = 10,
    language_column: str = "lang",
    text_column: str = "text",
) -> DataFrame:
    """Learn one reference per ``language`` from all given documents, trusted or raw.

    ``class_shares`` holds the median document's share of each character class. ``common`` lists the
    language's function words, taken to be its most frequent words of up to ``max_letters`` letters,
    in lower case. ``word_shares`` holds their shares, followed by that of all other words. Null and
    languages with fewer than ``min_documents`` non-empty texts get no reference.

    Junk cannot take a reference over. All copies of a text share one vote, and a text weighs in
    the word shares by its number of distinct short words, up to a limit, however long it is.
    """
    texts = docs.select(
        F.col(language_column).alias("language"), F.col(text_column).alias("text")
    )
    texts = _with_duplicate_weights(
        texts.where(F.isnotnull("language") & F.col("text").rlike(WORD_PATTERN))
    )

    # Rounding leaves the exact median at most 1,001 values to count, however large the language.
    medians = [
        F.percentile(
            F.round(F.col("classes")[place] * 1000 / F.col("chars")), 0.5, F.col("vote")
        )
        for place in range(len(_CHAR_CLASS_PATTERNS) + 1)
    ]
    characters = (
        _with_char_class_counts(texts)
        .groupBy("language")
        .agg(F.array(*medians).alias("medians"), F.count("*").alias("documents"))
    )

    counts = checkpoint_frame(_short_word_counts(texts, max_letters))
    totals = counts.groupBy("language").agg(F.sum("count").alias("total"))
    order = [F.desc("count"), "word"]
    first = top_k(
        counts.where(F.isnotnull("word")), "rank", order, common_words, ["language"]
    )
    ranking = F.sort_array(F.collect_list(F.struct("rank", "word", "count")))
    common = (
        first.groupBy("language").agg(ranking.alias("ranking")).join(totals, "language")
    )

    others = F.col("total") - array_sum(F.col("ranking.count"))
    known = characters.where(F.col("documents") >= min_documents)
    return known.join(common, "language", "left").select(
        "language",
        _normalize_counts(F.col("medians")).alias("class_shares"),
        F.col("ranking.word").alias("common"),
        _normalize_counts(F.concat(F.col("ranking.count"), F.array(others))).alias(
            "word_shares"
        ),
    )


def evaluate_quality(
    docs: DataFrame,
    references: DataFrame,
    rules: QualityRules = QualityRules(),
    language_column: str = "lang",
    text_column: str = "text",
) -> DataFrame:
    """Measure every whole text and say whether it is ``kept``.

    Words are runs of anything but ASCII white space. These columns are added, replacing namesakes:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (matches of ``SYMBOL``);
    - ``n_dup_lines``: lines with a word that equal an earlier line;
    - ``n_repeat_words``: words in windows that occur twice or more, the first time included;
    - ``base_failed``: too few words, or too many of them repeated;
    - ``kept``: the base rules hold and neither distance exceeds its limit;
    - ``char_distance`` and ``word_distance``: from 0 to 1. A distance is null, and rejects nothing,
      where the text is too short to measure or its language is null or has no reference.

    A null text counts as empty and so fails the base rules. Each row is judged on its own.
    """
    known = prepare_join_side(references)
    longest_list = known.agg(F.max(F.size("common"))).first()[0] or 1
    texts = docs.select(
        carried(docs),
        F.col(language_column).alias("language"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
    ).join(known, "language", "left")
    texts = _with_char_class_counts(texts).withColumn(
        "words", evaluate_once(_words(F.col("text")))
    )
    texts = _with_repeated_words(
        _with_common_word_counts(texts, longest_list), rules.repeat_window
    )

    n_words = F.size("words").cast("long")
    chars = F.col("chars")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    char_distance = _jensen_shannon_distance(
        F.col("classes"), chars, F.col("class_shares")
    )
    word_distance = _jensen_shannon_distance(
        F.col("word_counts"), n_words, F.col("word_shares")
    )
    measures = F.struct(
        n_words.alias("n_words"),
        (
            chars - F.col("classes")[_CHAR_CLASS_PATTERNS.index(_WHITESPACE_PATTERN)]
        ).alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines")))
        .cast("long")
        .alias("n_dup_lines"),
        F.when(chars >= rules.min_measured_chars, char_distance).alias("char_distance"),
        F.when(n_words >= rules.min_measured_words, word_distance).alias(
            "word_distance"
        ),
    )
    measured = texts.withColumn("lines", evaluate_once(lines)).select(
        "*", F.inline(F.array(measures))
    )

    too_repetitive = (
        F.col("n_repeat_words") * 100 > F.col("n_words") * rules.max_repeat_percent
    )
    base_failed = (F.col("n_words") < rules.min_words) | too_repetitive
    char_limit = _adjust_limit_for_sample_size(
        rules.max_char_distance, "class_shares", "chars", rules
    )
    word_limit = _adjust_limit_for_sample_size(
        rules.max_word_distance, "word_shares", "n_words", rules
    )
    strays = (F.col("char_distance") > char_limit) | (
        F.col("word_distance") > word_limit
    )
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return restore_columns(
        measured,
        **{name: F.col(name) for name in counts},
        base_failed=base_failed,
        kept=~base_failed & ~F.coalesce(strays, F.lit(False)),
        char_distance=F.col("char_distance"),
        word_distance=F.col("word_distance"),
    )


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, _WHITESPACE_PATTERN), "")


def _normalize_counts(counts: Column) -> Column:
    return F.transform(counts, lambda count: F.try_divide(count, array_sum(counts)))


def _with_duplicate_weights(texts: DataFrame) -> DataFrame:
    """Add each row's ``vote``. The copies of a text share a single one."""
    keyed = texts.withColumn("content", F.xxhash64("text"))
    copied = prepare_join_side(
        keyed.groupBy("language", "content").count().where(F.col("count") > 1)
    )
    vote = F.ceil(_DOCUMENT_WEIGHT_SCALE / F.coalesce("count", F.lit(1))).alias("vote")
    return keyed.join(copied, ["language", "content"], "left").select(
        *texts.columns, vote
    )


def _extract_matching_words(pattern: Column) -> Column:
    """The lower-cased words of the ``text`` that the pattern matches in full."""
    bounded = F.concat(
        F.lit(f"{_WHITESPACE_PATTERN}("), pattern, F.lit(f")(?={_WHITESPACE_PATTERN})")
    )
    return F.regexp_extract_all(
        F.concat(F.lit(" "), F.lower("text"), F.lit(" ")), bounded, 1
    )


def _short_word_counts(texts: DataFrame, max_letters: int) -> DataFrame:
    """The weighted ``count`` of each short ``word`` by language, with all other words as null."""
    short = _extract_matching_words(F.lit(rf"[\p{{L}}\p{{M}}]{{1,{max_letters}}}+"))
    vocabulary = F.least(F.size(F.array_distinct("short")), F.lit(_FULL_VOCABULARY))
    times = F.when(F.isnull("word"), F.col("n_words") - F.col("n_short")).otherwise(1.0)
    return (
        texts.withColumn("n_words", evaluate_once(F.size(_words(F.col("text")))))
        .withColumn("short", evaluate_once(short))
        .withColumn(
            "weight",
            evaluate_once(F.ceil(F.col("vote") * vocabulary / F.col("n_words"))),
        )
        .withColumn("n_short", F.size("short"))
        .withColumn(
            "word", F.explode(F.array_append("short", F.lit(None).cast("string")))
        )
        .groupBy("language", "word")
        .agg(F.sum(F.col("weight") * times).alias("count"))
    )


def _with_char_class_counts(texts: DataFrame) -> DataFrame:
    """Add ``chars``, ``classes`` and ``n_symbols``.

    Each class is cut from what the commoner ones have left. Plain spaces go before all others,
    which leaves few and long runs of letters.
    """
    steps = texts.withColumn("rest", F.replace("text", F.lit(" ")))
    for done, pattern in enumerate(_CHAR_CLASS_PATTERNS):
        steps = steps.withColumn(f"left_{done}", F.length("rest"))
        steps = steps.withColumn("rest", F.regexp_replace("rest", f"{pattern}+", ""))
    left = [
        *(F.col(f"left_{done}") for done in range(len(_CHAR_CLASS_PATTERNS))),
        F.length("rest"),
        F.lit(0),
    ]
    classes = [before - after for before, after in pairwise(left)]
    classes[_CHAR_CLASS_PATTERNS.index(_WHITESPACE_PATTERN)] += (
        F.length("text") - left[0]
    )
    counts = F.struct(
        F.length("text").cast("long").alias("chars"),
        F.array(*classes).cast("array<long>").alias("classes"),
        F.regexp_count("rest", F.lit(SYMBOL_PATTERN)).cast("long").alias("n_symbols"),
    )
    return steps.select(*texts.columns, F.inline(F.array(counts)))


def _with_common_word_counts(texts: DataFrame, longest_list: int) -> DataFrame:
    """Add ``word_counts``: how often each common word occurs, and then all other words."""
    found = _extract_matching_words(
        F.concat(F.lit(r"\Q"), F.array_join("common", r"\E|\Q"), F.lit(r"\E"))
    )
    hits = F.size("found")
    # Spelled out rather than in a lambda, the removals run as generated code.
    words = [F.get("common", place) for place in range(longest_list)]
    each = F.array(*[hits - F.size(F.array_remove("found", word)) for word in words])
    counts = F.array_append(
        F.slice(each, 1, F.array_size("common")), F.size("words") - hits
    )
    return texts.withColumn("found", evaluate_once(found)).withColumn(
        "word_counts", evaluate_once(counts)
    )


def _window_hashes(width: int) -> Column:
    """A hash of each window of the ``words``. Each step doubles the hashed span."""

    def widen(hashes: Column, shift: Column) -> Column:
        def combine(first: Column, second: Column) -> Column:
            return F.call_function("shiftleft", first, shift).bitwiseXOR(second)

        count = F.greatest(F.size(hashes) - shift, F.lit(0))
        halves = F.slice(hashes, 1, count), F.slice(hashes, shift + 1, count)
        return F.zip_with(*halves, combine)

    shifts = [
        min(1 << step, width - (1 << step)) for step in range((width - 1).bit_length())
    ]
    of_words = F.transform("words", lambda word: F.xxhash64(word))
    return F.aggregate(F.lit(shifts).cast("array<int>"), of_words, widen)


def _adjacent_duplicates(ordered: str, key: Callable[[Column], Column]) -> Column:
    """The elements of a sorted array that have the same key as a neighbour."""

    def has_twin(element: Column, rank: Column) -> Column:
        return key(element).isin(
            key(F.get(ordered, rank - 1)), key(F.get(ordered, rank + 1))
        )

    return F.filter(ordered, has_twin)


def _with_repeated_words(texts: DataFrame, width: int) -> DataFrame:
    """Add ``n_repeat_words``. Only the windows whose hashes repeat are spelled out and compared.

    To find those, half of each hash is packed with its place into a number, which sorts fastest.
    """

    def spell_out(packed: Column) -> Column:
        place = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        text = F.concat_ws(" ", F.slice("words", place + 1, width))
        return F.struct(text.alias("text"), place.alias("at"))

    def up_to_next(start: Column, rank: Column) -> Column:
        return F.least(F.get("starts", rank + 1) - start, F.lit(width))

    any_repeats = F.size(F.array_distinct("hashes")) < F.size("hashes")
    packed = F.transform("hashes", lambda value, place: F.shiftleft(value, 32) + place)
    suspects = F.transform(
        _adjacent_duplicates("packed", lambda value: F.shiftright(value, 32)), spell_out
    )
    starts = _adjacent_duplicates("spelled", lambda window: window["text"])["at"]
    covered = array_sum(F.transform("starts", up_to_next)).cast("long")
    return (
        texts.withColumn("hashes", evaluate_once(_window_hashes(width)))
        .withColumn("packed", evaluate_once(F.when(any_repeats, F.sort_array(packed))))
        .withColumn("spelled", evaluate_once(F.sort_array(suspects)))
        .withColumn("starts", evaluate_once(F.sort_array(starts)))
        .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)))
    )


def _jensen_shannon_distance(
    counts: Column, total: Column, reference: Column
) -> Column:
    """The Jensen-Shannon distance, to base 2, between a histogram and reference shares."""

    def term(count: Column, expected: Column) -> Column:
        seen = F.try_divide(count, total)
        sides = [
            F.when(share == 0, 0.0).otherwise(
                share * F.log2(2 * share / (seen + expected))
            )
            for share in (seen, expected)
        ]
        return (sides[0] + sides[1]) / 2

    return F.sqrt(F.abs(array_sum(F.zip_with(counts, reference, term))))


def _adjust_limit_for_sample_size(
    limit: float, reference: str, sample_size: str, rules: QualityRules
) -> Column:
    by_chance = F.try_divide(
        F.size(reference) - 1, 8 * math.log(2) * F.col(sample_size)
    )
    return F.sqrt(limit**2 + rules.chance_allowance * by_chance)
