"""Quality filters that reject documents that are too short, repetitive, or atypical of their language.

Divergence is measured as the Jensen-Shannon distance (0 to 1) between a document and a language reference on two
histograms: character classes and the language's most common words. References are fitted on the corpus itself or on
a trusted corpus, so no word lists are needed. Texts are scored within their partitions and are never shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    avg,
    broadcast,
    coalesce,
    col,
    desc,
    get,
    hypot,
    lit,
    log2,
    median,
    row_number,
    sqrt,
    try_divide,
    when,
    zip_with,
)

from foreblock.llm.documents import nest_metadata, collect_languages, unnest_metadata
from foreblock.llm.exchange import settled
from foreblock.llm.kernels.profiles import (
    CHARACTER_CLASSES,
    PROFILES_SCHEMA,
    WORD_COUNTS_SCHEMA,
    Profiler,
    count_words,
)
from foreblock.llm.mapping import map_columns, map_slices

_BASE_COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
# Proportions are quantized to multiples of 1 / _SHARE_STEPS to keep median aggregation state small and sums exact.
_SHARE_STEPS = 10_000


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the document quality filters.

    Attributes:
        min_words: Minimum word count required to pass the base rules.
        max_repeat_percent: Maximum percentage of a document's words in repeated 3-grams allowed by the base rules.
        common_words: Number of word histogram bins, excluding the catch-all bin for other words.
        max_distance: Threshold on the Euclidean norm of the two distances, for long documents.
        noise: Divided by the word count and added to the squared threshold, because histograms of short documents
            have higher variance. Should be about a quarter of ``common_words``.
        min_reference_docs: Minimum distinct documents per reference. Languages with fewer skip the distance check.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    common_words: int = 24
    max_distance: float = 0.25
    noise: float = 6.0
    min_reference_docs: int = 10


@dataclass(frozen=True)
class LanguageReferences:
    """Reference distributions of typical text for each language.

    Attributes:
        common_words: The most frequent words per language, up to ``word_bins`` each.
        histograms: One row per language with enough documents. Safe to broadcast, as the language count is validated.
    """

    common_words: dict[str, list[bytes]]
    word_bins: int
    histograms: DataFrame


def fit_references(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> LanguageReferences:
    """Fit references on the full ``text`` of each row with a non-null ``lang``. Empty input produces no references."""
    labelled = docs.select(_cast_to_string("text"), _cast_to_string("lang")).dropna()
    words_by_lang = _common_words(labelled, rules.common_words)
    profiles = _compute_profiles(
        labelled, words_by_lang, rules.common_words, rules, keep=["lang"]
    )
    return LanguageReferences(
        words_by_lang,
        rules.common_words,
        settled(_build_reference_histograms(profiles, rules)),
    )


def assess_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    references: LanguageReferences | None = None,
) -> DataFrame:
    """Score each row of a DataFrame with ``doc_id`` and ``text`` columns. Words are split on ASCII whitespace.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols`` (markup symbols), ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``kept``, ``reference_lang``, ``class_distance`` and ``word_distance``.

    If ``references`` is omitted, they are fitted on ``docs``; only then is a ``lang`` column required. Each text is
    compared with the language whose common words best cover it, so null or incorrect labels are not penalized.
    Without a reference, the distances are null and only the base rules apply. Null text counts as zero words. Every
    row gets a result, including rows with null or duplicate ids.
    """
    if references:
        input_df = docs.select("doc_id", _cast_to_string("text"))
        histograms = references.histograms
        profiles = _compute_profiles(
            input_df,
            references.common_words,
            references.word_bins,
            rules,
            keep=["doc_id"],
        )
    else:
        # The profiles are small, so materialize them to avoid a third scan of the texts.
        input_df = docs.select(
            "doc_id", _cast_to_string("text"), _cast_to_string("lang")
        )
        words_by_lang = _common_words(input_df, rules.common_words)
        profiles = settled(
            _compute_profiles(
                input_df,
                words_by_lang,
                rules.common_words,
                rules,
                keep=["doc_id", "lang"],
            )
        )
        histograms = _build_reference_histograms(profiles, rules)
    result_cols = [
        "base_failed",
        "kept",
        "reference_lang",
        "class_distance",
        "word_distance",
    ]
    return _apply_quality_rules(profiles, histograms, rules).select(
        "doc_id", *_BASE_COUNT_COLUMNS, *result_cols
    )


def without_junk(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    references: LanguageReferences | None = None,
) -> DataFrame:
    """Filter ``docs`` to the rows that pass :func:`assess_quality`, preserving all columns.

    When ``references`` is provided, this is a single stateless pass, so ``docs`` may be a streaming DataFrame.
    """
    references = references or fit_references(docs, rules)
    profiles = _compute_profiles(
        nest_metadata(docs),
        references.common_words,
        references.word_bins,
        rules,
        keep=["box", "text"],
    )
    return unnest_metadata(
        _apply_quality_rules(profiles, references.histograms, rules).filter("kept"),
        docs,
    )


def jensen_shannon_distance(counts: Column, reference: Column) -> Column:
    """Return the square root of the base-2 Jensen-Shannon divergence. Each histogram must start with its total."""

    def divergence_term(count: Column, reference_count: Column) -> Column:
        p = try_divide(count, counts[0])
        q = try_divide(reference_count, reference[0])
        return (
            sum(
                when(prob == 0, 0.0).otherwise(prob * log2(2 * prob / (p + q)))
                for prob in (p, q)
            )
            / 2
        )

    divergence = aggregate(
        zip_with(counts, reference, divergence_term), lit(0.0), lambda acc, x: acc + x
    )
    return sqrt(F.abs(divergence))


def with_total(counts: Column) -> Column:
    return array_prepend(
        counts.cast("array<double>"),
        aggregate(counts, lit(0.0), lambda acc, x: acc + x),
    )


def _cast_to_string(name: str) -> Column:
    return col(name).cast("string")


def _compute_profiles(
    df: DataFrame,
    words_by_lang: dict[str, list[bytes]],
    word_bins: int,
    rules: QualityRules,
    keep: list[str],
) -> DataFrame:
    """Return each row's ``keep`` columns, base counts, histograms and the language with the best word coverage."""
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    derived_cols = {
        "base_failed": (n_words < rules.min_words) | is_repetitive,
        "reference_lang": get(
            lit(list(words_by_lang)).cast("array<string>"), "language"
        ),
        "classes": with_total(col("classes")),
        "common": with_total(col("common")),
    }
    return map_columns(
        df,
        Profiler(list(words_by_lang.values()), word_bins),
        ["text"],
        PROFILES_SCHEMA,
        keep,
    ).withColumns(derived_cols)


def _apply_quality_rules(
    profiles: DataFrame, histograms: DataFrame, rules: QualityRules
) -> DataFrame:
    scored_df = profiles.join(
        broadcast(histograms), "reference_lang", "left"
    ).withColumns(
        {
            "class_distance": jensen_shannon_distance(
                col("classes"), col("reference_classes")
            ),
            "word_distance": jensen_shannon_distance(
                col("common"), col("reference_common")
            ),
        }
    )
    threshold = sqrt(
        rules.max_distance**2 + try_divide(lit(rules.noise), col("n_words"))
    )
    is_divergent = (
        hypot("class_distance", coalesce("word_distance", lit(1.0))) > threshold
    )
    return scored_df.withColumn(
        "kept", ~col("base_failed") & ~is_divergent.eqNullSafe(True)
    )


def _common_words(df: DataFrame, top_n: int) -> dict[str, list[bytes]]:
    """Return the ``top_n`` most frequent words per language across the corpus, ignoring case and punctuation."""
    partial_counts = map_slices(
        df.select("lang", "text").dropna(), count_words, "text", WORD_COUNTS_SCHEMA
    )
    word_counts = partial_counts.groupBy("lang", "word").agg(
        F.sum("count").alias("count")
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "word"))
    top_words = settled(
        word_counts.withColumn("rank", rank).filter(col("rank") <= top_n)
    )
    words_by_lang = {lang: [] for lang in collect_languages(top_words)}
    for lang, _, word in sorted(top_words.select("lang", "rank", "word").collect()):
        words_by_lang[lang].append(bytes(word))
    return words_by_lang


def _build_reference_histograms(profiles: DataFrame, rules: QualityRules) -> DataFrame:
    """Build one reference row per language from documents that pass the base rules and match their language label.

    Profiles are deduplicated and weighted equally regardless of document length. Character classes use the median
    proportion, since low-quality text skews them. Common words use the mean, since most are absent from short texts.
    """
    is_typical = (
        ~col("base_failed")
        & (col("lang") == col("reference_lang"))
        & (col("common")[0] > 0)
    )
    sample = (
        profiles.filter(is_typical)
        .select("reference_lang", "classes", "common")
        .distinct()
    )

    def aggregate_histogram(column: str, n_bins: int, agg_func) -> Column:
        proportions = (
            F.round(_SHARE_STEPS * col(column)[i] / col(column)[0])
            for i in range(1, n_bins + 1)
        )
        return with_total(array(*map(agg_func, proportions))).alias(
            f"reference_{column}"
        )

    histograms = aggregate_histogram(
        "classes", len(CHARACTER_CLASSES), median
    ), aggregate_histogram("common", rules.common_words + 1, avg)
    references = sample.groupBy("reference_lang").agg(
        *histograms, F.count("*").alias("docs")
    )
    return references.filter(col("docs") >= rules.min_reference_docs).drop("docs")
