"""Language identification using prediction by partial matching (PPM): select the model that compresses a text best.

Spark counts each byte of the labelled texts by context, for every context length. These counts form one static
context tree per language, which gives the exact code length of any text.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    array_repeat,
    coalesce,
    col,
    get,
    lit,
    posexplode,
    shiftright,
    struct,
    when,
)

from foreblock.llm.documents import collect_languages
from foreblock.llm.exchange import settled
from foreblock.llm.kernels.context_trees import (
    GRAM_COUNTS_SCHEMA,
    MAX_ORDER,
    SYMBOL_BITS,
    SYMBOLS,
    UNITS_PER_BIT,
    ContextTree,
    add_code_lengths,
    count_grams,
    gram_mask,
)
from foreblock.llm.mapping import map_in_passes, map_slices

ORDER = 3
UNDETERMINED = "und"
COUNTS_PER_PASS = 2_000_000


@dataclass(frozen=True)
class LanguageModels:
    """Fitted PPM models. ``counts`` has one ``(lang, depth, gram, count)`` row per observed byte and context."""

    counts: DataFrame
    order: int


def fit_language_models(docs: DataFrame, order: int = ORDER) -> LanguageModels:
    """Fit models on the full ``text`` of each row with a non-null ``lang``, using contexts of up to ``order`` bytes.

    Rows are not deduplicated. No model is fitted for a language whose texts are all null or empty.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order is between 1 and {MAX_ORDER}")
    labelled = docs.select(
        col("lang").cast("string"), col("text").cast("string")
    ).dropna()
    partial_counts = map_slices(
        labelled, partial(count_grams, order), "text", GRAM_COUNTS_SCHEMA
    )
    ngram_counts = partial_counts.groupBy("lang", "gram").agg(
        F.sum("count").alias("count")
    )
    suffixes = array(
        *(col("gram").bitwiseAND(gram_mask(depth)) for depth in range(order + 1))
    )
    suffix_counts = ngram_counts.select(
        "lang", posexplode(suffixes).alias("depth", "gram"), "count"
    )
    return LanguageModels(
        settled(
            suffix_counts.groupBy("lang", "depth", "gram").agg(
                F.sum("count").alias("count")
            )
        ),
        order,
    )


def identify_languages(
    docs: DataFrame,
    models: LanguageModels,
    keep: Sequence[str] = ("doc_id",),
    counts_per_pass: int = COUNTS_PER_PASS,
) -> DataFrame:
    """Return each row's ``keep`` columns, predicted language (``lang_pred``), ``score`` and code length in ``bits``.

    Predictions use only ``text``. The score is the posterior probability under a uniform prior, and ties are broken
    by language name. Texts that are null or contain no letters get ``und`` with score 0 and null bits, as do all
    texts if no models were fitted. Rows are scored independently, so null and duplicate ids are allowed.

    Each task loads at most ``counts_per_pass`` counts, or a single tree branch if that is larger. Larger models
    require additional passes over the texts but produce the same result.
    """
    languages = collect_languages(models.counts)
    input_df = docs.select(
        struct(lit(0), *keep).alias("kept"),
        col("text").cast("string"),
        coalesce(col("text").rlike(r"\p{L}"), lit(False)).alias("has_letter"),
        array_repeat(lit(0).cast("bigint"), len(languages)).alias("lengths"),
    )
    kernels = (
        partial(add_code_lengths, models.order, trees)
        for trees in _iter_tree_batches(models, languages, counts_per_pass)
    )
    lengths_df = map_in_passes(
        input_df,
        kernels,
        ["text", "lengths"],
        "lengths array<bigint>",
        ["kept", "has_letter"],
    )

    min_length = col("least")
    best_lang = get(
        lit(languages).cast("array<string>"),
        array_position("lengths", min_length).cast("int") - 1,
    )
    normalizer = aggregate(
        "lengths",
        lit(0.0),
        lambda acc, length: acc + F.pow(2, (min_length - length) / UNITS_PER_BIT),
    )
    prediction_cols = {
        "lang_pred": coalesce(best_lang, lit(UNDETERMINED)),
        "score": when(min_length.isNull(), 0.0).otherwise(1 / normalizer),
        "bits": min_length / UNITS_PER_BIT,
    }
    scored_df = lengths_df.withColumn(
        "least", when(col("has_letter"), array_min("lengths"))
    )
    passthrough_cols = {name: col("kept")[name] for name in keep}
    return scored_df.select(
        *(
            column.alias(name)
            for name, column in (passthrough_cols | prediction_cols).items()
        )
    )


def _iter_tree_batches(
    models: LanguageModels, languages: list[str], max_counts: int
) -> Iterator[dict[int, ContextTree]]:
    """Yield context trees keyed by language index, collecting consecutive branches in batches sized by ``max_counts``."""
    lang_id_col = array_position(lit(languages).cast("array<string>"), col("lang")) - 1
    counts = models.counts.withColumn("language", lang_id_col).drop("lang")
    branch_id = _branch_id()
    is_root = col("depth") == 0
    branch_sizes = sorted(counts.filter(~is_root).groupBy(branch_id).count().collect())
    for branches in _runs(branch_sizes, max_counts, end=SYMBOLS * len(languages)):
        lang_ids = range(branches.start // SYMBOLS, (branches.stop - 1) // SYMBOLS + 1)
        in_batch = when(is_root, col("language").isin(*lang_ids)).otherwise(
            branch_id.between(branches.start, branches.stop - 1)
        )
        batch_counts = counts.filter(in_batch).toArrow()
        yield {
            lang_id: ContextTree(
                batch_counts.filter(pc.field("language") == lang_id),
                range(
                    branches.start - SYMBOLS * lang_id,
                    branches.stop - SYMBOLS * lang_id,
                ),
            )
            for lang_id in lang_ids
        }


def _branch_id() -> Column:
    return col("language") * SYMBOLS + shiftright("gram", SYMBOL_BITS).bitwiseAND(
        gram_mask(0)
    )


def _runs(
    branch_sizes: list[tuple[int, int]], max_counts: int, end: int
) -> Iterator[range]:
    start, batch_size = 0, 0
    for branch_id, size in branch_sizes:
        if batch_size and batch_size + size > max_counts:
            yield range(start, branch_id)
            start, batch_size = branch_id, 0
        batch_size += size
    yield range(start, end)
