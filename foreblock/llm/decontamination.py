"""Detect and remove benchmark passages in training text using a suffix automaton of the benchmark items.

Documents are scanned word by word within their existing partitions, so the corpus is never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    col,
    lit,
    octet_length,
    pmod,
    size,
    transform,
    when,
    xxhash64,
    zip_with,
)

from foreblock.llm.documents import (
    INTERVALS_TYPE,
    nest_metadata,
    estimate_column_bytes,
    unnest_metadata,
)
from foreblock.llm.kernels.suffix_automaton import ItemAutomaton
from foreblock.llm.mapping import map_in_passes

_MATCHES_SCHEMA = f"""n_words bigint, n_hit bigint, hits {INTERVALS_TYPE}, item_ids array<string>, longest_match bigint,
    hit_bytes {INTERVALS_TYPE}"""


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds and limits for contamination detection.

    Attributes:
        window_words: Minimum match length in words. A shorter match counts only if it covers a whole item.
        coverage_percent: A document is contaminated if at least this percentage of its words match.
        span_words: Matched spans of at least this many words are removed even from uncontaminated documents.
        automaton_bytes: Maximum bytes of benchmark text per automaton, excluding its longest item. Each task needs
            about 70 times this much memory. A larger benchmark takes extra passes but gives the same result.
    """

    window_words: int = 13
    coverage_percent: int = 5
    span_words: int = 50
    automaton_bytes: int = 2 << 20


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Match every row of ``docs`` against all items of ``benchmark``, which has ``item_id`` and ``text`` columns.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A word is a *hit* if it
    is part of a match with ``window_words`` consecutive words of an item, or with an entire shorter item.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``hits`` (maximal intervals of word indices), ``item_ids`` (distinct
    matching ids as sorted strings), ``longest_match`` (length in words, or 0 if no match qualifies), ``hit_bytes``
    (the byte offsets of each interval) and ``contaminated``.

    Null text has no words. Rows are evaluated independently, even with null or duplicate ids. Items without words
    match nothing; items without an id produce hits but are omitted from ``item_ids``. An empty benchmark produces
    no hits.
    """
    return _match_benchmark(
        docs.select("doc_id", "text"), benchmark, rule, keep=["doc_id"]
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    drop: bool = False,
) -> DataFrame:
    """Remove matched spans that reach the rule's length or coverage threshold, preserving all columns of ``docs``.

    Contaminated documents have all matched spans removed, or are dropped entirely if ``drop`` is set. In other
    documents, only spans of at least ``span_words`` words are removed. See :func:`find_contamination` for the
    handling of nulls and duplicate ids.
    """
    matched_df = _match_benchmark(
        nest_metadata(docs), benchmark, rule, keep=["box", "text"]
    )
    if drop:
        matched_df = matched_df.filter(~col("contaminated"))

    def should_remove(_: Column, index: Column) -> Column:
        hit = col("hits")[index]
        return col("contaminated") | (hit["end"] - hit["start"] >= rule.span_words)

    text_changed = size("removed") > 0
    cleaned_text = when(
        text_changed, _remove_byte_intervals(col("text"), col("removed"))
    ).otherwise(col("text"))
    cleaned_df = matched_df.withColumn(
        "removed", F.filter("hit_bytes", should_remove)
    ).withColumn("text", cleaned_text)
    return unnest_metadata(cleaned_df, docs, text_changed)


def _remove_byte_intervals(text: Column, intervals: Column) -> Column:
    """Remove byte intervals from ``text``. The intervals must be sorted."""
    starts = array_prepend(intervals["end"], 0)
    ends = array_append(intervals["start"], octet_length(text))

    def extract_remaining_segments(data: Column) -> Column:
        return zip_with(
            starts,
            ends,
            lambda start, end: data.substr(start + 1, end - start).cast("string"),
        )

    # Wrap in a single-element array so the bytes are copied once rather than once per segment.
    return array_join(
        transform(array(text.cast("binary")), extract_remaining_segments)[0], ""
    )


def _match_benchmark(
    df: DataFrame, benchmark: DataFrame, rule: ContaminationRule, keep: list[str]
) -> DataFrame:
    if rule.window_words < 1:
        raise ValueError("a window has at least one word")
    empty = array()
    initial_state = {
        "hits": empty.cast(INTERVALS_TYPE),
        "item_ids": empty.cast("array<string>"),
        "longest_match": lit(0),
    }
    scans = (
        ItemAutomaton(items, rule.window_words).scan
        for items in _parts(benchmark, rule.automaton_bytes)
    )
    matched_df = map_in_passes(
        df.withColumns(initial_state),
        scans,
        ["text", *initial_state],
        _MATCHES_SCHEMA,
        keep,
    )
    meets_coverage = 100 * col("n_hit") >= rule.coverage_percent * col("n_words")
    return matched_df.withColumn("contaminated", (col("n_hit") > 0) & meets_coverage)


def _parts(benchmark: DataFrame, max_bytes: int) -> Iterator[pa.Table]:
    """Hash-partition the distinct items, check the partition sizes, and collect one partition at a time."""
    items = benchmark.select(
        col("item_id").cast("string"), col("text").cast("string")
    ).distinct()
    items = items.filter(col("text") != "")
    text_bytes = octet_length("text")
    num_partitions = max(1, math.ceil(estimate_column_bytes(items) / max_bytes))
    while True:
        partition_id = pmod(xxhash64("item_id", "text"), lit(num_partitions))
        oversized_df = (
            items.groupBy(partition_id)
            .agg((F.sum(text_bytes) - F.max(text_bytes)).alias("size"))
            .filter(col("size") > max_bytes)
        )
        if num_partitions == 1 or oversized_df.isEmpty():
            return (
                items.filter(partition_id == index).toArrow()
                for index in range(num_partitions)
            )
        num_partitions += math.ceil(num_partitions / 4)
