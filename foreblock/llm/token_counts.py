"""Exact token counts for a SentencePiece model, without materializing the tokens.

Each task inserts its distinct pre-tokens into a trie. Forward scores are computed once per node, regardless of how
many pre-tokens share that prefix, and each pre-token's count is cached at its terminal node. For a BPE model, scores
propagate only between pieces that would remain adjacent after merging.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from foreblock.llm.kernels.pieces import PieceModel
from foreblock.llm.kernels.prefix_trie import PrefixTrie
from foreblock.llm.mapping import map_columns

MAX_TRIE_NODES = 700_000


def count_tokens(
    docs: DataFrame,
    model: PieceModel,
    keep: Sequence[str] = ("doc_id",),
    trie_nodes: int = MAX_TRIE_NODES,
) -> DataFrame:
    """Count the tokens in each row's ``text``, returning the ``keep`` columns, ``n_pre_tokens`` and ``n_tokens``.

    Null or empty text has zero tokens. Each row is counted independently, even if its id is null or duplicated.
    ``trie_nodes`` limits memory per task, at about 300 bytes per node, and doesn't affect the counts.
    """
    return map_columns(
        docs,
        PrefixTrie(model, trie_nodes),
        ["text"],
        "n_pre_tokens bigint, n_tokens bigint",
        keep,
    )


def aggregate_token_counts(
    docs: DataFrame, model: PieceModel, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_docs``, ``n_tokens`` and the per-document ``max_tokens``, grouped by ``by``, including null keys."""
    aggregations = {
        "n_docs": count("*"),
        "n_tokens": F.sum("n_tokens"),
        "max_tokens": F.max("n_tokens"),
    }
    grouped = count_tokens(docs, model, keep=by).groupBy(*by)
    return grouped.agg(
        *(coalesce(expr, lit(0)).alias(name) for name, expr in aggregations.items())
    )
