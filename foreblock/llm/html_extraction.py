"""Extract the main text of web pages using minimum-cut labelling.

A page is a sequence of text blocks. A logistic classifier assigns each block a content cost and a boilerplate cost,
which become the capacities of its source and sink edges. Blocks that are adjacent or close in the DOM tree are
connected by edges whose capacity is the penalty for labelling them differently. A maximum flow then yields the
minimum-cost labelling of the whole page. Pages are independent, so no shuffle is needed.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, xxhash64

from foreblock.llm.kernels.page_labels import labelled_blocks, main_texts
from foreblock.llm.mapping import map_columns
from foreblock.sources.workspace import materialize

# Per-feature log odds that a block is content, set by hand based on common markup conventions.
DEFAULT_WEIGHTS = {
    "bias": -3.4,
    "log_length": 1.0,
    "ends_sentence": 1.0,
    "heading": 1.2,
    "legal_notice": -3.5,
    "in_link": -5.0,
    "in_article": 6.0,
    "in_main": 2.5,
    "in_content_name": 2.5,
    "beside_article": -6.0,
    "in_landmark": -18.0,
    "in_boilerplate_name": -18.0,
}
MAX_TRAINING_PAGES = 100_000


@dataclass(frozen=True)
class BlockModel:
    """Cost model for labelling blocks as content or boilerplate. Costs are in nats.

    Attributes:
        weights: The classifier's log odds for each feature.
        adjacency: Penalty for labelling consecutive blocks differently. Decays with their distance in the DOM tree.
        proximity: Penalty for labelling successive blocks under one element differently, even if not adjacent.
    """

    weights: Mapping[str, float] = field(default_factory=DEFAULT_WEIGHTS.copy)
    adjacency: float = 1.0
    proximity: float = 0.6


def extract_main_text(
    pages: DataFrame,
    model: BlockModel = BlockModel(),
    keep: Sequence[str] = ("page_id", "url"),
) -> DataFrame:
    """Extract the main text from each row's full ``html``.

    Returns the ``keep`` columns, ``text``, ``n_blocks`` and ``n_kept_blocks``.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined with
    newlines; ``<br>`` ends a block. Scripts, styles, form controls and hidden elements are skipped. Unclosed and
    unmatched tags are tolerated. A page that is null or has no content yields an empty string. Rows are processed
    independently, even with null or duplicate ids.
    """
    kernel = partial(main_texts, dict(model.weights), model.adjacency, model.proximity)
    return map_columns(
        pages,
        kernel,
        ["html"],
        "text string, n_blocks bigint, n_kept_blocks bigint",
        keep,
    )


def fit_block_model(
    examples: DataFrame,
    base_model: BlockModel = BlockModel(),
    max_pages: int = MAX_TRAINING_PAGES,
    reg_param: float = 0.001,
) -> BlockModel:
    """Train the classifier on pages with ``html`` and ground-truth main ``text`` (one block per line).

    At most ``max_pages`` pages are sampled by hash. Rows with a null are ignored. Returns ``base_model`` unless the
    sample has both content and boilerplate blocks. Its smoothness penalties are always preserved.
    """
    feature_names = [name for name in DEFAULT_WEIGHTS if name != "bias"]
    valid_df = examples.select("html", "text").dropna()
    sample_hash = xxhash64("html", "text")
    hash_threshold = (
        valid_df.select(sample_hash.alias("draw"))
        .orderBy("draw")
        .limit(max_pages)
        .agg(F.max("draw"))
        .first()[0]
    )
    sample_df = valid_df.filter(sample_hash <= hash_threshold)
    schema = "blocks array<struct<label: double, features: array<double>>>"
    features_df = map_columns(
        sample_df.distinct(),
        partial(labelled_blocks, feature_names),
        ["html", "text"],
        schema,
        keep=[],
    )
    blocks = materialize(features_df.select(inline("blocks")))
    if blocks.select("label").distinct().count() < 2:
        return base_model
    lr_model = LogisticRegression(regParam=reg_param).fit(
        blocks.withColumn("features", array_to_vector("features"))
    )
    return replace(
        base_model,
        weights={
            "bias": lr_model.intercept,
            **dict(zip(feature_names, lr_model.coefficients.tolist())),
        },
    )
