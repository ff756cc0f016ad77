"""Convert raw documents to token ids for training: filter, deduplicate, decontaminate and tokenize.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full output of
the previous stage. All stages but the last preserve the schema of ``docs``, including any columns besides ``doc_id``,
``text`` and ``lang``. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from foreblock.llm.decontamination import decontaminate
from foreblock.llm.documents import read_table
from foreblock.llm.exchange import settled
from foreblock.llm.jaccard_join import without_near_duplicates
from foreblock.llm.piece_encoding import encode_and_verify
from foreblock.llm.quality import without_junk
from foreblock.llm.substring_dedup import without_repeated_windows
from foreblock.llm.vocabularies import (
    PIECE_MODEL_FILE,
    load_piece_model,
    resolve_tokenizer_path,
)


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text is null, too short, repetitive or inconsistent with its language. Ids are ignored."""
    return without_junk(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row of the smallest ``doc_id`` in each group of near duplicates, and all rows without id or words."""
    return without_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first occurrence of each 20-word span and one row per id. Rows with no id or words are unchanged."""
    return without_repeated_windows(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop contaminated rows and remove long benchmark passages from the rest. Rows with no words are kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"), drop=True)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece ids and flag whether they round-trip to its text. Null text yields no ids."""
    return encode_and_verify(
        docs, load_piece_model(resolve_tokenizer_path(PIECE_MODEL_FILE))
    )


STAGES = [
    ("quality_rules", drop_junk),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_text),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = settled(stage(spark, docs, sf_dir))
    return docs
