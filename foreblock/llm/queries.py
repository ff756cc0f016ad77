"""Predefined queries over the ``documents``, ``benchmark`` and ``pages`` tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from foreblock.llm.decontamination import find_contamination
from foreblock.llm.documents import read_table
from foreblock.llm.html_extraction import extract_main_text
from foreblock.llm.jaccard_join import JaccardJoin
from foreblock.llm.language_id import fit_language_models, identify_languages
from foreblock.llm.piece_encoding import encode_and_verify
from foreblock.llm.quality import assess_quality
from foreblock.llm.substring_dedup import remove_repeated_windows
from foreblock.llm.suffix_dedup import remove_repeated_bytes
from foreblock.llm.token_counts import count_tokens
from foreblock.llm.token_files import read_token_files, write_token_files
from foreblock.llm.vocabularies import (
    BYTE_BPE_FILE,
    PIECE_MODEL_FILE,
    load_piece_model,
    resolve_tokenizer_path,
)
from foreblock.sources.workspace import make_scratch_path

END_OF_DOCUMENT = 2
FOLDS = 5


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document are covered by benchmark 13-grams, and which items they match."""
    matches = find_contamination(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    n_items = size("item_ids").cast("bigint").alias("n_items")
    digest = sha2(array_join("item_ids", ","), 256).alias("items_sha256")
    return matches.select(
        "doc_id", "n_words", "n_hit", n_items, digest, "contaminated", "longest_match"
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing navigation, ads, comments and markup."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def seekable_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as byte-level BPE ids, then read back each document's offset, token count and checksum."""
    output_dir = make_scratch_path(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir),
        output_dir,
        resolve_tokenizer_path(BYTE_BPE_FILE),
        END_OF_DOCUMENT,
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count SentencePiece tokens per document, keeping language and source for aggregation."""
    model = load_piece_model(resolve_tokenizer_path(PIECE_MODEL_FILE))
    return count_tokens(
        read_table(spark, data_dir), model, keep=["doc_id", "lang", "source"]
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding a 20% ``held_out`` split from training."""
    docs = read_table(spark, data_dir).withColumn(
        "held_out", crc32(col("doc_id").cast("string")) % FOLDS == 0
    )
    models = fit_language_models(docs.filter(~col("held_out")))
    return identify_languages(docs, models, keep=["doc_id", "held_out"])


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word, symbol and repetition counts, language reference distances and filter result."""
    return assess_quality(read_table(spark, data_dir))


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with SentencePiece and report whether the ids decode to the original text."""
    return encode_and_verify(
        read_table(spark, data_dir),
        load_piece_model(resolve_tokenizer_path(PIECE_MODEL_FILE)),
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's number of distinct 5-word shingles, and its group of near duplicates at 75% similarity."""
    return JaccardJoin(read_table(spark, data_dir)).components()


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; report bytes removed and a digest of the remaining text."""
    deduped_df = remove_repeated_bytes(read_table(spark, data_dir))
    n_spans = size("removed").cast("bigint").alias("n_spans")
    digest = sha2("kept", 256).alias("kept_sha256")
    return deduped_df.select("doc_id", "n_bytes", "n_removed", n_spans, digest)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 20-word windows; report each document's removed word count and a digest of the remaining words."""
    deduped_df = remove_repeated_windows(read_table(spark, data_dir))
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )
