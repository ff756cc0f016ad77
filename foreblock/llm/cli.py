"""Prepare a text corpus for training: one command per operator, each from a Parquet table to a new folder."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from foreblock.llm import jaccard_join, substring_dedup, suffix_dedup
from foreblock.llm.decontamination import ContaminationRule, decontaminate
from foreblock.llm.html_extraction import extract_main_text
from foreblock.llm.kernels.pieces import PieceModel
from foreblock.llm.language_id import fit_language_models, identify_languages
from foreblock.llm.piece_encoding import decode, encode
from foreblock.llm.quality import QualityRules, fit_references, without_junk
from foreblock.llm.token_counts import count_tokens
from foreblock.llm.token_files import read_documents, write_token_files
from foreblock.llm.vocabularies import (
    BYTE_BPE_FILE,
    PIECE_MODEL_FILE,
    load_piece_model,
    resolve_tokenizer_path,
)
from foreblock.session import build_session

Options = argparse.Namespace
Command = Callable[[DataFrame, Options], DataFrame | None]

_TOKENIZER_OPTION = dict(
    help="tokenizer file; by default the usual one in the folder TOKENIZER_DIR"
)
_PARSER = argparse.ArgumentParser(prog="foreblock.llm", description=__doc__)
_SUBPARSERS = _PARSER.add_subparsers(required=True, metavar="COMMAND")


def main(arguments: Sequence[str] | None = None) -> None:
    options = _PARSER.parse_args(arguments)
    result = options.run(build_session().read.parquet(options.input), options)
    if result is not None:
        result.write.parquet(options.output)


def _register_command(**options: dict) -> Callable[[Command], Command]:
    """Offer a function of the input table as the command of its name."""

    def register(run: Command) -> Command:
        parser = _SUBPARSERS.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        parser.add_argument("--input", required=True, help="Parquet table to read")
        parser.add_argument("--output", required=True, help="new folder for the result")
        for name, settings in options.items():
            parser.add_argument(f"--{name.replace('_', '-')}", **settings)
        parser.set_defaults(run=run)
        return run

    return register


def _int_option(default: int, meaning: str) -> dict:
    return dict(type=int, default=default, help=f"{meaning} (default: {default})")


@_register_command()
def extract_text(pages: DataFrame, options: Options) -> DataFrame:
    """Extract the main text of pages with page_id, url and html, as documents."""
    return extract_main_text(pages).withColumnRenamed("page_id", "doc_id")


@_register_command(
    examples=dict(required=True, help="Parquet table of text and lang to learn from")
)
def label_languages(docs: DataFrame, options: Options) -> DataFrame:
    """Give each document its predicted lang, with that prediction's score."""
    models = fit_language_models(docs.sparkSession.read.parquet(options.examples))
    return identify_languages(
        docs, models, keep=docs.drop("lang").columns
    ).withColumnRenamed("lang_pred", "lang")


@_register_command(
    min_words=_int_option(
        QualityRules.min_words, "words of the shortest document to keep"
    ),
    examples=dict(
        help="Parquet table of text and lang to learn the languages from (default: the input)"
    ),
)
def drop_junk(docs: DataFrame, options: Options) -> DataFrame:
    """Drop documents that are short, repetitive or unlike their language."""
    rules = QualityRules(min_words=options.min_words)
    examples = (
        docs.sparkSession.read.parquet(options.examples) if options.examples else docs
    )
    return without_junk(docs, rules, fit_references(examples, rules))


@_register_command(
    width=_int_option(jaccard_join.SHINGLE_WORDS, "words in a shingle"),
    percent=_int_option(
        jaccard_join.MIN_PERCENT, "least similarity of near duplicates"
    ),
)
def drop_near_duplicates(docs: DataFrame, options: Options) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return jaccard_join.without_near_duplicates(docs, options.width, options.percent)


@_register_command(width=_int_option(substring_dedup.WINDOW_WORDS, "words in a window"))
def cut_repeated_words(docs: DataFrame, options: Options) -> DataFrame:
    """Keep only the first occurrence of each window of words."""
    return substring_dedup.without_repeated_windows(docs, options.width)


@_register_command(
    width=_int_option(suffix_dedup.WINDOW_BYTES, "bytes of the shortest repeat")
)
def cut_repeated_bytes(docs: DataFrame, options: Options) -> DataFrame:
    """Remove strings that earlier documents have, giving the kept bytes and the removed intervals."""
    return suffix_dedup.remove_repeated_bytes(docs, options.width)


@_register_command(
    benchmark=dict(required=True, help="Parquet table of item_id and text"),
    width=_int_option(ContaminationRule.window_words, "words of the shortest match"),
    drop=dict(
        action="store_true", help="drop contaminated documents instead of cutting them"
    ),
)
def remove_benchmark(docs: DataFrame, options: Options) -> DataFrame:
    """Remove the passages of a benchmark."""
    benchmark = docs.sparkSession.read.parquet(options.benchmark)
    return decontaminate(
        docs, benchmark, ContaminationRule(window_words=options.width), options.drop
    )


@_register_command(tokenizer=_TOKENIZER_OPTION)
def count_pieces(docs: DataFrame, options: Options) -> DataFrame:
    """Count each document's SentencePiece tokens."""
    return count_tokens(docs, _load_piece_model_from_options(options))


@_register_command(tokenizer=_TOKENIZER_OPTION)
def encode_pieces(docs: DataFrame, options: Options) -> DataFrame:
    """Turn texts into SentencePiece ids."""
    return encode(docs, _load_piece_model_from_options(options))


@_register_command(tokenizer=_TOKENIZER_OPTION)
def decode_pieces(encoded: DataFrame, options: Options) -> DataFrame:
    """Turn SentencePiece ids back into texts."""
    return decode(encoded, _load_piece_model_from_options(options))


@_register_command(
    tokenizer=_TOKENIZER_OPTION,
    end_id=dict(type=int, required=True, help="id that ends each document"),
)
def write_tokens(docs: DataFrame, options: Options) -> None:
    """Store documents as token ids in seekable zstandard files."""
    write_token_files(
        docs,
        options.output,
        options.tokenizer or resolve_tokenizer_path(BYTE_BPE_FILE),
        options.end_id,
    )


@_register_command(tokens=dict(required=True, help="folder of token files"))
def fetch_tokens(wanted: DataFrame, options: Options) -> DataFrame:
    """Read the stored tokens of each doc_id in the input, and of no other document."""
    return read_documents(wanted, options.tokens)


def _load_piece_model_from_options(options: Options) -> PieceModel:
    return load_piece_model(
        options.tokenizer or resolve_tokenizer_path(PIECE_MODEL_FILE)
    )
