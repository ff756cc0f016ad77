import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from foreblock.llm.kernels.pieces import PieceModel
from foreblock.llm.vocabularies import (
    PIECE_MODEL_FILE,
    load_piece_model,
    resolve_tokenizer_path,
)
from tests.llm import made_up


@pytest.fixture(scope="session")
def piece_model() -> PieceModel:
    return load_piece_model(resolve_tokenizer_path(PIECE_MODEL_FILE))


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory) -> str:
    """Write the synthetic documents and benchmark from :mod:`tests.llm.made_up` and return their directory."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    corpus = made_up.corpus(long_words=2000)
    docs = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": [None, "en", "de"][doc_id % 3],
            "source": "web",
            "n_chars": 0,
        }
        for doc_id, text in corpus.items()
    ]
    items = [
        {"item_id": item_id, "text": text}
        for item_id, text in made_up.benchmark(corpus)
    ]
    pq.write_table(pa.Table.from_pylist(docs), corpus_dir / "documents.parquet")
    pq.write_table(pa.Table.from_pylist(items), corpus_dir / "benchmark.parquet")
    return str(corpus_dir)
