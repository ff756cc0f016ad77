import random

import corpus_pipeline
from foreblock.llm.documents import SCHEMAS, read_table
from foreblock.llm.piece_encoding import decode
from tests.llm import made_up
from tests.support import rows


def write_tables(
    spark, folder, texts: dict[int, str | None], benchmark_items: list[str]
) -> str:
    docs = [
        (doc_id, text, "en", "web", len(text or "")) for doc_id, text in texts.items()
    ]
    spark.createDataFrame(docs, SCHEMAS["documents"]).write.parquet(
        f"{folder}/documents.parquet"
    )
    spark.createDataFrame(
        list(enumerate(benchmark_items)), SCHEMAS["benchmark"]
    ).write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_pipeline_removes_low_quality_duplicate_and_contaminated_text(
    spark, piece_model, tmp_path
):
    rng = random.Random(0)
    clean = {doc_id: made_up.generate_text(rng, "en", 240) for doc_id in range(10, 50)}
    passage, benchmark_item, prefix, suffix = (
        made_up.generate_text(rng, "en", count) for count in (60, 24, 120, 120)
    )
    clean[20] += f" {passage}"
    dirty = {
        1: None,
        2: "Too short.",
        3: clean[10].upper(),
        60: clean[11],
        61: f"{clean[12]} One more.",
        62: f"{prefix} Own. {passage} {suffix}",
        63: f"{made_up.generate_text(rng, 'en', 200)} {benchmark_item}",
    }
    result = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, clean | dirty, [benchmark_item])
    )
    assert rows(decode(result, piece_model)) == [
        *clean.items(),
        (62, f"{prefix} Own. {suffix}"),
    ]
    assert rows(result.select("round_trip").distinct()) == [(True,)]


def test_all_stages_handle_empty_input(spark, tmp_path):
    folder = write_tables(spark, tmp_path, {}, [])
    docs = read_table(spark, folder)
    results = [stage(spark, docs, folder) for _, stage in corpus_pipeline.STAGES]
    assert [result.collect() for result in results] == [[]] * 5
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
