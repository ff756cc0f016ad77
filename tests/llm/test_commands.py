import random

from foreblock.llm import cli
from tests.llm import made_up
from tests.support import rows


def test_cli_pipeline_runs_end_to_end_from_pages_to_tokens(spark, tmp_path):
    rng = random.Random(0)
    texts = [made_up.generate_text(rng, "en", 120) for _ in range(3)]
    pages = [
        (i, "url", f"<article>{text}</article>")
        for i, text in enumerate([*texts, texts[0], "Short."])
    ]
    tables = {
        "pages": (pages, "page_id bigint, url string, html string"),
        "examples": (
            [(lang, made_up.generate_text(rng, lang, 500)) for lang in ("en", "de")],
            "lang string, text string",
        ),
        "benchmark": ([("question", texts[2][:300])], "item_id string, text string"),
    }
    for name, data_and_schema in tables.items():
        spark.createDataFrame(*data_and_schema).coalesce(1).write.parquet(
            f"{tmp_path}/{name}"
        )

    def run(input_name: str, command: str):
        output_path = f"{tmp_path}/{command.split()[0]}"
        cli.main(
            f"{command} --input {tmp_path}/{input_name} --output {output_path}".split()
        )
        return spark.read.parquet(output_path)

    run("pages", "extract-text")
    run("extract-text", f"label-languages --examples {tmp_path}/examples")
    run("label-languages", f"drop-junk --examples {tmp_path}/examples")
    run("drop-junk", "drop-near-duplicates")
    run("drop-near-duplicates", "cut-repeated-words")
    clean_df = run(
        "cut-repeated-words",
        f"remove-benchmark --benchmark {tmp_path}/benchmark --drop",
    )
    assert rows(clean_df.select("doc_id", "lang", "text")) == [
        (0, "en", texts[0]),
        (1, "en", texts[1]),
    ]
    assert rows(
        run("drop-junk", "cut-repeated-bytes").filter("n_removed > 0").select("doc_id")
    ) == [(3,)]

    token_counts = rows(
        run("remove-benchmark", "encode-pieces").selectExpr("doc_id", "size(piece_ids)")
    )
    assert (
        rows(run("remove-benchmark", "count-pieces").select("doc_id", "n_tokens"))
        == token_counts
    )
    assert rows(run("encode-pieces", "decode-pieces")) == [(0, texts[0]), (1, texts[1])]
    cli.main(
        f"write-tokens --input {tmp_path}/drop-junk --output {tmp_path}/tokens --end-id 2".split()
    )
    assert rows(
        run("remove-benchmark", f"fetch-tokens --tokens {tmp_path}/tokens").select(
            "doc_id"
        )
    ) == [(0,), (1,)]
