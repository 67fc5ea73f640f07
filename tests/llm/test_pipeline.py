import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_ROWS, make_df, prose

SCHEMA = "doc_id long, text string, lang string, n_chars long, n_words string, original string"


def wrap_lines(text, words_per_line):
    words = text.split()
    return "\n".join(
        " ".join(words[start : start + words_per_line])
        for start in range(0, len(words), words_per_line)
    )


def write_inputs(spark, input_dir, docs, benchmark_items):
    rows = [
        (doc_id, text, None, len(text or ""), "mine", None) for doc_id, text in docs
    ]
    make_df(spark, rows, SCHEMA).write.parquet(f"{input_dir}/documents.parquet")
    make_df(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{input_dir}/benchmark.parquet"
    )


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    footer = prose(0, 12)
    item = prose(1, 20)
    long_item = prose(2, 70)
    texts = {
        1: f"{prose(10, 90)}\n{footer}",
        2: f"{prose(11, 90)}\n{footer}!",
        3: prose(12, 90).replace(" ", " | "),
        4: wrap_lines(prose(13, 200), 10),
        5: wrap_lines(prose(13, 205), 33),
        6: f"{prose(14, 60)} {item}.",
        7: long_item,
        8: f"{prose(10, 90)}\n{footer}",
        9: prose(15, 20_000),
        None: prose(16, 60),
    }
    write_inputs(
        spark,
        tmp_path,
        [*texts.items(), (4, texts[4]), *EDGE_CASE_ROWS],
        [(1, item), (2, long_item), (None, None)],
    )
    pieces = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").collect()

    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.schema == make_df(spark, [], SCHEMA).schema for df in stage_dfs)
    assert [sorted(row.doc_id or 0 for row in df.collect()) for df in stage_dfs] == [
        [0, 1, 2, 4, 4, 5, 6, 7, 8, 9],
        [0, 1, 2, 4, 4, 5, 6, 7, 9],
        [0, 1, 2, 4, 6, 7, 9],
        [0, 1, 2, 4, 6, 9],
    ]
    expected = texts | {2: prose(11, 90), 6: f"{prose(14, 60)} ."}
    for row in stage_dfs[-1].collect():
        assert (row.text, row.n_chars, row.n_words) == (
            expected[row.doc_id],
            len(expected[row.doc_id]),
            "mine",
        )
    assert {piece.doc_id for piece in pieces} == {None, 1, 2, 4, 6, 9}
    assert all(len(piece.ids) == 4 * piece.length for piece in pieces)


def test_downstream_stages_keep_edge_case_rows_that_first_stage_rejects(
    spark, tmp_path
):
    write_inputs(spark, tmp_path, EDGE_CASE_ROWS, [])
    docs_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    assert [
        stage(spark, docs_df, str(tmp_path)).count()
        for _, stage in corpus_pipeline.STAGES[1:]
    ] == [len(EDGE_CASE_ROWS)] * 4


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    write_inputs(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
