import pytest
from pyspark.errors import AnalysisException

from scanhouse.llm.cli import QUERIES, main
from tests.llm.corpus import make_document, write_corpus_tables
from tests.support import values


def test_help_lists_all_queries(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])

    help_text = capsys.readouterr().out
    assert all(query.__name__ in help_text for query in QUERIES)


def test_writes_result_and_fails_if_output_exists(spark, tmp_path):
    data_dir = write_corpus_tables(
        tmp_path, documents=[make_document(1, "a b"), make_document(2, None)]
    )
    output_path = f"{tmp_path}/index"
    args = ["token_file_index", "--data", data_dir, "--output", output_path]

    main(args)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(args)

    assert values(spark.read.parquet(output_path), "doc_id", "start", "n_tokens") == [
        (1, 0, 3),
        (2, 3, 1),
    ]
