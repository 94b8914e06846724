"""Tests for running corpus jobs from the command line."""

import os

from tests.llm.corpora import documents, make_document_rows
from tests.support.compare import assert_same_rows
from tracklake import cli
from tracklake.llm import queries
from tracklake.llm.token_files import read_documents
from tracklake.registry import discover_jobs


def test_cli_passes_job_specific_options(spark, tmp_path, output_dir, monkeypatch):
    documents(spark, make_document_rows(["a cat", None])).write.parquet(
        str(tmp_path / "documents")
    )
    options = [
        "--output-dir",
        output_dir,
        "--tokenizer-dir",
        os.environ["TOKENIZER_DIR"],
    ]
    monkeypatch.delenv("TOKENIZER_DIR")
    parser = cli.build_parser(discover_jobs(queries))
    cli.run(spark, parser.parse_args(["token_stream", str(tmp_path), *options]))
    assert_same_rows(
        read_documents(spark, output_dir).drop("ids"), [(0, 0, 3), (1, 3, 1)]
    )
