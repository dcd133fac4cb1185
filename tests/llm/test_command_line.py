import pytest

from optionbook import cli
from optionbook.llm.__main__ import main
from tests.llm.corpus import documents, numbered, prose
from tests.support import by, read_parquet_rows


def test_help_lists_jobs_and_excludes_helpers(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert (
        "source_mix" in help_text
        and "150%" in help_text
        and "read_corpus_table" not in help_text
    )


def test_job_reads_first_data_dir_containing_table_and_writes_result(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    corpus_dir = tmp_path / "corpus"
    result_dir = tmp_path / "result"
    documents(spark, numbered([prose(60, 1), "too short", None])).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    main(
        [
            "quality_verdicts",
            "--data",
            str(tmp_path),
            "--data",
            str(corpus_dir),
            "--result",
            str(result_dir),
        ]
    )
    assert by("doc_id", "kept", read_parquet_rows(result_dir)) == {
        0: True,
        1: False,
        2: False,
    }
