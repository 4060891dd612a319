from shelfcast.llm import __main__ as command
from tests.support import read_stored_rows


def test_cli_writes_result_under_query_name(spark, tiny_dir, output, monkeypatch):
    monkeypatch.setattr(command, "build_session", lambda options: spark)
    command.main(["exact_copies", "--source", tiny_dir, "--output", output])
    assert len(read_stored_rows(output, "exact_copies")) == len(
        read_stored_rows(tiny_dir, "documents")
    )
