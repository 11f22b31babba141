"""CLI tests for the corpus jobs. All texts and chat turns are synthetic."""

import os

import pyarrow.parquet as pq

from millrace.cli import main
from millrace.llm.jobs import JOBS
from millrace.llm.recipe import TOKENIZER_FILE
from millrace.llm.tables import CONVERSATIONS_SCHEMA
from tests.llm.corpus import make_numbered_documents, generate_prose
from tests.support import make_df


def run(job, **options):
    return main(
        [
            job,
            *(
                arg
                for name, value in options.items()
                for arg in (f"--{name}", str(value))
            ),
        ],
        jobs=JOBS,
    )


def test_deduplicate_shard_and_pack_end_to_end(spark, tmp_path):
    make_numbered_documents(
        spark, [generate_prose(i % 20) for i in range(30)]
    ).write.parquet(str(tmp_path / "raw"))
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    assert (
        run("drop-copies", documents=tmp_path / "raw", output=tmp_path / "unique") == 0
    )
    assert (
        run(
            "shard", documents=tmp_path / "unique", output=tmp_path / "shards", shards=2
        )
        == 0
    )
    assert (
        run(
            "pack",
            documents=tmp_path / "shards",
            tokenizer=tokenizer_path,
            output=tmp_path / "sequences",
        )
        == 0
    )
    sequences = pq.read_table(tmp_path / "sequences").to_pylist()
    assert sorted(doc_id for row in sequences for doc_id in row["doc_ids"]) == list(
        range(20)
    )


def test_format_chats_job_formats_flat_log(spark, tmp_path):
    make_df(
        spark, [(1, 0, "user", "Hi"), (1, 1, "assistant", "Ho")], **CONVERSATIONS_SCHEMA
    ).write.parquet(f"{tmp_path}/log")
    assert (
        run("format-chats", messages=tmp_path / "log", output=tmp_path / "chats") == 0
    )
    expected = "<s>[INST]user[/INST]Hi</s><s>[INST]assistant[/INST]Ho</s>"
    assert pq.read_table(tmp_path / "chats")["text"].to_pylist() == [expected]


def test_query_job_runs_query_by_name(spark, small_dir, tmp_path, caplog):
    assert (
        run("query", name="copies", data=small_dir, output=tmp_path) == 1
        and "exact_duplicates" in caplog.text
    )
    assert (
        run("query", name="exact_duplicates", data=small_dir, output=tmp_path / "found")
        == 0
    )
    assert (
        pq.read_table(tmp_path / "found").num_rows
        == pq.read_table(f"{small_dir}/documents.parquet").num_rows
    )
