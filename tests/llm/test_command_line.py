from farelens.llm.__main__ import JOBS, main


def test_job_writes_result_and_output_files(spark, small, tmp_path):
    main(
        [
            "archived_pages",
            "--data",
            small,
            "--save",
            str(tmp_path / "result"),
            "--output",
            str(tmp_path / "files"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 50 and list(
        tmp_path.glob("files/*.warc.gz")
    )
    assert len(JOBS) == 10
