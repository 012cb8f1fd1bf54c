"""The command line runs a job and writes its result."""

from __future__ import annotations

from basketry.__main__ import jobs, main
from basketry.sources.storage import new_work_dir

from .conftest import rows_of


def test_every_published_job_is_listed():
    names = jobs()
    for name in ("user_profile", "word_count", "order_csv_parse", "synthetic_users", "stream_word_count"):
        assert name in names


def test_writes_parquet_with_parameters(spark, small_dir):
    out = new_work_dir(spark, "cli-test")
    assert main(["top_words", small_dir, out, "--param", "k=7"], spark=spark) == 0
    written = spark.read.parquet(out)
    assert written.count() == 7
    assert sorted(r["rank"] for r in written.collect()) == list(range(1, 8))


def test_writes_csv(spark, small_dir):
    from basketry.plans import retail
    from basketry.sources import csv, schemas

    out = new_work_dir(spark, "cli-csv")
    main(["user_profile", small_dir, out, "--format", "csv"], spark=spark)
    assert rows_of(csv.read_csv(spark, out, schemas.PROFILE)) == rows_of(retail.user_profile(spark, small_dir))


def test_parameters_are_typed_and_checked(spark, small_dir):
    import pytest

    from basketry.__main__ import _convert
    from basketry.plans import retail, text

    assert _convert(retail.user_category_share, ["min_share=0.25"]) == {"min_share": 0.25}
    assert _convert(text.word_count_text_files, ["normalized=true"]) == {"normalized": True}
    with pytest.raises(SystemExit):
        main(["top_words", small_dir, new_work_dir(spark, "cli-bad"), "--param", "size=3"], spark=spark)
