from __future__ import annotations

from functools import partial

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from quoteloom.folders import glob_paths, move_entries, qualify_path
from quoteloom.sources import small_files


@pytest.fixture(params=["mounted", "remote"])
def folder(request, spark, tmp_path):
    return (
        qualify_path(spark, str(tmp_path))
        if request.param == "mounted"
        else request.getfixturevalue("remote_dir")
    )


def test_writes_one_file_per_row_and_read_skips_hidden_and_empty_files(
    spark, tmp_path, folder
):
    files_df = spark.createDataFrame(
        [("a", "Đ\r\n1"), ("a", "2"), ("b", "3")], "shelf string, text string"
    )
    small_files.write_text_files(files_df, f"{folder}/files", "shelf", ".txt")
    partition_dir = next(tmp_path.glob("files/task=*/shelf=b"))
    for name, text in {".hidden": "4", "_hidden": "5", "empty": ""}.items():
        (partition_dir / name).write_text(text)
    texts_df = small_files.read_text_files(
        spark, glob_paths(spark, f"{folder}/files/task=*")
    )
    assert sorted(row.text for row in texts_df.collect()) == ["2\n", "3\n", "Đ\r\n1\n"]
    assert (tmp_path / "files" / "_SUCCESS").exists()


def test_failed_write_is_not_committed(spark, tmp_path):
    text = when(col("id") == 1, raise_error("lost")).otherwise("1")
    files_df = spark.range(2, numPartitions=2).select(
        lit("a").alias("shelf"), text.alias("text")
    )
    with pytest.raises(Exception, match="lost"):
        small_files.write_text_files(files_df, str(tmp_path), "shelf", ".txt")
    assert not [*tmp_path.glob("_SUCCESS"), *tmp_path.glob("task=*")]


def test_moves_on_mounted_filesystem_avoid_per_entry_round_trips(
    spark, tmp_path, round_trips
):
    folder = qualify_path(spark, str(tmp_path))
    names = [f"a {i}%20" for i in range(2000)]
    for name in names:
        (tmp_path / name).mkdir()
    targets = {f"{folder}/{name}": f"{folder}/moved/{name}" for name in names}
    assert round_trips(partial(move_entries, spark, targets)) < len(names)
    assert sorted(path.name for path in (tmp_path / "moved").iterdir()) == sorted(names)
