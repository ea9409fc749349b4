from pathlib import Path

from pyspark.sql import functions as F

from tests.support import get_query_plan, collect_sorted_rows, write_hourly_archives
from weekpulse.sources.bronze import list_objects, open_store, read_lines, stream_lines
from weekpulse.streaming.runner import StreamRunConfig


def test_reads_only_validly_named_files_for_requested_dates(spark, lake):
    hours = ["2025-01-15-3", "2025-01-15-03", "2025-01-15-24", "2025-01-16-3"]
    write_hourly_archives(lake.bronze, {hour: [hour] for hour in hours})
    write_hourly_archives(f"{lake.bronze}/old", {"2025-01-15-4": ["in a subfolder"]})
    assert collect_sorted_rows(
        read_lines(spark, lake.bronze, "2025-01-15"), "line"
    ) == [("2025-01-15-3",)]
    assert read_lines(spark, lake.bronze).count() == 2
    assert read_lines(spark, lake.bronze, "2025-01-17").count() == 0


def test_repartitions_oversized_file_and_preserves_line_order(spark, lake):
    lines = [str(number) for number in range(3000)]
    write_hourly_archives(lake.bronze, {"2025-01-15-0": lines})
    repartitioned_df = read_lines(spark, lake.bronze, bytes_per_task=1000)
    assert [
        line for _, line in collect_sorted_rows(repartitioned_df, "line_id", "line")
    ] == lines
    assert repartitioned_df.select(F.spark_partition_id()).distinct().count() >= 4


def test_stream_repartitions_only_oversized_files(spark, lake, tmp_path):
    write_hourly_archives(
        lake.bronze, {"2025-01-15-0": map(str, range(3000)), "2025-01-15-1": "abc"}
    )
    lines_df = stream_lines(spark, lake.bronze, outsized_bytes=1000)
    writer = lines_df.withColumn("task", F.spark_partition_id()).writeStream
    run_config = StreamRunConfig(str(tmp_path / "progress"))
    run_config.start(writer.option("path", str(tmp_path / "lines"))).awaitTermination()
    grouped_by_file = spark.read.parquet(str(tmp_path / "lines")).groupBy("file_key")
    file_stats_df = grouped_by_file.agg(F.count("*"), F.count_distinct("task"))
    assert [row[1:] for row in collect_sorted_rows(file_stats_df)] == [
        (3000, 4),
        (3, 1),
    ]


def test_evenly_sized_files_are_not_shuffled(spark, lake):
    write_hourly_archives(
        lake.bronze, {f"2025-01-15-{hour}": ["line"] for hour in range(24)}
    )
    assert "Exchange" not in get_query_plan(
        read_lines(spark, lake.bronze, bytes_per_task=1)
    )


def test_list_objects_includes_empty_and_nested_files(spark, lake):
    assert list_objects(spark, lake.bronze).count() == 0
    keys = ["2025-01-15-0.json.gz", "old/2025-01-15-1.json.gz"]
    Path(lake.bronze, "old").mkdir(parents=True)
    for key in keys:
        Path(lake.bronze, key).touch()
    objects_df = list_objects(spark, f"file://{lake.bronze}")
    assert collect_sorted_rows(objects_df, "file_key", "n_bytes") == [
        (key, 0) for key in keys
    ]


def test_open_store_resolves_relative_paths_like_spark(spark):
    assert open_store(spark, "lake/bronze")[1] == str(Path.cwd() / "lake/bronze")
