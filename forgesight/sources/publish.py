"""Publish tables as plain folders that any tool can read."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from forgesight.schemas import empty_table
from forgesight.session import run_concurrently
from forgesight.sources.files import Directory, TemporaryDirectory

# For JSON Lines, keep null fields, parse naive timestamps as UTC and fail on malformed records.
FORMAT_OPTIONS = {
    "parquet": {},
    "json": {"ignoreNullFields": "false", "timeZone": "UTC", "mode": "FAILFAST"},
}


def publish_folders(
    spark: SparkSession, root: str, tables: Mapping[str, DataFrame], file_format: str
) -> None:
    """Overwrite each named subfolder of `root` with the corresponding DataFrame.

    All tables are staged before any is published. Part files are numbered sequentially and each
    overwrites its previous version; surplus part files are overwritten with zero-row files. No
    published path is ever deleted, and a subfolder with unexpected files raises `FileExistsError`.
    Publishing is not atomic, so an interrupted job must be rerun.
    """
    target = Directory(spark, root)

    def get_part_names(count: int) -> list[str]:
        return [f"part-{index:06d}.{file_format}" for index in range(count)]

    def stage_table(name: str, df: DataFrame) -> list[str]:
        df.write.options(**FORMAT_OPTIONS[file_format]).save(
            staging.locate(name), file_format
        )
        return [f"{name}/{file}" for file in staging.names(name)]

    def stage_empty_files(name: str, count: int) -> list[str]:
        content = staging.read(
            stage_table(f"{name}/blank", empty_table(spark, tables[name].schema))[0]
        )
        files = [f"{name}/{file}" for file in get_part_names(count)]
        for file in files:
            staging.create(file, content)
        return files

    existing_files = {name: target.names(name) for name in tables}
    for name, file_names in existing_files.items():
        if file_names != get_part_names(len(file_names)):
            raise FileExistsError(
                f"{target.locate(name)} holds files that were not published here"
            )

    with TemporaryDirectory(spark, root) as staging:
        staged = run_concurrently(
            spark, [partial(stage_table, *table) for table in tables.items()]
        )
        for name, files in zip(tables, staged, strict=True):
            if len(files) < len(existing_files[name]):
                files += stage_empty_files(name, len(existing_files[name]) - len(files))
            for file, part_name in zip(files, get_part_names(len(files)), strict=True):
                target.put(staging.locate(file), f"{name}/{part_name}")
