"""Export reports as plain files that can be read without this library."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from tallyhouse.session import run_together
from tallyhouse.sources import files
from tallyhouse.sources.documents import write_documents
from tallyhouse.sources.stored import FORMAT_OPTIONS

_POINTER_FILE = "LATEST"


def export_file(df: DataFrame, output_dir: str, name: str, file_format: str) -> None:
    """Write a small report to the single file ``<name>.<file_format>``, overwriting any previous export."""
    with files.transient_folder(df.sparkSession, output_dir, "_export") as staging_dir:
        df.coalesce(1).write.save(
            f"{staging_dir}/rows", file_format, **FORMAT_OPTIONS[file_format]
        )
        files.copy_file(
            df.sparkSession,
            f"{staging_dir}/rows/part-*",
            f"{output_dir}/{name}.{file_format}",
        )


def export_csv(
    folder: str,
    reports: Mapping[str, DataFrame],
    single_files: Mapping[str, DataFrame] | None = None,
) -> None:
    """Write related reports as the next numbered export in ``folder``, preserving each report's row order::

        <folder>/000002/<report>/part-*.csv
        <folder>/000002/<single file>.csv
        <folder>/LATEST

    The export is published atomically, then ``LATEST`` is updated with its number. Earlier exports are immutable, so
    readers never see a mix of versions. Each of the ``single_files`` is written by one task and should be small.
    """
    spark, single_files = next(iter(reports.values())).sparkSession, single_files or {}
    with files.transient_folder(spark, folder, "_export") as staging_dir:

        def write_report(name: str) -> None:
            reports[name].write.save(
                f"{staging_dir}/whole/{name}", "csv", **FORMAT_OPTIONS["csv"]
            )

        def write_single_file(name: str) -> None:
            single_files[name].coalesce(1).write.save(
                f"{staging_dir}/single/{name}", "csv", **FORMAT_OPTIONS["csv"]
            )
            [part_file] = files.glob_paths(spark, f"{staging_dir}/single/{name}/part-*")
            files.rename(spark, part_file, f"{staging_dir}/whole/{name}.csv")

        files.make_folder(spark, f"{staging_dir}/whole")
        writes = [partial(write_report, name) for name in reports]
        writes += [partial(write_single_file, name) for name in single_files]
        run_together(spark, *writes)
        version = files.publish_numbered_folder(spark, f"{staging_dir}/whole", folder)
    files.write_text(spark, f"{folder}/{_POINTER_FILE}", version)


def export_documents(
    df: DataFrame, folder: str, name: Column, text: Column, ending: str = "\n"
) -> None:
    """Write one document per row with ``write_documents`` and point ``LATEST`` at the new export."""
    files.write_text(
        df.sparkSession,
        f"{folder}/{_POINTER_FILE}",
        write_documents(df, folder, name, text, ending),
    )


def get_latest_export(spark: SparkSession, folder: str) -> str:
    """Return the path of the export that ``LATEST`` points to."""
    return f"{folder}/{files.read_text(spark, f'{folder}/{_POINTER_FILE}')}"
