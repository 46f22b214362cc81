"""Write one named text document per row. Uses Spark's writer, so any file system available to the session works."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.sizing import spread
from tallyhouse.sources import files


def write_documents(
    df: DataFrame, output_dir: str, name: Column, text: Column, line_sep: str = "\n"
) -> str:
    """Write each row's ``text`` as a UTF-8 file in the next numbered subdirectory, and return that number::

        <output_dir>/000002/document=<name>/part-*.txt

    Names must be unique and path-safe. Every file ends with ``line_sep``, which is appended if missing. The
    documents are published atomically, and previously written documents are left unchanged.
    """
    spark = df.sparkSession
    body = F.when(
        text.endswith(line_sep), F.left(text, F.length(text) - len(line_sep))
    ).otherwise(text)
    documents = spread(
        df.select(name.alias("document"), body.alias("value")), "document"
    )
    with files.transient_folder(spark, output_dir, "_documents") as staging_dir:
        documents.write.partitionBy("document").text(
            f"{staging_dir}/whole", lineSep=line_sep
        )
        return files.publish_numbered_folder(spark, f"{staging_dir}/whole", output_dir)


def document_name() -> Column:
    """Return the ``document`` partition value from a scanned file's path, falling back to the file name."""
    partition_value = F.regexp_extract(
        "_metadata.file_path", "/document=([^/]+)/[^/]+$", 1
    )
    return F.when(partition_value != "", partition_value).otherwise(
        F.col("_metadata.file_name")
    )
