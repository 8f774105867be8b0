"""CSV export files: headerless lines of seven text fields.

The files are read with a fixed all-text schema, never inferred, and each line
keeps its file and its position in file order. Large files are still read in
parallel splits: within a split Spark reads lines in file order, so the split's
start and the order of arrival inside it give every line its place. An export is
one file, or a folder of part files in the order of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators.ordering import number_rows
from meterflow.schema import CSV_LINE, READING_FIELDS

# What the CSV parser reports for an empty unquoted field; Spark turns it into NULL.
# A control character that a text field never holds keeps it apart from real text.
UNQUOTED_EMPTY = "\u0000"

PART_FILE = r"/part-[^/]*$"

CSV_OPTIONS = {
    "header": "false",
    "escape": '"',
    "nullValue": UNQUOTED_EMPTY,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def read_exports(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the CSV exports under ``path``: src_file, line_no (1-based), the seven fields.

    ``src_file`` is the path of the export's file, or of the folder that holds its parts.

    Fields are read exactly as written: no trimming, no type inference; an
    empty unquoted field is NULL and a quoted empty field is empty text.
    Lines must not contain line breaks, which keeps the files splittable.
    """
    lines = spark.read.schema(CSV_LINE).options(**CSV_OPTIONS).csv(path)
    placed = lines.select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("row_in_split"),
        *READING_FIELDS,
    )
    numbered = number_rows(placed, ["_file", "block_start", "row_in_split"], out="_position")
    numbered = numbered.withColumn("src_file", F.regexp_replace("_file", PART_FILE, ""))
    # One row per export.
    firsts = numbered.groupBy("src_file").agg(F.min("_position").alias("_first"))
    return numbered.join(firsts, "src_file").select(
        "src_file",
        (F.col("_position") - F.col("_first") + 1).alias("line_no"),
        *READING_FIELDS,
    )


def write_exports(lines: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write lines (src_file, line_no, seven fields) as one headerless CSV folder per file, in line order.

    A large file is written by several tasks, each a part with consecutive lines.
    ``mode="append"`` adds files beside those already in ``path``.
    """
    (
        lines.repartitionByRange("src_file", "line_no")
        .sortWithinPartitions("src_file", "line_no")
        .select("src_file", *READING_FIELDS)
        .write.partitionBy("src_file")
        .options(**{k: v for k, v in CSV_OPTIONS.items() if k not in ("nullValue", "emptyValue", "mode")})
        .option("emptyValue", '""')
        .mode(mode)
        .csv(path)
    )
