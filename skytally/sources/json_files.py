"""Writers for strictly valid UTF-8 JSON, and the corresponding readers.

Records are always sorted and serialized in parallel. JSON Lines output uses multiple part files
and suits exports that grow with the data. Browsers need a single document, which is built by
concatenating the part files; it has one entry per line so that it can be read back in parallel.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skytally.functions.json_text import to_json_with_nulls, nullify_non_finite
from skytally.operators.ranking import ascending
from skytally.sources.files import Location, Scratch

# Matches the entries Spark creates during a complete or partial JSON Lines write.
_EXPORT_FILE_PATTERN = re.compile(r"\.?(part-.*\.json|_SUCCESS|_temporary)(\.crc)?")


def write_json_lines(df: DataFrame, output_dir: str) -> None:
    """Write `df` as JSON Lines, preserving row order and replacing any previous export.

    The previous export is archived only once the new one is complete. Raises `FileExistsError` if
    `output_dir` contains anything that is not part of an export.
    """
    target = Location(df.sparkSession, output_dir)
    for entry in target.entries() if target.exists() else []:
        if not _EXPORT_FILE_PATTERN.fullmatch(entry.name):
            raise FileExistsError(
                f"{output_dir} holds {entry.name}, which is not part of an export."
            )
    with Scratch(df.sparkSession, "draft", beside=target) as staging_dir:
        nullify_non_finite(df).write.json(staging_dir.path, ignoreNullFields=False)
        target.set_aside()
        staging_dir.move_to(target.path)


def write_json_array(df: DataFrame, path: str, order_by: Sequence[str]) -> None:
    """Write the rows as one JSON array, replacing the old file only once the write completes."""
    _write_document(df, to_json_with_nulls(F.struct("*")), order_by, path, "[]")


def write_json_object(
    df: DataFrame, path: str, key_col: str, value_col: str, order_by: Sequence[str]
) -> None:
    """Write one JSON object mapping `key_col` to `value_col`, replacing the old file."""
    pair_json = to_json_with_nulls(F.create_map(key_col, value_col))
    _write_document(
        df, F.substring(pair_json, 2, F.length(pair_json) - 2), order_by, path, "{}"
    )


def _write_document(
    df: DataFrame, entry_json: Column, order_by: Sequence[str], path: str, brackets: str
) -> None:
    spark = df.sparkSession
    sorted_df = nullify_non_finite(df).orderBy(*ascending(order_by))
    with Scratch(spark, "json") as staging_dir:
        sorted_df.select(F.concat(F.lit(","), entry_json)).write.text(
            staging_dir.path, compression="none"
        )
        with Location(spark, path).replacing() as output_stream:
            output_stream.write(f"{brackets[0]}\n".encode())
            for index, part_file in enumerate(staging_dir.data_files()):
                # Every entry has a leading comma, which must be dropped from the first one.
                Location(spark, part_file).copy_to(
                    output_stream, skip=1 if index == 0 else 0
                )
            output_stream.write(f"{brackets[1]}\n".encode())


def _entries(spark: SparkSession, path: str) -> DataFrame:
    lines = spark.read.text(str(path)).filter("value not in ('[', ']', '{', '}')")
    return lines.selectExpr("trim(leading ',' from value) as record")


def read_json_records(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read this module's JSON Lines or array output as parsed fields plus the raw `record` text."""
    fields = F.from_json(
        "record", schema, {"mode": "FAILFAST", "allowNonNumericNumbers": "false"}
    )
    return (
        _entries(spark, path)
        .withColumn("_fields", fields)
        .select("_fields.*", "record")
    )


def read_json_object(spark: SparkSession, path: str, value_type: str) -> DataFrame:
    """Read the output of `write_json_object` as one (`key`, `value`) row per member."""
    pair_json = F.concat(F.lit("{"), "record", F.lit("}"))
    members = F.from_json(pair_json, f"map<string, {value_type}>", {"mode": "FAILFAST"})
    return _entries(spark, path).select(F.explode(members))
