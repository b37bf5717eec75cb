"""Strict CSV parsing that preserves every input line.

Spark's CSV reader pads short rows, tolerates malformed quotes and silently drops blank lines. This
module reads files as text, validates each line and passes only well-formed lines to Spark's CSV
parser. A quoted field ends at its closing quote, embedded quotes are escaped by doubling, and
backslashes are literal. Multiline fields are not allowed, so files of any size are splittable.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.sources.files import Location

# Spark's parser drops NUL and treats U+FFFF as the end of a record. During parsing, they are
# replaced with LF and CR, which cannot occur within a line.
_NEWLINE_PLACEHOLDERS = {chr(0x0000): "\n", chr(0xFFFF): "\r"}


def _build_replace_sql(text: str, replacements: dict[str, str]) -> str:
    for old, new in replacements.items():
        text = f"replace({text}, string(x'{old.encode().hex()}'), string(x'{new.encode().hex()}'))"
    return text


@dataclass(frozen=True)
class CsvDialect:
    """Validates and parses a column named `line` using the given field separator."""

    separator: str

    def has_fields(self, min_fields: int, max_fields: int) -> Column:
        """Check whether a line consists of `min_fields` to `max_fields` well-formed fields."""
        separator = re.escape(self.separator)
        field_pattern = f'(?>[^"{separator}][^{separator}]*|(?:"[^"]*")*+)'
        return F.col("line").rlike(
            rf"^{field_pattern}(?:{separator}{field_pattern}){{{min_fields - 1},{max_fields - 1}}}+\z"
        )

    def is_header(self, columns: Sequence[str]) -> Column:
        """Check whether a line's fields are exactly `columns`, in order, ignoring case."""
        field_patterns = (
            f'(?:{re.escape(name)}|"{re.escape(name)}")' for name in columns
        )
        return F.col("line").rlike(
            rf"(?iu)^{re.escape(self.separator).join(field_patterns)}\z"
        )

    def parse(
        self,
        lines: DataFrame,
        columns: Sequence[str],
        selected_columns: Sequence[str] | None = None,
        text: str = "line",
    ) -> DataFrame:
        """Parse well-formed lines and append `selected_columns` (all `columns` by default).

        Fields are strings, mapped to `columns` by position. Empty and missing fields are null.
        """
        selected_columns = selected_columns or columns
        options = {"sep": self.separator, "quote": '"', "escape": '"'}
        schema = ", ".join(f"`{name}` string" for name in columns)
        parsed = F.from_csv(
            F.expr(_build_replace_sql(text, _NEWLINE_PLACEHOLDERS)), schema, options
        )
        selected_sql = ", ".join(f"_parsed.`{name}`" for name in selected_columns)
        restore_sql = _build_replace_sql(
            "field", {new: old for old, new in _NEWLINE_PLACEHOLDERS.items()}
        )
        field_exprs = (
            f"get(_fields, {index}) as `{name}`"
            for index, name in enumerate(selected_columns)
        )
        return (
            lines.withColumn("_parsed", parsed)
            .selectExpr(
                "*",
                f"transform(array({selected_sql}), field -> {restore_sql}) as _fields",
            )
            .selectExpr(*lines.columns, *field_exprs)
        )

    def split(
        self,
        lines: DataFrame,
        columns: Sequence[str],
        selected_columns: Sequence[str] | None = None,
    ) -> DataFrame:
        """Validate and parse lines, adding a `well_formed` flag. Malformed lines get null fields."""
        flagged_lines = lines.withColumn(
            "well_formed", self.has_fields(len(columns), len(columns))
        )
        return self.parse(
            flagged_lines, columns, selected_columns, text="if(well_formed, line, null)"
        )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 file, or a directory of part files in name order, as one row per line.

    `line_no` sorts in file order and `is_first` marks the first line of the entire input.
    """
    files = Location(spark, path).data_files()
    row_id = F.monotonically_increasing_id()
    position = F.struct(
        "_metadata.file_name", "_metadata.file_block_start", row_id.alias("row")
    )

    def read_files(paths: list[str]) -> DataFrame:
        return spark.read.text(paths).select(position, "value").toDF("line_no", "line")

    # Read the first part file separately to guarantee that its first line gets row ID 0.
    lines = read_files(files[:1] or [str(path)]).withColumn(
        "is_first", F.col("line_no.row") == 0
    )
    if len(files) > 1:
        lines = lines.union(read_files(files[1:]).withColumn("is_first", F.lit(False)))
    return lines


def write_lines(lines: DataFrame, output_dir: str) -> str:
    """Write archived `line` values to a new directory of text part files, sorted by `line_no`."""
    num_partitions = max(
        lines.sparkSession.sparkContext.defaultParallelism, lines.rdd.getNumPartitions()
    )
    sorted_lines = lines.repartitionByRange(
        num_partitions, "line_no"
    ).sortWithinPartitions("line_no")
    sorted_lines.select("line").write.text(output_dir)
    return output_dir
