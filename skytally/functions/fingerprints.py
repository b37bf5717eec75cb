"""128-bit digests for comparing wide rows without shuffling or storing them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIGEST_COLUMNS = ("_digest_1", "_digest_2")


def with_row_digest(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add `DIGEST_COLUMNS`, which match for rows with equal `columns`, including nulls and NaN."""
    # Spark's hash skips nulls, so without a separator, moving a value to an adjacent null column
    # would not change it. No string, bigint or double has the same four bytes as this separator.
    fields_sql = ", -1, ".join(f"`{name}`" for name in columns)
    # Using a struct makes codegen emit separate methods for hashing. Inlined next to the staging
    # casts, the hashing would make the generated method too large for the JVM to compile.
    packed_df = df.withColumn("_packed", F.expr(f"struct({fields_sql})"))
    digests = {name: F.expr(f"xxhash64('{name}', _packed)") for name in DIGEST_COLUMNS}
    return packed_df.withColumns(digests).drop("_packed")


def digest_sums(sign: Column | int = 1) -> dict[str, Column]:
    """Return aggregates for a group digest that ignores row order but counts duplicates.

    Group digests are additive. If `sign` is 1 for one set of rows and -1 for another, the sums are
    zero when the two sets are equal.
    """
    decimal_type = "decimal(38,0)"
    return {
        name: F.sum(F.col(name).cast(decimal_type) * sign) for name in DIGEST_COLUMNS
    }
