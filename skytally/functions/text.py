"""Text normalization for string matching."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from skytally.functions.cells import blank_to_null


def normalize_text(col_name: str) -> Column:
    """Trim, strip accents and lowercase the text, returning null if the result is empty.

    Spark has no Unicode decomposition, so that step runs in an Arrow UDF. Apply this to distinct
    values rather than to every row.
    """

    @F.arrow_udf("string")
    def normalize_nfd(texts: pa.Array) -> pa.Array:
        return pc.utf8_normalize(texts, "NFD")

    unaccented = F.regexp_replace(normalize_nfd(blank_to_null(col_name)), r"\p{M}", "")
    return F.nullif(F.lower(unaccented), F.lit(""))
