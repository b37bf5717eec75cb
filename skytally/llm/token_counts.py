"""Count tokens per document to size a corpus and find documents that exceed a context window."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from skytally.llm.corpus import with_batch_columns, text_or_empty
from skytally.llm.tokenizing import broadcast_encoder


def count_tokens(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Add `n_bytes` (UTF-8) and `n_tokens` for the full text, using the given tokenizer file.

    No BOS or EOS tokens are added, and special tokens in the text get the tokenizer library's
    default handling. An Arrow function encodes batches of equal byte size and returns only the
    counts; there is no shuffle.

    Null text is treated as empty and has no tokens. Each row is counted independently, regardless
    of id. Existing columns with the same names are overwritten.
    """
    get_encoder = broadcast_encoder(documents.sparkSession, tokenizer, with_ids=False)

    def count_batch(texts: pa.Array) -> dict:
        return {
            "n_bytes": pc.binary_length(texts),
            "n_tokens": get_encoder().count(texts),
        }

    return with_batch_columns(
        documents, text_or_empty(), count_batch, "n_bytes long, n_tokens long"
    )
