"""Token counts of whole texts without building token ids per document.

Each worker counts the pieces of a distinct pre-token (a space-separated chunk)
once, and a document's count is the sum over its pre-tokens of that number times
their frequency. Documents stay where they were read: nothing is shuffled.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.llm.pieces import encoder


def token_count(text: Column, tokenizer: str) -> Column:
    """Number of tokens of a text, special tokens not added; 0 for a null or empty text.

    ``tokenizer`` is the path, on every executor, of a tokenizers file that marks word ends.
    """

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series(list(encoder(tokenizer).count(texts)), dtype="int64")

    return count(text)


def count_tokens(documents: DataFrame, tokenizer: str, limit: int = 2048) -> DataFrame:
    """Documents with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` in place of the text.

    One row per input row, repeated rows included; a null text counts as empty.
    Columns of those names in the input are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    measured = documents.withColumns({"n_bytes": F.octet_length(text).cast("long"), "n_tokens": token_count(text, tokenizer)})
    return measured.withColumn("over_limit", F.col("n_tokens") > limit).drop("text")
