"""Token counts of whole texts, without handing the tokens back to Spark."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightjar.llm.encoders import byte_slices, shared_model

MAX_TOKENS = 4096


def with_token_counts(documents: DataFrame, model_path: str, limit: int = MAX_TOKENS) -> DataFrame:
    """``documents`` plus one struct column ``tokens``: ``n_bytes`` (UTF-8), ``n_tokens``, ``over_limit``.

    Counts are those of the model's library without begin, end or padding
    tokens. An Arrow function gets batches of texts, handles them in slices of
    similar bytes rather than rows, and returns lengths only. Long texts are
    encoded word by word at places that no token crosses, so memory follows the
    slice. Null counts as the empty text. All other columns pass through, a
    column named ``tokens`` being replaced.
    """
    encoder = shared_model(documents.sparkSession, model_path)

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        encode = encoder()
        counts = [encode.count(part) for _, part in byte_slices(texts)]
        return pa.array(np.concatenate(counts) if counts else np.zeros(0, np.int64), pa.int64())

    counted = documents.withColumn("tokens", count("text"))
    return counted.withColumn("tokens", F.struct(
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        F.col("tokens").alias("n_tokens"),
        (F.col("tokens") > limit).alias("over_limit"),
    ))
