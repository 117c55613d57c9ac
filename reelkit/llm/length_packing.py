"""Group sequences of like length into training batches with the least padding.

Dynamic programming over the histogram of all lengths chooses the bucket limits that
minimise padding. Within a bucket, batches hold as many sequences as a token budget allows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelkit.llm.storage import stored

CONTEXT_TOKENS = 8192  # longest sequence; longer texts are split into several
LENGTH_STEP = 64  # bucket limits are multiples of this
BUCKETS = 16
BATCH_TOKENS = 1 << 18  # of a batch, padding included
BATCHES_PER_GROUP = 256  # numbered together; each group ends with one batch that may not be full


def best_limits(counts: np.ndarray, buckets: int) -> list[int]:
    """Indexes of the limits that minimise padding.

    ``counts[i]`` sequences have length i + 1; each is padded to the next limit.
    """
    n = len(counts)
    below = np.concatenate([[0], np.cumsum(counts, dtype=float)])
    cost = np.where(np.arange(1, n + 1), below[1:] * np.arange(1, n + 1), 0)  # padded tokens with one bucket up to i
    choices = []
    for _ in range(1, min(buckets, n)):
        # A last bucket (j, i] pads its sequences to i + 1.
        total = cost[None, :] + (below[1:, None] - below[None, 1:]) * np.arange(1, n + 1)[:, None]
        total[np.arange(n)[None, :] >= np.arange(n)[:, None]] = np.inf
        choice = total.argmin(axis=1)
        better = total[np.arange(n), choice]
        choices.append(np.where(better < cost, choice, -1))
        cost = np.minimum(better, cost)
    limits, at = [n - 1], n - 1
    for choice in reversed(choices):
        if choice[at] >= 0:
            at = int(choice[at])
            limits.append(at)
    return sorted(limits)


def pack_by_length(docs: DataFrame, id_column: str = "doc_id", tokens: Column | None = None, text_column: str = "text",
                   context_tokens: int = CONTEXT_TOKENS, buckets: int = BUCKETS,
                   batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """Assign every sequence of every document to a batch.

    ``tokens`` gives the length of a row; by default it is the number of UTF-8 bytes of the text, the
    tokens of a byte-level model. Returns ``batch_id, bucket_tokens, doc_id, first_token, n_tokens``,
    one row for each sequence: a document longer than ``context_tokens`` has several, one without tokens
    (null or empty text) has none. All sequences of a batch are padded to bucket_tokens, and a batch
    has at most ``batch_tokens`` tokens then. Repeated rows are packed as often as they occur.
    """
    length = tokens if tokens is not None else F.octet_length(F.col(text_column))
    starts = F.sequence(F.lit(0), (F.col("length") - 1).cast("int"), F.lit(context_tokens))
    pieces = (docs.select(F.col(id_column).alias("doc_id"), length.alias("length")).where("length > 0")
              .select("doc_id", "length", F.explode(starts).alias("first_token"))
              .select("doc_id", "first_token",
                      F.least(F.col("length") - F.col("first_token"), F.lit(context_tokens)).cast("int").alias("n_tokens")))
    pieces = stored(pieces.withColumn("step", F.ceil(F.col("n_tokens") / LENGTH_STEP).cast("int"))
                    .withColumn("sequence", F.monotonically_increasing_id()), "sequences")

    counts = np.zeros(-(-context_tokens // LENGTH_STEP), np.int64)  # at most one row for each step
    for row in pieces.groupBy("step").count().collect():
        counts[row["step"] - 1] = row["count"]
    limits = best_limits(counts, buckets)
    bucket = F.lit(None).cast("int")
    groups = F.lit(1)
    for low, high in reversed(list(zip([-1, *limits[:-1]], limits))):
        tokens_each = (high + 1) * LENGTH_STEP
        group_size = max(1, batch_tokens // tokens_each) * BATCHES_PER_GROUP
        bucket = F.when(F.col("step") <= high + 1, tokens_each).otherwise(bucket)
        groups = F.when(F.col("step") <= high + 1, int(-(-counts[low + 1:high + 1].sum() // group_size)) or 1).otherwise(groups)

    group = F.pmod(F.xxhash64("sequence"), groups)
    placed = pieces.withColumn("bucket_tokens", bucket).withColumn("group", group)
    order = Window.partitionBy("bucket_tokens", "group").orderBy("doc_id", "first_token", "sequence")
    capacity = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.col("bucket_tokens")))
    number = F.floor((F.row_number().over(order) - 1) / capacity)
    return placed.select(F.concat_ws("-", "bucket_tokens", "group", number).alias("batch_id"),
                         "bucket_tokens", "doc_id", "first_token", "n_tokens")
