"""Train a quality classifier on a bounded sample of labelled texts and score the full corpus.

Sampling shuffles only ids, and scoring is a single pass over the texts with no shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, length, lit, xxhash64

from chatloom.llm import convnet
from chatloom.llm.convnet import Network, predict
from chatloom.llm.documents import text_bytes
from chatloom.sources.scratch import materialize, scratch_scope


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_rows: int = 4096,
    sample_bytes: int = 32 << 20,
    epochs: int = 4,
    turn_bytes: int = 64 << 10,
    seed: int = 0,
) -> Network:
    """Train the network on the binary ``quality`` column of ``labels``, joined on ``doc_id``.

    Training uses a deterministic sample of at most ``sample_rows`` labelled ids, whose untruncated
    texts total at most ``sample_bytes``. Texts longer than ``turn_bytes`` are downsampled in
    proportion to their length, so that a few very large texts cannot dominate training time.

    If an id has multiple labels they are averaged, and if it has multiple texts the
    lexicographically smallest is used. Null ids and labels are ignored. With no labelled texts,
    the network scores every text 0.5.
    """
    sampled_labels = (
        labels.filter(col("doc_id").isNotNull() & col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(avg((col("quality") > 0).cast("double")).alias("label"))
        .withColumn("draw", xxhash64(lit(seed), "doc_id"))
        .orderBy("draw", "doc_id")
        .limit(sample_rows)
    )
    cumulative_bytes = F.sum("n_bytes").over(Window.orderBy("draw", "doc_id"))
    with scratch_scope(docs.sparkSession):
        examples = materialize(
            docs.join(broadcast(sampled_labels.select("doc_id")), "doc_id", "left_semi")
            .groupBy("doc_id")
            .agg(F.min(text_bytes()).alias("data"))
        )
        within_budget = (
            examples.select("doc_id", length("data").alias("n_bytes"))
            .filter(col("n_bytes") <= sample_bytes)
            .join(sampled_labels, "doc_id")
            .withColumn("bytes_so_far", cumulative_bytes)
            .filter(col("bytes_so_far") <= sample_bytes)
        )
        sample = examples.join(broadcast(within_budget), "doc_id").toArrow()
    sample = sample.sort_by([("draw", "ascending"), ("doc_id", "ascending")])
    texts = sample["data"].to_pylist()
    targets = np.array(sample["label"])
    return convnet.fit(texts, targets, epochs, turn_bytes, seed)


def score_quality(docs: DataFrame, network: Network) -> DataFrame:
    """Add a ``score`` column with the probability that the full ``text`` is of good quality.

    The score depends only on the text, so duplicate rows get equal scores. Null text is scored as
    an empty string. Empty input returns an empty DataFrame.
    """

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(predict(network, texts.to_pylist()), pa.float64())

    return docs.withColumn("score", score(text_bytes()))
