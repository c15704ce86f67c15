"""Score documents for toxicity with a recurrent network trained on a bounded sample of labelled documents."""

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lesionlake.functions.expressions import named_columns
from lesionlake.llm.blocks import TEXT, with_block_columns
from lesionlake.llm.frames import DOCUMENT_KEY, unused_name
from lesionlake.llm.toxicity_model import NetworkSettings, ToxicityModel, train
from lesionlake.plans.scratch import checkpoint
from lesionlake.plans.tasks import Batches, map_batches

EXAMPLES_PER_LABEL = 4000
BYTES_PER_LABEL = 10 << 20


def sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    n_per_label: int = EXAMPLES_PER_LABEL,
    bytes_per_label: int = BYTES_PER_LABEL,
) -> DataFrame:
    """Sample full texts with their ``toxic`` label, limited to ``n_per_label`` texts and ``bytes_per_label`` bytes.

    Sampling uses a hash of the id and text, so it does not depend on the storage layout. Labels other than 0 and 1,
    null ids and texts above the byte limit are skipped. If an id has conflicting labels, 1 takes precedence.
    """
    valid_labels = (
        labels.filter("int(toxic) IN (0, 1)")
        .groupBy("doc_id")
        .agg(*named_columns(toxic="max(int(toxic))"))
    )
    keyed = docs.select("doc_id", *named_columns(key=DOCUMENT_KEY, text=TEXT))
    doc_sizes = keyed.selectExpr(
        "doc_id", "key", "xxhash64(key) AS draw", "octet_length(text) AS n_bytes"
    )
    labelled = checkpoint(
        doc_sizes.filter(f"n_bytes <= {bytes_per_label}")
        .join(valid_labels, "doc_id")
        .distinct()
    )
    samples = [
        labelled.filter(f"toxic = {label}").orderBy("draw", "key").limit(n_per_label)
        for label in (0, 1)
    ]
    running_total = (
        "sum(n_bytes) OVER (PARTITION BY toxic ORDER BY draw, key) AS so_far"
    )
    sampled_keys = (
        samples[0]
        .union(samples[1])
        .selectExpr("key", "draw", "toxic", running_total)
        .filter(f"so_far <= {bytes_per_label}")
    )
    return (
        keyed.join(F.broadcast(sampled_keys), "key")
        .select("draw", "text", "toxic")
        .distinct()
    )


def fit(
    examples: DataFrame, settings: NetworkSettings = NetworkSettings()
) -> ToxicityModel:
    """Train on the bounded output of ``sample_examples`` in a single task, so only the model reaches the driver.

    Without toxic examples, the model classifies every text as non-toxic.
    """

    def train_partition(batches: Batches) -> Batches:
        if buffered := list(batches):
            sample = pa.concat_batches(buffered).sort_by("draw")
            model = train(sample["text"], sample["toxic"].to_numpy(), settings)
            pa.default_memory_pool().release_unused()
            yield pa.record_batch({"model": [pickle.dumps(model)]})

    rows = map_batches(
        examples.repartition(1), train_partition, "model binary"
    ).collect()
    return (
        pickle.loads(rows[0].model)
        if rows
        else train(pa.array([], pa.string()), np.empty(0), settings)
    )


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "score"
) -> DataFrame:
    """Add each text's maximum toxicity score, from 0 to 1, over its sliding windows. Requires no shuffle.

    The score depends only on the text, regardless of its length. A null text is scored as the empty string, which
    the network is trained to classify as non-toxic. Empty input produces an empty DataFrame.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_texts(text: pa.Array) -> list[np.ndarray]:
        return [broadcast_model.value.scores(text)]

    return with_block_columns(docs, score_texts, f"{output_col} double", text=TEXT)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the documents that score below the threshold, preserving the input schema."""
    score_col = unused_name(docs, "_score")
    return (
        with_toxicity(docs, model, score_col)
        .filter(F.col(score_col) < threshold)
        .drop(score_col)
    )
