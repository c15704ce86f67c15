"""A fitted classifier: its feature normalisation, dense layers and class labels."""

import io
import json
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from lesionlake.functions import scores
from lesionlake.functions.expressions import array, literal
from lesionlake.learning.network import Layer, load_layers, softmax
from lesionlake.learning.preparation import Normaliser
from lesionlake.plans.tasks import Batches, map_batches
from lesionlake.sources.filesystem import qualify, read_file, resolve, write_file

# Layer names of a saved classification head in a weights table, in forward order.
HEAD_LAYERS = ("dense_1", "dense_2", "dense_3")


def feature_matrix(features: pa.Array | pa.ChunkedArray, n_features: int) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a matrix with one row per array."""
    column = (
        features.combine_chunks() if isinstance(features, pa.ChunkedArray) else features
    )
    return column.flatten().to_numpy().reshape(len(column), n_features)


@dataclass(frozen=True)
class Classifier:
    """A dense network with ReLU hidden layers and a softmax output. ``notes`` is saved with it as JSON metadata."""

    normaliser: Normaliser
    layers: Sequence[Layer]
    classes: Sequence[str | int]
    notes: dict[str, Any] = field(default_factory=dict)

    @classmethod
    def from_weights(
        cls, weights_df: DataFrame, layer_names: Sequence[str] = HEAD_LAYERS
    ) -> "Classifier":
        """Build a classification head from a weights table, with no normalisation and integer class labels."""
        layers = load_layers(weights_df, layer_names)
        n_inputs = len(layers[0].kernel)
        return cls(
            Normaliser(np.zeros(n_inputs), np.ones(n_inputs)),
            layers,
            list(range(layers[-1].bias.size)),
        )

    @property
    def n_inputs(self) -> int:
        return len(self.layers[0].kernel)

    def require_inputs(self, n_features: int) -> None:
        if n_features != self.n_inputs:
            raise ValueError(
                f"The classifier takes {self.n_inputs} features, but gets {n_features}"
            )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return class probabilities for one feature vector, or for each row of a matrix."""
        activations = self.normaliser.apply(features)
        for kernel, bias in self.layers[:-1]:
            activations = np.maximum(activations @ kernel + bias, 0)
        return softmax(activations @ self.layers[-1].kernel + self.layers[-1].bias)

    def transform(self, df: DataFrame, output_col: str = "probabilities") -> DataFrame:
        """Add an array column of class probabilities for each row's ``features``."""

        def predict_batches(batches: Batches) -> Batches:
            for batch in batches:
                probabilities = self.probabilities(
                    feature_matrix(batch["features"], self.n_inputs)
                )
                offsets = np.arange(len(probabilities) + 1, dtype=np.int32) * len(
                    self.classes
                )
                yield batch.append_column(
                    output_col, pa.ListArray.from_arrays(offsets, probabilities.ravel())
                )

        return map_batches(
            df,
            predict_batches,
            StructType([*df.schema, StructField(output_col, ArrayType(DoubleType()))]),
        )

    @property
    def class_type(self) -> str:
        return "string" if isinstance(self.classes[0], str) else "int"

    def verdict(self, probabilities_col: str, prefix: str = "") -> list[str]:
        """Return SQL expressions for the most probable class as ``prediction``, and for its ``confidence``."""
        classes_expr = array(
            map(literal, self.classes) if self.class_type == "string" else self.classes
        )
        return [
            f"get({classes_expr}, {scores.argmax(probabilities_col)}) AS {prefix}prediction",
            f"{scores.confidence(probabilities_col)} AS {prefix}confidence",
        ]

    def predict(self, df: DataFrame, prefix: str = "") -> DataFrame:
        """Add ``prediction`` and ``confidence`` columns for each row's ``features``."""
        return self.transform(df, "_scores").selectExpr(
            "* EXCEPT (_scores)", *self.verdict("_scores", prefix)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the classifier atomically as a single NumPy archive."""
        arrays = self.normaliser._asdict()
        for index, layer in enumerate(self.layers):
            arrays |= {f"kernel_{index}": layer.kernel, f"bias_{index}": layer.bias}
        metadata = json.dumps(
            {
                "n_layers": len(self.layers),
                "classes": list(self.classes),
                "notes": self.notes,
            }
        )
        buffer = io.BytesIO()
        np.savez(buffer, description=metadata, **arrays)
        write_file(*resolve(qualify(spark, path)), buffer.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Classifier":
        with np.load(io.BytesIO(read_file(*resolve(qualify(spark, path))))) as archive:
            metadata = json.loads(archive["description"].item())
            layers = [
                Layer(archive[f"kernel_{k}"], archive[f"bias_{k}"])
                for k in range(metadata["n_layers"])
            ]
            normaliser = Normaliser(archive["mean"], archive["scale"])
        return cls(normaliser, layers, metadata["classes"], metadata["notes"])
