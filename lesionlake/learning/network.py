"""Define dense layers and load them from a weights table."""

import itertools
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from lesionlake.functions.expressions import literal

MAX_LAYER_WEIGHTS = 1 << 24


class Layer(NamedTuple):
    """A dense layer that computes ``inputs @ kernel + bias``."""

    kernel: np.ndarray
    bias: np.ndarray


def load_layers(
    weights_df: DataFrame,
    layer_names: Sequence[str],
    max_weights: int = MAX_LAYER_WEIGHTS,
) -> list[Layer]:
    """Load the named layers, given in forward order. Raises ``ValueError`` if one is missing or malformed.

    Layers are copied to every task, so one with more than ``max_weights`` is rejected before it is collected.
    """
    is_valid_expr = f"""n_in > 0 AND n_out > 0 AND size(bias) = n_out
        AND size(kernel) = bigint(n_in) * n_out AND size(kernel) <= {max_weights}"""
    selected_df = weights_df.filter(
        f"layer IN ({', '.join(map(literal, layer_names))})"
    )
    table = selected_df.selectExpr(
        "layer",
        *(f"IF({is_valid_expr}, {field}, NULL) AS {field}" for field in Layer._fields),
    ).toArrow()
    stored_names = table["layer"].to_pylist()

    layers = []
    for name in layer_names:
        if stored_names.count(name) != 1:
            raise ValueError(
                f"The network needs one layer {name!r}, but has {stored_names.count(name)}"
            )
        params = [table[field][stored_names.index(name)] for field in Layer._fields]
        if not params[0].is_valid:
            raise ValueError(
                f"The weights of layer {name!r} do not match its shape, or are too many"
            )
        kernel, bias = (
            param.values.to_numpy(zero_copy_only=False).astype(np.float64)
            for param in params
        )
        if not (np.isfinite(kernel).all() and np.isfinite(bias).all()):
            raise ValueError(f"Layer {name!r} has weights that are null or not finite")
        layers.append(Layer(kernel.reshape(-1, bias.size), bias))

    for name, (previous, current) in zip(layer_names[1:], itertools.pairwise(layers)):
        if previous.bias.size != len(current.kernel):
            raise ValueError(
                f"Layer {name!r} takes {len(current.kernel)} inputs, but gets {previous.bias.size}"
            )
    return layers


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
