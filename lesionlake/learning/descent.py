"""Mini-batch Adam (Kingma and Ba, 2015), run by each task on its shard of the examples once per epoch."""

import itertools
from collections.abc import Sequence

import numpy as np

from lesionlake.learning.network import Layer, softmax

# Adam's moment decay rates (beta1 and beta2), and its epsilon for numerical stability.
MEAN_DECAY = 0.9
SQUARE_DECAY = 0.999
STEP_EPSILON = 1e-7


def init_layers(layer_sizes: Sequence[int], seed: int) -> list[Layer]:
    """Initialise layers with Glorot-uniform kernels and zero biases."""
    rng = np.random.default_rng(seed)
    return [
        Layer(
            rng.uniform(-1, 1, (n_in, n_out)) * np.sqrt(6 / (n_in + n_out)),
            np.zeros(n_out),
        )
        for n_in, n_out in itertools.pairwise(layer_sizes)
    ]


def flatten_layers(layers: Sequence[Layer]) -> np.ndarray:
    return np.concatenate([param.ravel() for layer in layers for param in layer])


def unflatten_layers(vector: np.ndarray, template: Sequence[Layer]) -> list[Layer]:
    """Split a flat vector into layers shaped like ``template``. The layers are views of the vector."""
    params = iter(
        np.split(
            vector, np.cumsum([param.size for layer in template for param in layer])
        )
    )
    return [
        Layer(next(params).reshape(layer.kernel.shape), next(params))
        for layer in template
    ]


def compute_gradient(
    layers: Sequence[Layer],
    inputs: np.ndarray,
    targets: np.ndarray,
    dropout: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Return the gradient of a batch's mean cross-entropy, with dropout applied to the hidden units."""
    activations = [inputs]
    for kernel, bias in layers[:-1]:
        hidden = np.maximum(activations[-1] @ kernel + bias, 0)
        activations.append(
            hidden * (rng.random(hidden.shape) >= dropout) / (1 - dropout)
        )
    delta = softmax(activations[-1] @ layers[-1].kernel + layers[-1].bias)
    delta[np.arange(len(targets)), targets] -= 1
    delta /= len(targets)

    gradients = []
    for layer, layer_inputs in zip(reversed(layers), reversed(activations)):
        gradients.insert(0, Layer(layer_inputs.T @ delta, delta.sum(axis=0)))
        if layer_inputs is not inputs:
            delta = (delta @ layer.kernel.T) * (layer_inputs > 0) / (1 - dropout)
    return flatten_layers(gradients)


def run_sgd_epoch(
    initial_layers: Sequence[Layer],
    inputs: np.ndarray,
    targets: np.ndarray,
    learning_rate: float,
    batch_size: int,
    dropout: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Run one shuffled pass over the given examples and return the updated weights as a flat vector."""
    weights = flatten_layers(initial_layers).astype(np.float32)
    inputs = inputs.astype(np.float32)
    layers = unflatten_layers(weights, initial_layers)
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    indices = rng.permutation(len(targets))
    for step, start in enumerate(range(0, len(indices), batch_size), 1):
        batch_indices = indices[start : start + batch_size]
        gradient = compute_gradient(
            layers, inputs[batch_indices], targets[batch_indices], dropout, rng
        )
        first_moment += (1 - MEAN_DECAY) * (gradient - first_moment)
        second_moment += (1 - SQUARE_DECAY) * (gradient * gradient - second_moment)
        bias_corrected_rate = (
            learning_rate * (1 - SQUARE_DECAY**step) ** 0.5 / (1 - MEAN_DECAY**step)
        )
        weights -= (
            bias_corrected_rate * first_moment / (np.sqrt(second_moment) + STEP_EPSILON)
        )
    return weights
