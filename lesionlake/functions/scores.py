"""SQL expressions for arrays of class probabilities."""

from lesionlake.functions.expressions import double, has_no_nulls

# Epsilon for clipping probabilities in the loss, and the number of thresholds in the training ROC curve.
LOSS_CLIP = 1e-7
ROC_THRESHOLDS = 200


def are_probabilities(scores: str, n_classes: int) -> str:
    """Check that there is one value in [0, 1] per class. Never returns null and does not validate the sum."""
    in_range = f"array_min({scores}) >= 0 AND array_max({scores}) <= 1"
    return f"({has_no_nulls(scores)} AND size({scores}) = {n_classes} AND {in_range})"


def argmax(scores: str) -> str:
    """Return the zero-based index of the first maximum."""
    return f"int(array_position({scores}, array_max({scores})) - 1)"


def confidence(scores: str) -> str:
    return f"double(array_max({scores}))"


def cross_entropy(scores: str, label: str) -> str:
    """Compute the negative log probability of the true class, with clipping to keep the loss finite."""
    probability = f"double(get({scores}, {label}))"
    return f"-ln(least(greatest({probability}, {double(LOSS_CLIP)}), {double(1 - LOSS_CLIP)}))"


def threshold_bucket(probability: str) -> str:
    """Return the index of the highest evenly spaced threshold that the probability strictly exceeds."""
    return f"int(greatest(ceil(double({probability}) * {ROC_THRESHOLDS - 1}) - 1, 0))"


def one_hot(index: str, n_classes: str) -> str:
    """Build a one-hot array with 1 at the index and 0 elsewhere."""
    return f"concat(array_repeat(0D, {index}), array(1D), array_repeat(0D, {n_classes} - {index} - 1))"
