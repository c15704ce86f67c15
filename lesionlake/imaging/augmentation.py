"""Random image augmentation. Sampled parameters are stored as columns so they can be inspected and reproduced."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from lesionlake.functions.expressions import array, struct, uniform
from lesionlake.imaging.pictures import Pictures
from lesionlake.imaging.pixels import INPUT_SIZE
from lesionlake.operators.splits import SEED

# Sampling ranges: the angle is in degrees, shifts are fractions of the image size, and zooms are scale factors.
AUGMENTATION_RANGES = {
    "angle": (-20.0, 20.0),
    "shift_y": (-0.2, 0.2),
    "shift_x": (-0.2, 0.2),
    "zoom_y": (0.8, 1.2),
    "zoom_x": (0.8, 1.2),
}
FLIP_PROBABILITY = 0.5


def sample_warp_params(key: str, epoch: str, seed: int = SEED) -> str:
    """Sample a struct of independent ``Resampler.warp`` arguments, deterministic for a given key, epoch and seed."""

    def sample_param(name: str, low: float, high: float) -> str:
        return uniform(low, high, str(seed), f"'{name}'", epoch, key)

    affine_params = {
        name: sample_param(name, *bounds)
        for name, bounds in AUGMENTATION_RANGES.items()
    }
    return struct(
        **affine_params,
        flipped=f"{sample_param('flipped', 0, 1)} < {FLIP_PROBABILITY}D",
    )


def augment_images(
    images_df: DataFrame,
    key: str,
    epochs: Iterable[int],
    size: tuple[int, int] = INPUT_SIZE,
    seed: int = SEED,
) -> Pictures:
    """Generate one augmented view per image and ``epoch``: resized, randomly warped and rescaled to [0, 1]."""
    per_epoch_df = images_df.selectExpr("*", f"explode({array(epochs)}) AS epoch")
    with_params_df = per_epoch_df.selectExpr(
        "*", f"inline(array({sample_warp_params(key, 'epoch', seed)}))"
    )
    return (
        Pictures(with_params_df)
        .resize(size)
        .warp(*AUGMENTATION_RANGES, "flipped")
        .rescale()
    )
