"""Transforms for image DataFrames with ``height``, ``width`` and RGB ``pixels`` columns.

An image at the network's input size takes a megabyte as doubles. Transforms are therefore chained and applied
in one pass per row, and only the columns of the selected ``OutputSpec`` are returned to Spark::

    Pictures(images_df).resize().mirror().select(PIXELS)
"""

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Any

import numpy as np
from pyspark.sql import DataFrame

from lesionlake.imaging import pixels
from lesionlake.plans.tasks import with_computed_columns

IS_VALID_IMAGE = (
    "height > 0 AND width > 0 AND octet_length(pixels) = 3D * height * width"
)


def filter_valid_images(images_df: DataFrame) -> DataFrame:
    """Drop rows that failed to decode or whose byte length does not match their dimensions."""
    return images_df.filter(IS_VALID_IMAGE)


@dataclass(frozen=True)
class OutputSpec:
    """A DDL schema (``columns``) and the function that computes its values from a transformed image."""

    columns: str
    compute: Callable[[np.ndarray], tuple[Any, ...]]


def _as_bytes(image: np.ndarray) -> tuple[int, int, bytes]:
    return (
        *image.shape[:2],
        image.astype(np.uint8, casting="safe", copy=False).tobytes(),
    )


def _as_floats(image: np.ndarray) -> tuple[int, int, np.ndarray]:
    return *image.shape[:2], image.astype(np.float32).ravel()


def _sha256(image: np.ndarray) -> str:
    return hashlib.sha256(np.ascontiguousarray(image)).hexdigest()


def _colour_means(image: np.ndarray) -> list[float]:
    height, width, _ = image.shape
    return (image.sum(axis=0, dtype=np.float64).sum(axis=0) / (height * width)).tolist()


def _range(image: np.ndarray) -> tuple[float, ...]:
    return *_colour_means(image), float(image.min()), float(image.max())


def _moments(image: np.ndarray) -> tuple[float, ...]:
    height, width, _ = image.shape
    brightness = image.sum(axis=2, dtype=np.float64)
    row_sums = brightness.sum(axis=1)
    column_sums = brightness.sum(axis=0)
    totals = (
        row_sums.sum(),
        row_sums @ np.arange(1, height + 1),
        column_sums @ np.arange(1, width + 1),
    )
    return *(float(total) / image.size for total in totals), float(
        image[height // 4, width // 4, 0]
    )


_MEANS_SCHEMA = "mean_red double, mean_green double, mean_blue double"

# Full image data: as bytes, or as floats after a transform that produces fractional values.
PIXELS = OutputSpec("height int, width int, pixels binary", _as_bytes)
VALUES = OutputSpec("height int, width int, values array<float>", _as_floats)

# Checksums and summary statistics for validation and monitoring. The moments are sensitive to spatial shifts.
DIGEST = OutputSpec(
    "pixel_sha256 string, pixel_sum bigint",
    lambda image: (_sha256(image), int(image.sum())),
)
COLOURS = OutputSpec(
    f"{_MEANS_SCHEMA}, pixel_sha256 string",
    lambda image: (*_colour_means(image), _sha256(image)),
)
RANGE = OutputSpec(f"{_MEANS_SCHEMA}, min_value double, max_value double", _range)
MOMENTS = OutputSpec(
    "mean_value double, y_moment double, x_moment double, probe_red double", _moments
)

ImageTransform = Callable[[np.ndarray, dict[str, Any]], np.ndarray]


@dataclass(frozen=True)
class Pictures:
    """An image DataFrame and its pending transforms, each of which may read the ``parameters`` columns."""

    rows: DataFrame
    steps: Sequence[ImageTransform] = ()
    parameters: Sequence[str] = ()

    def then(self, step: ImageTransform, *parameters: str) -> "Pictures":
        return replace(
            self, steps=[*self.steps, step], parameters=[*self.parameters, *parameters]
        )

    def resize(self, size: tuple[int, int] = pixels.INPUT_SIZE) -> "Pictures":
        return self.then(lambda image, _: pixels.resize(image, size))

    def mirror(self) -> "Pictures":
        return self.then(lambda image, _: pixels.mirror(image))

    def rescale(
        self, scale: float = pixels.PIXEL_SCALE, offset: float = 0.0
    ) -> "Pictures":
        return self.then(lambda image, _: image * scale + offset)

    def warp(self, *columns: str) -> "Pictures":
        """Apply ``Resampler.warp`` to uint8 images, passing ``columns`` as per-row keyword arguments."""

        def warp_image(image: np.ndarray, row: dict[str, Any]) -> np.ndarray:
            return pixels.Resampler(image).warp(**{name: row[name] for name in columns})

        return self.then(warp_image, *columns)

    def select(self, output: OutputSpec) -> DataFrame:
        """Apply the transforms and replace ``pixels`` with the output columns. Null pixels yield null outputs."""
        steps = self.steps
        parameters = self.parameters
        compute = output.compute

        def transform_row(
            height: int, width: int, content: bytes | None, *values: Any
        ) -> tuple[Any, ...] | None:
            if content is None:
                return None
            image = np.frombuffer(content, np.uint8).reshape(height, width, 3)
            row = dict(zip(parameters, values))
            for step in steps:
                image = step(image, row)
            return compute(image)

        input_columns = ["height", "width", "pixels", *parameters]
        return with_computed_columns(
            self.rows, transform_row, input_columns, output.columns, drop=["pixels"]
        )
