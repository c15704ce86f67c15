"""Frozen networks that extract one feature vector per image using global average pooling."""

import functools
import io
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Any, ClassVar

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from lesionlake.imaging import pixels
from lesionlake.learning.network import Layer, load_layers
from lesionlake.sources.filesystem import qualify, read_file, resolve

# Tile extractor settings: layer name in the weights table, tile size in pixels and maximum activation.
TILE_LAYER = "patch"
TILE = 8
MAX_ACTIVATION = 6.0

INFERENCE_BATCH_SIZE = 16


class Extractor(ABC):
    """Base feature extractor. Images are resized to ``size`` and normalized as ``value * scale + offset``."""

    FILE_NAME: ClassVar[str]
    size: tuple[int, int]
    scale: float
    offset: float
    n_features: int

    @abstractmethod
    def to_bytes(self) -> bytes:
        """Serialize the network in the format read by the class's ``from_file``."""

    @abstractmethod
    def pool(self, images: Iterable[np.ndarray]) -> list[np.ndarray]:
        """Compute pooled features for images already resized to ``size``, with values in [0, 255]."""

    def features(self, images: Iterable[np.ndarray]) -> list[np.ndarray]:
        """Extract features from images of any size."""
        return self.pool(pixels.resize(image, self.size) for image in images)


@functools.lru_cache(maxsize=4096)
def _distinct_strips(
    source_length: int, target_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct source index sequences covered by tiles along one axis, and their relative frequencies."""
    indices = pixels.nearest_indices(source_length, target_length).reshape(-1, TILE)
    strips, counts = np.unique(indices, axis=0, return_counts=True)
    return strips.ravel(), counts / len(indices)


@dataclass(frozen=True)
class TileExtractor(Extractor):
    """Feature extractor that applies one dense layer to every 8 x 8 tile and averages the clipped activations."""

    FILE_NAME = "tiles.npy"

    layer: Layer
    size: tuple[int, int] = pixels.INPUT_SIZE
    scale: float = pixels.PIXEL_SCALE
    offset: float = 0.0

    @classmethod
    def load(cls, weights_df: DataFrame, *settings: Any) -> "TileExtractor":
        return cls(*load_layers(weights_df, [TILE_LAYER]), *settings)

    @classmethod
    def from_file(
        cls, spark: SparkSession, location: str, *settings: Any
    ) -> "TileExtractor":
        weights = np.load(io.BytesIO(read_file(*resolve(qualify(spark, location)))))
        return cls(Layer(weights[:-1], weights[-1]), *settings)

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.save(buffer, np.vstack(self.layer))
        return buffer.getvalue()

    def __post_init__(self) -> None:
        if self.layer.kernel.shape[0] != TILE * TILE * 3:
            raise ValueError(
                f"Layer {TILE_LAYER!r} must take {TILE * TILE * 3} inputs, one per value of a tile"
            )
        if any(length <= 0 or length % TILE for length in self.size):
            raise ValueError(
                f"The image size {self.size} does not divide into tiles of {TILE}"
            )

    @property
    def n_features(self) -> int:
        return self.layer.bias.size

    @functools.cached_property
    def _kernel(self) -> np.ndarray:
        """The kernel scaled for raw pixel values in [0, 255]."""
        return self.layer.kernel * self.scale

    @functools.cached_property
    def _bias(self) -> np.ndarray:
        return self.layer.bias + self.offset * self.layer.kernel.sum(axis=0)

    def packed_layer(self) -> bytes:
        """Serialize the kernel and bias for inputs in [0, 255], then ``MAX_ACTIVATION``, as little-endian float32."""
        return (
            np.concatenate([self._kernel.ravel(), self._bias, [MAX_ACTIVATION]])
            .astype("<f4")
            .tobytes()
        )

    def _activations(
        self, planes: np.ndarray, row_length: int, kernel: np.ndarray
    ) -> np.ndarray:
        """Compute activations of shape (channels, tiles). A tile row is ``row_length`` contiguous values in a plane."""
        # Viewing each tile row as a single element is much faster than rearranging individual values.
        tile_rows = np.ascontiguousarray(planes).view(
            f"V{row_length * planes.itemsize}"
        )
        tiles = (
            tile_rows.reshape(len(planes), -1, TILE, tile_rows.shape[2])
            .transpose(1, 3, 0, 2)
            .copy()
            .view(planes.dtype)
        )
        outputs = (
            kernel.T @ tiles.reshape(-1, len(kernel)).astype(kernel.dtype, copy=False).T
        )
        outputs += self._bias[:, None].astype(kernel.dtype)
        return outputs.clip(0, MAX_ACTIVATION, out=outputs)

    def pool(self, images: Iterable[np.ndarray]) -> list[np.ndarray]:
        planar_kernel = (
            self._kernel.reshape(-1, 3, self.n_features)
            .swapaxes(0, 1)
            .reshape(self._kernel.shape)
        )
        planar_images = (image.transpose(2, 0, 1) for image in images)
        activations = (
            self._activations(x, TILE, planar_kernel.astype(np.result_type(x, 1.0)))
            for x in planar_images
        )
        return [
            feature_map.mean(axis=1).astype(np.float64) for feature_map in activations
        ]

    def features(self, images: Iterable[np.ndarray]) -> list[np.ndarray]:
        return list(map(self._features_of, images))

    def _features_of(self, image: np.ndarray) -> np.ndarray:
        """Average the activations of distinct tiles by frequency, to avoid recomputing tiles repeated by upsampling."""
        (rows, row_weights), (columns, column_weights) = map(
            _distinct_strips, image.shape, self.size
        )
        unique_tiles = pixels.gather(image, rows, columns).reshape(1, len(rows), -1)
        return (
            self._activations(unique_tiles, TILE * 3, self._kernel)
            @ (row_weights[:, None] * column_weights).ravel()
        )


@functools.lru_cache(maxsize=2)
def _get_onnx_session(location: str, version: int | None) -> Any:
    """Return a session cached per worker process and file version. It uses one thread, as Spark runs a task per core."""
    import onnxruntime

    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = options.inter_op_num_threads = 1
    return onnxruntime.InferenceSession(
        read_file(*resolve(location)), options, providers=["CPUExecutionProvider"]
    )


@dataclass(frozen=True)
class OnnxExtractor(Extractor):
    """Feature extractor for a pretrained CNN backbone, loaded from an ONNX file that all executors can read.

    The input may be channels-first or channels-last. The first output must be a feature map with the same layout
    or an already pooled vector. Inference is batched unless the model has a fixed batch size of 1.
    """

    FILE_NAME = "network.onnx"

    location: str
    version: int | None
    colours_first: bool
    batch_size: int
    size: tuple[int, int]
    scale: float
    offset: float

    @classmethod
    def from_file(
        cls,
        spark: SparkSession,
        location: str,
        size: tuple[int, int] = pixels.INPUT_SIZE,
        scale: float = pixels.PIXEL_SCALE,
        offset: float = 0.0,
    ) -> "OnnxExtractor":
        location = qualify(spark, location)
        filesystem, path = resolve(location)
        version = filesystem.get_file_info(path).mtime_ns
        shapes = [
            model_input.shape
            for model_input in _get_onnx_session(location, version).get_inputs()
        ]
        if len(shapes) != 1 or len(shapes[0]) != 4:
            raise ValueError(
                f"{location} must take one batch of pictures, not inputs of the shapes {shapes}"
            )
        channels_first = shapes[0][1] == 3
        expected_shape = (1, 3, *size) if channels_first else (1, *size, 3)
        if any(
            isinstance(dim, int) and dim != expected_dim
            for dim, expected_dim in zip(shapes[0], expected_shape)
        ):
            raise ValueError(
                f"{location} takes the shape {shapes[0]}, which does not fit pictures of {size}"
            )
        return cls(
            location,
            version,
            channels_first,
            1 if shapes[0][0] == 1 else INFERENCE_BATCH_SIZE,
            size,
            scale,
            offset,
        )

    def to_bytes(self) -> bytes:
        return read_file(*resolve(self.location))

    @functools.cached_property
    def n_features(self) -> int:
        return self.pool([np.zeros((*self.size, 3))])[0].size

    def _batches(self, images: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
        """Yield normalized batches, each overwriting the same buffer. Images are copied while still in the CPU cache."""
        shape = (3, *self.size) if self.colours_first else (*self.size, 3)
        batch = np.empty((self.batch_size, *shape), np.float32)
        n_buffered = 0
        for image in images:
            slot = batch[n_buffered]
            pixels.copy_into(
                slot.transpose(1, 2, 0) if self.colours_first else slot, image
            )
            slot *= self.scale
            if self.offset:
                slot += self.offset
            n_buffered = (n_buffered + 1) % self.batch_size
            if not n_buffered:
                yield batch
        if n_buffered:
            yield batch[:n_buffered]

    def pool(self, images: Iterable[np.ndarray]) -> list[np.ndarray]:
        session = _get_onnx_session(self.location, self.version)
        pooled = []
        for batch in self._batches(images):
            output = session.run(None, {session.get_inputs()[0].name: batch})[0]
            feature_maps = (
                output if self.colours_first else np.moveaxis(output.T, -1, 0)
            )
            pooled.extend(
                feature_maps.reshape(*feature_maps.shape[:2], -1).mean(
                    axis=2, dtype=np.float64
                )
            )
        return pooled
