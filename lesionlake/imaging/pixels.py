"""Pixel operations on a single image, a NumPy array of shape (height, width, 3)."""

import math

import numpy as np
from numpy.typing import DTypeLike

# The network's input size (height, width) and the factor that normalises uint8 values to [0, 1].
INPUT_SIZE = (224, 224)
PIXEL_SCALE = 1 / 255


def nearest_indices(source_length: int, target_length: int) -> np.ndarray:
    """Return the source index nearest to each output pixel's centre along a resized axis."""
    return (2 * np.arange(target_length) + 1) * source_length // (2 * target_length)


def gather(image: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Select rows and columns by index. Column selection is slower, so it runs on the array with fewer rows."""
    if len(image) < len(rows):
        return image.take(columns, axis=1).take(rows, axis=0)
    return image.take(rows, axis=0).take(columns, axis=1)


def resize(image: np.ndarray, size: tuple[int, int] = INPUT_SIZE) -> np.ndarray:
    """Resize with nearest-neighbour interpolation, ignoring the aspect ratio."""
    return gather(image, *map(nearest_indices, image.shape, size))


def mirror(image: np.ndarray) -> np.ndarray:
    return image[:, ::-1]


def copy_into(target: np.ndarray, image: np.ndarray) -> None:
    """Copy an image into ``target``. Planar images are copied per channel, or NumPy would copy 3 values at a time."""
    if image.flags.c_contiguous:
        target[...] = image
    else:
        for channel in range(3):
            target[:, :, channel] = image[:, :, channel]


def _lerp(start: np.ndarray, end: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Linearly interpolate from ``start`` to ``end`` by ``weight``, overwriting ``end`` in place."""
    end -= start
    end *= weight
    end += start
    return end


def _unpack_channels(packed_pixels: np.ndarray, dtype: DTypeLike) -> np.ndarray:
    """Unpack 32-bit pixels into one row per colour channel."""
    planes = np.empty((3, len(packed_pixels)), np.uint8)
    # Casting to uint8 keeps the least significant byte.
    planes[0], planes[1], planes[2] = (
        packed_pixels,
        packed_pixels >> 8,
        packed_pixels >> 16,
    )
    return planes.astype(dtype)


class Resampler:
    """Bilinear resampler that preprocesses a uint8 image once for repeated warps.

    Each pixel is packed into a 32-bit word, so a single lookup fetches all channels. The spare byte flags pixels
    that differ from a neighbour below or to the right. Only those pixels need interpolation.
    """

    def __init__(self, image: np.ndarray):
        self.height, self.width, _ = image.shape
        padded = np.zeros((self.height + 1, self.width + 1, 4), np.uint8)
        for channel in range(3):
            np.copyto(padded[:-1, :-1, channel], image[:, :, channel], casting="safe")
        words = padded.view("<i4")[:, :, 0]
        words[-1], words[:, -1] = words[-2], words[:, -2]
        base = words[:-1, :-1]
        padded[:-1, :-1, 3] = edge_mask = (
            (base != words[1:, :-1])
            | (base != words[:-1, 1:])
            | (base != words[1:, 1:])
        )
        self._words = words.ravel()
        self._mostly_flat = 2 * np.count_nonzero(edge_mask) < edge_mask.size

    def warp(
        self,
        angle: float = 0.0,
        shift_y: float = 0.0,
        shift_x: float = 0.0,
        zoom_y: float = 1.0,
        zoom_x: float = 1.0,
        flipped: bool = False,
        dtype: DTypeLike = np.float64,
    ) -> np.ndarray:
        """Zoom, shift and rotate about the centre, then optionally flip horizontally, in one resampling pass.

        The angle is in degrees and shifts are fractions of the image size. A zoom below 1 magnifies. Border pixels
        are replicated. The result keeps the input's size and value range, and has a planar memory layout.
        """
        height, width = self.height, self.width
        centre_y = (height - 1) / 2
        centre_x = (width - 1) / 2
        sine = math.sin(math.radians(angle))
        cosine = math.cos(math.radians(angle))
        y_offsets = zoom_y * (np.arange(height) - centre_y) + height * shift_y
        x_offsets = (
            zoom_x * (np.arange(width)[:: -1 if flipped else 1] - centre_x)
            + width * shift_x
        )

        def compute_source_coords(
            row_terms: np.ndarray, column_terms: np.ndarray, length: int
        ) -> np.ndarray:
            coords = np.add.outer(
                row_terms.astype(dtype), column_terms.astype(dtype)
            ).ravel()
            return coords.clip(0, length - 1, out=coords)

        src_y = compute_source_coords(
            centre_y + y_offsets * cosine, -x_offsets * sine, height
        )
        src_x = compute_source_coords(
            centre_x + y_offsets * sine, x_offsets * cosine, width
        )
        top_left_idx = (
            src_y.astype(np.int32) * (width + 1) + src_x.astype(np.int32)
        ).astype(np.intp)
        if self._mostly_flat:
            top_left = self._words.take(top_left_idx)
            warped = _unpack_channels(top_left, dtype)
            edge_idx = np.flatnonzero(top_left >= 1 << 24)
            interpolated = self._interpolate(
                top_left_idx.take(edge_idx), src_y.take(edge_idx), src_x.take(edge_idx)
            )
            for plane, values in zip(warped, interpolated):
                plane[edge_idx] = values
        else:
            warped = self._interpolate(top_left_idx, src_y, src_x)
        return warped.reshape(3, height, width).transpose(1, 2, 0)

    def _interpolate(
        self, top_left_idx: np.ndarray, src_y: np.ndarray, src_x: np.ndarray
    ) -> np.ndarray:
        x_weight = src_x - np.floor(src_x)
        upper, lower = (
            _lerp(
                *(
                    _unpack_channels(
                        self._words[offset + dx :].take(top_left_idx), src_y.dtype
                    )
                    for dx in (0, 1)
                ),
                x_weight
            )
            for offset in (0, self.width + 1)
        )
        return _lerp(upper, lower, src_y - np.floor(src_y))
