"""Unoptimized reference implementations of the image operations, used to compute expected test results."""

import math
from pathlib import Path

import numpy as np
from pyspark.sql import SparkSession

from tests.samples import write_files, read_rows

IMAGE_SIZE = 224


def load_images(folder: str) -> dict[str, np.ndarray]:
    return {
        row["image_id"]: np.frombuffer(row["pixels"], np.uint8).reshape(
            row["height"], row["width"], 3
        )
        for row in read_rows(folder, "bitmaps")
        if None not in row.values()
        and min(row["height"], row["width"]) > 0
        and len(row["pixels"]) == row["height"] * row["width"] * 3
    }


def decode_with_spark(
    spark: SparkSession, files: dict[str, bytes | None], folder: Path
) -> dict[str, np.ndarray]:
    """Decode the files to RGB arrays with Spark's built-in image data source."""
    names = {f"{index}.image": key for index, key in enumerate(files) if files[key]}
    images_df = spark.read.format("image").load(
        write_files(folder, {name: files[key] for name, key in names.items()})
    )
    decoded = {}
    for image in images_df.select("image.*").filter("height > 0").collect():
        pixels = np.frombuffer(image.data, np.uint8).reshape(
            image.height, image.width, -1
        )
        decoded[names[Path(image.origin).name]] = pixels[
            :, :, [0, 0, 0] if image.nChannels == 1 else [2, 1, 0]
        ]
    return decoded


def resize_image(image: np.ndarray) -> np.ndarray:
    rows, columns = (
        [(2 * i + 1) * length // (2 * IMAGE_SIZE) for i in range(IMAGE_SIZE)]
        for length in image.shape[:2]
    )
    return image[np.ix_(rows, columns)]


def warp_image(
    image, angle=0.0, shift_y=0.0, shift_x=0.0, zoom_y=1.0, zoom_x=1.0, flipped=False
) -> np.ndarray:
    height, width, _ = image.shape
    y, x = np.indices((height, width))
    u = zoom_y * (y - (height - 1) / 2) + height * shift_y
    v = zoom_x * (x - (width - 1) / 2) + width * shift_x
    rotated = (u + 1j * v) * np.exp(1j * math.radians(angle))
    row = np.clip((height - 1) / 2 + rotated.real, 0, height - 1)
    column = np.clip((width - 1) / 2 + rotated.imag, 0, width - 1)
    result = np.zeros(image.shape)
    for neighbour_row in (row.astype(int), row.astype(int) + 1):
        for neighbour_col in (column.astype(int), column.astype(int) + 1):
            weight = (1 - abs(row - neighbour_row)) * (1 - abs(column - neighbour_col))
            result += (
                weight[:, :, None]
                * image[
                    neighbour_row.clip(max=height - 1),
                    neighbour_col.clip(max=width - 1),
                ]
            )
    return result[:, ::-1] if flipped else result


def moments(image: np.ndarray) -> list[float]:
    y, x, _ = np.indices(image.shape)
    probe_pixel = image[image.shape[0] // 4, image.shape[1] // 4, 0]
    return [
        float(value)
        for value in (
            image.mean(),
            (image * (y + 1)).mean(),
            (image * (x + 1)).mean(),
            probe_pixel,
        )
    ]


class ReferenceNetwork:
    """NumPy implementation of the network, using the weights saved in a dataset folder."""

    def __init__(self, folder: str):
        self.layers = {
            row["layer"]: (
                np.reshape(row["kernel"], (row["n_in"], row["n_out"])),
                np.array(row["bias"]),
            )
            for row in read_rows(folder, "network_weights")
        }

    def apply(self, name: str, inputs: np.ndarray) -> np.ndarray:
        return inputs @ self.layers[name][0] + self.layers[name][1]

    def feature_map(self, image: np.ndarray) -> np.ndarray:
        patches = [
            [image[y : y + 8, x : x + 8].ravel() for x in range(0, IMAGE_SIZE, 8)]
            for y in range(0, IMAGE_SIZE, 8)
        ]
        return self.apply("patch", np.array(patches) / 255).clip(0, 6)

    def features(self, image: np.ndarray) -> np.ndarray:
        return self.feature_map(image).mean(axis=(0, 1))

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        hidden = self.apply("dense_2", self.apply("dense_1", features).clip(0)).clip(0)
        logits = self.apply("dense_3", hidden)
        return np.exp(logits - np.logaddexp.reduce(logits))

    def verdict(self, image: np.ndarray | None) -> tuple:
        if image is None:
            return "invalid", None, None
        probabilities = self.probabilities(self.features(resize_image(image)))
        return "scored", int(probabilities.argmax()), float(probabilities.max())
