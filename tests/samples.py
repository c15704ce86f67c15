"""Build small tables, buckets and image files for the tests."""

import struct
import zlib
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lesionlake.sources.buckets import Bucket, TableBucket
from lesionlake.sources.tables import SCHEMAS

HEADER = b"lesion_id,image_id,dx,dx_type,age,sex,localization,notes"


def day(number: float) -> datetime:
    """Return the UTC timestamp ``number`` days after the start of 2025."""
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(days=number)


def make_arrow_table(rows: Sequence[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from rows; ``schema`` is a DDL string or the name of a dataset table."""
    spark_schema = StructType.fromDDL(SCHEMAS.get(schema, schema))
    return spark.createDataFrame(
        make_arrow_table(rows, to_arrow_schema(spark_schema)), spark_schema
    )


def read_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def write_dataset(
    folder: Path, base: str, keep_base: bool = True, **extra_rows: Sequence[tuple]
) -> str:
    """Copy the tables of ``base`` (schemas only unless ``keep_base``) to ``folder``, appending ``extra_rows``."""
    for name in SCHEMAS:
        table = pq.read_table(f"{base}/{name}.parquet")
        parts = [
            table if keep_base else table.slice(0, 0),
            make_arrow_table(extra_rows.get(name, []), table.schema),
        ]
        pq.write_table(pa.concat_tables(parts), folder / f"{name}.parquet")
    return str(folder)


def make_bucket(spark: SparkSession, files: dict[str, bytes | None]) -> TableBucket:
    rows = [
        (key, day(index), content) for index, (key, content) in enumerate(files.items())
    ]
    return TableBucket(make_dataframe(spark, rows, "raw_objects"))


def read_bucket_files(bucket: Bucket, prefix: str = "") -> dict[str, bytes | None]:
    """Return a bucket's file contents by object key, excluding folder markers."""
    return {
        row.object_key: row.content
        for row in bucket.objects(prefix, "NOT endswith(object_key, '/')").collect()
    }


def write_files(folder: Path, files: dict[str, bytes]) -> str:
    for key, content in files.items():
        (folder / key).parent.mkdir(parents=True, exist_ok=True)
        (folder / key).write_bytes(content)
    return str(folder)


def local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def encode_png(samples: np.ndarray, colour_type: int, palette: bytes = b"") -> bytes:
    """Encode 8-bit or big-endian 16-bit samples as a PNG file."""

    def encode_chunk(chunk_type: bytes, data: bytes) -> bytes:
        return (
            struct.pack(">I", len(data))
            + chunk_type
            + data
            + struct.pack(">I", zlib.crc32(chunk_type + data))
        )

    header = struct.pack(
        ">IIBBBBB",
        samples.shape[1],
        samples.shape[0],
        8 * samples.itemsize,
        colour_type,
        0,
        0,
        0,
    )
    scanlines = zlib.compress(b"".join(b"\0" + line.tobytes() for line in samples))
    palette_chunk = encode_chunk(b"PLTE", palette) if palette else b""
    return (
        b"\x89PNG\r\n\x1a\n"
        + encode_chunk(b"IHDR", header)
        + palette_chunk
        + encode_chunk(b"IDAT", scanlines)
        + encode_chunk(b"IEND", b"")
    )


def encode_bmp(image: np.ndarray, top_down: bool = False) -> bytes:
    height, width, _ = image.shape
    scanlines = image if top_down else image[::-1]
    pixels = b"".join(
        line[:, ::-1].tobytes() + bytes(-3 * width % 4) for line in scanlines
    )
    header = struct.pack(
        "<IiiHHIIiiII",
        40,
        width,
        -height if top_down else height,
        1,
        24,
        0,
        len(pixels),
        0,
        0,
        0,
        0,
    )
    return b"BM" + struct.pack("<III", 54 + len(pixels), 0, 54) + header + pixels


def make_solid_jpeg(
    levels: Sequence[int], height: int, width: int, subsampled: bool = False
) -> bytes:
    """Build a solid-colour baseline JPEG from grey or YCbCr levels. It must fit in one minimum coded unit (MCU)."""

    def encode_segment(marker: int, data: bytes) -> bytes:
        return struct.pack(">BBH", 0xFF, marker, len(data) + 2) + data

    def encode_block(dc_diff: int) -> str:
        """Encode the DC difference as a four-bit size and its value, followed by the end-of-block code."""
        size = abs(dc_diff).bit_length()
        return (
            f"{size:04b}"
            + (f"{dc_diff + (dc_diff < 0) * (2**size - 1):0{size}b}" if size else "")
            + "0"
        )

    luma, *chroma = (encode_block(8 * (level - 128)) for level in levels)
    bits = luma + encode_block(0) * 3 * subsampled + "".join(chroma)
    bits += "1" * (-len(bits) % 8)
    component_ids = range(1, len(levels) + 1)
    components = b"".join(
        bytes([n, 0x22 if subsampled and n == 1 else 0x11, 0]) for n in component_ids
    )
    segments = [
        encode_segment(0xE0, b"JFIF\0\1\1\0\0\1\0\1\0\0"),
        encode_segment(0xDB, bytes([0] + [1] * 64)),
        encode_segment(
            0xC0, struct.pack(">BHHB", 8, height, width, len(levels)) + components
        ),
        encode_segment(0xC4, bytes([0x00, 0, 0, 0, 12, *[0] * 12, *range(12)])),
        encode_segment(0xC4, bytes([0x10, 1, *[0] * 15, 0])),
        encode_segment(
            0xDA,
            bytes(
                [
                    len(levels),
                    *(byte for n in component_ids for byte in (n, 0)),
                    0,
                    63,
                    0,
                ]
            ),
        ),
    ]
    scan = int(bits, 2).to_bytes(len(bits) // 8).replace(b"\xff", b"\xff\0")
    return b"\xff\xd8" + b"".join(segments) + scan + b"\xff\xd9"


def make_relu_model(*shape: int) -> bytes:
    """Build a minimal ONNX model with one ReLU on an input of the given shape. Each dimension must be below 128."""

    def encode_field(number: int, *parts: bytes) -> bytes:
        return bytes([number << 3 | 2, sum(map(len, parts))]) + b"".join(parts)

    def encode_value_info(name: bytes) -> bytes:
        dims = encode_field(2, *(encode_field(1, bytes([8, size])) for size in shape))
        return encode_field(1, name) + encode_field(
            2, encode_field(1, b"\x08\x01", dims)
        )

    node = encode_field(
        1, encode_field(1, b"x"), encode_field(2, b"y"), encode_field(4, b"Relu")
    )
    graph = encode_field(
        7,
        node,
        encode_field(2, b"relu"),
        encode_field(11, encode_value_info(b"x")),
        encode_field(12, encode_value_info(b"y")),
    )
    return b"\x08\x08" + graph + encode_field(8, b"\x10\x0d")
