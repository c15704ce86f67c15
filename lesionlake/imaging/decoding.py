"""Decode a binary column of JPEG, PNG and BMP files to RGB images in the executor JVMs.

Spark's ``image`` source uses Java's codecs, but only supports standalone files and has to list them first.
``DecodeImage.java`` exposes the same codecs as a UDF, so bytes are decoded in the task that reads them.
Spark compiles it the same way as its own generated code, so no JDK is required.
"""

from pyspark.sql import DataFrame

from lesionlake.functions.expressions import optimizer_barrier
from lesionlake.imaging.java_functions import register_java_udf

# Larger images are decoded in strips of this many pixels, which bounds memory use but costs one pass per strip.
STRIP_PIXELS = 1 << 25

_UNBOUNDED_SIZE = (2**31 - 1, 2**31 - 1)
_TOO_LARGE_ERROR = "raise_error('A picture is larger than the 2 GB that a Spark value holds; decode it for a smaller size')"

# Detect the format from its two leading magic bytes.
_FORMAT = "CASE substring(content, 1, 2) WHEN X'FFD8' THEN 'jpeg' WHEN X'8950' THEN 'png' WHEN X'424D' THEN 'bmp' END"


def decode_images(
    files_df: DataFrame, for_size: tuple[int, int] = _UNBOUNDED_SIZE
) -> DataFrame:
    """Replace ``content`` with ``format``, ``height``, ``width`` and RGB ``pixels`` in top-down, row-major order.

    The format is detected from the content, not the file name. All four columns are null for undecodable files;
    size alone never causes nulls. If the images will be resized, pass ``for_size`` to downsample longer axes during
    decoding. This produces the same pixels and avoids transferring most of a large image to Python.
    """
    image_schema = "height int, width int, pixels binary"
    decode_udf = register_java_udf(
        files_df.sparkSession, "lesionlake_decode_image", "DecodeImage", image_schema
    )
    decode_expr = (
        f"{decode_udf}(_format, content, {for_size[0]}, {for_size[1]}, {STRIP_PIXELS})"
    )
    files_df = files_df.selectExpr("*", f"{_FORMAT} AS _format")
    decoded_df = files_df.selectExpr(
        "* EXCEPT (content)", f"{optimizer_barrier(decode_expr)} AS _picture"
    )
    return decoded_df.selectExpr(
        "* EXCEPT (_format, _picture)",
        "nvl2(_picture, _format, NULL) AS format",
        "_picture.height",
        "_picture.width",
        f"IF(_picture IS NULL, NULL, coalesce(_picture.pixels, {_TOO_LARGE_ERROR})) AS pixels",
    )
