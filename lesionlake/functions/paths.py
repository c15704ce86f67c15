"""Bucket layout constants and SQL expressions for parsing and building object keys.

Keys are plain ``/``-delimited strings and are never decoded, trimmed or case-folded. A key
that ends in ``/`` is a folder marker.
"""

from lesionlake.functions.expressions import literal

# Data bucket prefixes and supported image file extensions.
RAW_PREFIX = "raw/"
RAW_IMAGES_PREFIX = "raw/img/"
SORTED_IMAGES_PREFIX = "cleaned/img/"
IMAGE_SUFFIXES = ("jpg", "jpeg", "png", "bmp")


def has_prefix(key: str, prefix: str) -> str:
    """Check whether the key starts with the prefix. Supports Parquet predicate pushdown."""
    return f"startswith({key}, {literal(prefix)})"


def is_folder(key: str) -> str:
    return f"endswith({key}, '/')"


def is_image(key: str, prefix: str = "") -> str:
    """Check whether the key is under the prefix and has an image extension (case-insensitive)."""
    suffixes = "|".join(IMAGE_SUFFIXES)
    return rf"({has_prefix(key, prefix)} AND {key} RLIKE r'(?i)\.(?:{suffixes})\z')"


def file_name(key: str) -> str:
    """Return the part of the key after the last ``/``."""
    return f"substring_index({key}, '/', -1)"


def image_id(key: str) -> str:
    """Return the file name up to its first dot, e.g. ``a`` for ``a.v2.png``."""
    return f"substring_index({file_name(key)}, '.', 1)"


def strip_prefix(key: str, prefix: str) -> str:
    """Remove the prefix from a key. Assumes that the key starts with it."""
    return f"substring({key}, {len(prefix) + 1})"


def first_folder(key: str, prefix: str) -> str:
    """Return the first folder name after the prefix, or null for a file directly under the prefix."""
    relative_key = strip_prefix(key, prefix)
    return f"IF(instr({relative_key}, '/') > 1, substring_index({relative_key}, '/', 1), NULL)"


def landing_key(path: str) -> str:
    """Build an uploaded file's landing key. Folders are flattened; only files under ``img`` get a separate prefix."""
    prefix = f"IF(substring_index({path}, '/', 1) = 'img', {literal(RAW_IMAGES_PREFIX)}, {literal(RAW_PREFIX)})"
    return f"concat({prefix}, {file_name(path)})"


def label_folder(label: str) -> str:
    """Build the folder prefix for a label's images."""
    return f"concat({literal(SORTED_IMAGES_PREFIX)}, bigint({label}), '/')"


def sorted_image_key(key: str, label: str) -> str:
    """Build an image's destination key in its label folder, or null if the label is null."""
    return f"concat({label_folder(label)}, {file_name(key)})"


def replace_prefix(key: str, source_prefix: str, target_prefix: str) -> str:
    """Replace the key's prefix and convert backslashes in the rest of the key to ``/``."""
    return rf"concat({literal(target_prefix)}, replace({strip_prefix(key, source_prefix)}, '\\', '/'))"
