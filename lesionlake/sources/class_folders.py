"""Image datasets with one folder per class. Images may be nested at any depth within their class folder."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from lesionlake.functions import paths
from lesionlake.functions.expressions import literal
from lesionlake.plans.joins import broadcast_if_small
from lesionlake.plans.ordering import with_row_number
from lesionlake.sources.buckets import BOOKKEEPING_DIR, Bucket, WritableBucket
from lesionlake.sources.keyed_table import KeyedTable


def _is_class_image(prefix: str) -> str:
    return f"{paths.is_image('object_key', prefix)} AND {paths.first_folder('object_key', prefix)} IS NOT NULL"


def filter_class_images(files: DataFrame, prefix: str) -> DataFrame:
    """Keep images in class folders, rename ``object_key`` to ``path`` and add ``class_name`` and ``file_name``."""
    return files.filter(_is_class_image(prefix)).selectExpr(
        "object_key AS path",
        f"{paths.first_folder('object_key', prefix)} AS class_name",
        f"{paths.file_name('object_key')} AS file_name",
        "* EXCEPT (object_key)",
    )


def outdated_keys(bucket: WritableBucket, prefix: str) -> KeyedTable:
    """Return the table of outdated keys, each stored as an ``entry`` relative to the tree root.

    The table is stored at that root, so any bucket and prefix that point to the tree resolve to the same table.
    """
    return KeyedTable(
        bucket.spark,
        f"{bucket.location}/{prefix}{BOOKKEEPING_DIR}/outdated",
        "entry string",
        ["entry"],
    )


class Tree(NamedTuple):
    """The files in a bucket under a prefix, which must be empty or end in ``/``."""

    bucket: Bucket
    prefix: str = ""

    def current_keys(self) -> DataFrame:
        """Return the ``object_key`` of every file and folder, excluding ``outdated_keys``."""
        keys = self.bucket.keys(self.prefix)
        if not self._was_relabelled():
            return keys
        outdated_df = (
            outdated_keys(*self)
            .read()
            .selectExpr(f"{literal(self.prefix)} || entry AS object_key")
        )
        return keys.join(outdated_df, "object_key", "left_anti")

    def read_images(self) -> DataFrame:
        """Read the current class images (see ``filter_class_images``) with their ``content``."""
        is_image = _is_class_image(self.prefix)
        if self._was_relabelled():
            return filter_class_images(
                self.bucket.fetch(self.current_keys().filter(is_image), self.prefix),
                self.prefix,
            )
        return filter_class_images(
            self.bucket.objects(self.prefix, is_image).select("object_key", "content"),
            self.prefix,
        )

    def _was_relabelled(self) -> bool:
        return isinstance(self.bucket, WritableBucket) and bool(
            outdated_keys(*self).last_commit().changes
        )


def label_to_folder_name(label: str) -> str:
    """Build a SQL expression that formats a numeric label as a class folder name, or null if it is not an integer."""
    integer_label = f"try_cast({label} AS DECIMAL(38, 0))"
    return f"IF({label} = {integer_label}, string({integer_label}), NULL)"


def index_classes(files: DataFrame, prefix: str) -> DataFrame:
    """Return ``class_name``, ``class_index`` and ``n_classes`` for every class, including those without images.

    Classes are indexed from 0 in lexicographic order, so folder ``10`` sorts before folder ``2``.
    """
    class_names = (
        files.filter(paths.has_prefix("object_key", prefix))
        .selectExpr(f"{paths.first_folder('object_key', prefix)} AS class_name")
        .filter("class_name IS NOT NULL")
        .distinct()
    )
    ranked_df = with_row_number(class_names, ["class_name"])
    indexed_df = ranked_df.selectExpr(
        "class_name", "int(place - 1) AS class_index", "int(group_size) AS n_classes"
    )
    return broadcast_if_small(indexed_df)
