"""Build file manifests from listings alone: classify files, assign destinations and detect collisions.

A listing has the columns ``object_key`` and ``size_bytes``. The size is null for unreadable files.
"""

from pyspark.sql import DataFrame

from lesionlake.functions import paths
from lesionlake.functions.expressions import double, named_columns
from lesionlake.operators.cleaning import HAS_ID
from lesionlake.operators.splits import split_sizes
from lesionlake.plans.joins import broadcast_if_small, lookup_join
from lesionlake.plans.scratch import checkpoint

IS_RAW_IMAGE = paths.is_image("object_key", paths.RAW_IMAGES_PREFIX)


def describe_files(listing: DataFrame) -> DataFrame:
    """Return each key's ``file_name``, ``kind`` (``folder``, ``image`` or ``other``) and, for images, ``image_id``."""
    kind = f"CASE WHEN {paths.is_folder('object_key')} THEN 'folder' WHEN {IS_RAW_IMAGE} THEN 'image' ELSE 'other' END"
    return listing.selectExpr(
        "object_key",
        f"{paths.file_name('object_key')} AS file_name",
        f"{kind} AS kind",
        f"IF({IS_RAW_IMAGE}, {paths.image_id('object_key')}, NULL) AS image_id",
        "size_bytes",
    )


def filter_raw_images(listing: DataFrame) -> DataFrame:
    """Filter to image files in the landing area and add ``image_id``. Supports streaming DataFrames."""
    return listing.filter(IS_RAW_IMAGE).selectExpr(
        "*", f"{paths.image_id('object_key')} AS image_id"
    )


def _resolve_collisions(files: DataFrame, target_expr: str) -> DataFrame:
    """Add a ``wins`` flag. Among readable files with the same target, it is true only for the lowest key.

    Only colliding targets are joined back, and there are usually few. The listing is checkpointed because
    it is scanned twice and computing the sizes may require reading every file.
    """
    files = checkpoint(files).selectExpr("*", f"{target_expr} AS _target")
    collisions = (
        files.filter("size_bytes IS NOT NULL")
        .groupBy("_target")
        .agg(*named_columns(_winner="min(object_key)", _n_files="count(*)"))
        .filter("_n_files > 1")
    )
    joined = lookup_join(files, broadcast_if_small(collisions), "_target")
    return joined.selectExpr(
        "* EXCEPT (_target, _winner, _n_files)",
        "coalesce(_winner = object_key, true) AS wins",
    )


def plan_upload(listing: DataFrame) -> DataFrame:
    """Assign each file a landing ``dest_key`` and a ``status``: ``uploaded``, ``collision`` or ``error``."""
    dest_key = paths.landing_key("object_key")
    files = _resolve_collisions(
        listing.filter(f"NOT {paths.is_folder('object_key')}"), dest_key
    )
    status = "CASE WHEN size_bytes IS NULL THEN 'error' WHEN wins THEN 'uploaded' ELSE 'collision' END"
    return files.selectExpr(
        "* EXCEPT (wins)", f"{dest_key} AS dest_key", f"{status} AS status"
    )


def plan_sort(listing: DataFrame, labels: DataFrame) -> DataFrame:
    """Join raw images to ``labels`` (``image_id``, ``dx_label``) and assign each a ``dest_key``.

    ``status`` is ``copied``, ``collision``, ``failed`` (unreadable) or ``unlabelled``.
    """
    # The file name contains the id, which determines the label, so files collide if and only if their names match.
    files = _resolve_collisions(
        filter_raw_images(listing), paths.file_name("object_key")
    )
    labelled = lookup_join(
        files, labels.selectExpr("image_id", "bigint(dx_label) AS dx_label"), "image_id"
    )
    status = """CASE WHEN dx_label IS NULL THEN 'unlabelled' WHEN size_bytes IS NULL THEN 'failed'
                     WHEN wins THEN 'copied' ELSE 'collision' END"""
    dest_key = paths.sorted_image_key("object_key", "dx_label")
    return labelled.selectExpr(
        "* EXCEPT (wins)", f"{dest_key} AS dest_key", f"{status} AS status"
    )


def apply_name_reservations(plan: DataFrame, reservations: DataFrame) -> DataFrame:
    """Reserve each file name in ``reservations`` for its ``object_key``, regardless of the file's current label."""
    name_cols = named_columns(_name=paths.file_name("object_key"))
    owners = reservations.groupBy(*name_cols).agg(
        *named_columns(_owner="min(object_key)")
    )
    joined = lookup_join(plan.select("*", *name_cols), owners, "_name")
    status = """CASE WHEN _owner IS NULL OR status NOT IN ('copied', 'collision') THEN status
                     WHEN _owner = object_key THEN 'copied' ELSE 'collision' END"""
    return joined.selectExpr("* EXCEPT (_name, _owner, status)", f"{status} AS status")


def plan_rebase(
    listing: DataFrame, source_prefix: str, target_prefix: str
) -> DataFrame:
    """Map each file to its ``target_path`` under the new prefix. ``n_sources`` above 1 indicates a collision."""
    files = listing.filter(
        f"{paths.has_prefix('object_key', source_prefix)} AND NOT {paths.is_folder('object_key')}"
    )
    moves = files.select(
        "object_key",
        *named_columns(
            target_path=paths.replace_prefix("object_key", source_prefix, target_prefix)
        ),
    )
    collisions = (
        moves.groupBy("target_path")
        .agg(*named_columns(n_sources="count(*)"))
        .filter("n_sources > 1")
    )
    return lookup_join(moves, broadcast_if_small(collisions), "target_path").fillna(
        {"n_sources": 1}
    )


def count_by_status(results: DataFrame) -> DataFrame:
    """Count upload or sort results by ``status`` in a single row. ``succeeded`` is true if no file failed."""
    is_done = "status IN ('uploaded', 'copied')"
    is_failed = "status IN ('error', 'failed')"
    return results.select(
        *named_columns(
            n_done=f"count_if({is_done})",
            n_failed=f"count_if({is_failed})",
            n_unlabelled="count_if(status = 'unlabelled')",
            n_collisions="count_if(status = 'collision')",
            n_skipped=f"count_if(status = 'unlabelled' OR {is_failed})",
            bytes_done=f"coalesce(sum(size_bytes) FILTER (WHERE {is_done}), 0)",
            succeeded=f"count_if({is_failed}) = 0",
        )
    )


def images_per_diagnosis(
    listing: DataFrame, labelled: DataFrame, median_age: float | None
) -> DataFrame:
    """Compute the raw image count, split sizes and mean imputed age per ``dx`` and ``dx_label``."""
    files = (
        filter_raw_images(listing)
        .groupBy("image_id")
        .agg(*named_columns(n_files="count(*)"))
    )
    imputed_age = f"nanvl(coalesce(age, {double(median_age)}), NULL)"
    mean_age = f"sum(n_files * {imputed_age}) / sum(nvl2({imputed_age}, n_files, NULL))"
    aggregates = named_columns(
        n_images="sum(n_files)", **split_sizes("sum(n_files)"), mean_age=mean_age
    )
    return files.join(labelled, "image_id").groupBy("dx", "dx_label").agg(*aggregates)


def reconcile(listing: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the ids that have either image files or a valid metadata record, but not both.

    ``problem`` is ``no_file``, ``dropped_metadata`` (the record was dropped during cleaning) or ``no_metadata``.
    """
    files = (
        filter_raw_images(listing)
        .groupBy("image_id")
        .agg(*named_columns(n_files="count(*)", first_key="min(object_key)"))
    )
    records = (
        feed.filter("image_id IS NOT NULL")
        .groupBy("image_id")
        .agg(
            *named_columns(
                dx=f"min_by(dx, row_id) FILTER (WHERE {HAS_ID})", n_records="count(*)"
            )
        )
    )
    problem = """CASE WHEN n_files IS NULL THEN 'no_file' WHEN n_records > 0 THEN 'dropped_metadata'
                      ELSE 'no_metadata' END AS problem"""
    unmatched = files.join(records, "image_id", "full").filter(
        "(n_files IS NULL) != (dx IS NULL)"
    )
    return unmatched.selectExpr(
        "image_id", problem, "coalesce(n_files, 0) AS n_files", "first_key", "dx"
    )
