"""Split labelled rows into training and validation sets and assign them to batches.

Results are independent of the physical data layout, and classes may be arbitrarily skewed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lesionlake.functions.expressions import double, column_list, named_columns
from lesionlake.plans.ordering import with_row_number

# Training defaults.
VALIDATION_FRACTION = 0.2
EPOCHS = 15
BATCH_SIZE = 32
SEED = 0

IMAGE_ORDER = ("file_name", "path")


def validation_size(n_rows: str, share: float = VALIDATION_FRACTION) -> str:
    """Return a SQL expression for a class's validation row count: ``share * n_rows``, rounded down."""
    if not 0 <= share < 1:
        raise ValueError(
            f"The validation share must be at least 0 and below 1, not {share}"
        )
    return f"floor({double(share)} * {n_rows})"


def _split_name_expr(label_col: str, is_validation: str) -> str:
    return f"CASE WHEN {label_col} IS NULL THEN 'unlabelled' WHEN {is_validation} THEN 'validation' ELSE 'training' END"


def with_split(
    df: DataFrame,
    label_col: str,
    order: Sequence[str],
    share: float = VALIDATION_FRACTION,
) -> DataFrame:
    """Add the row number within each class (``place``) and a stratified ``split``.

    The first rows of each class are ``validation`` and the rest are ``training``. Rows with a null label are
    ``unlabelled``.
    """
    split_expr = _split_name_expr(
        label_col, f"place <= {validation_size('group_size', share)}"
    )
    return with_row_number(df, order, [label_col]).selectExpr(
        "* EXCEPT (group_size)", f"{split_expr} AS split"
    )


def split_images(images: DataFrame, share: float = VALIDATION_FRACTION) -> DataFrame:
    """Apply ``with_split`` to images in class folders, ordered by file name. Only the name columns are sorted."""
    return with_split(
        images.select("path", "class_name", "file_name"),
        "class_name",
        IMAGE_ORDER,
        share,
    )


def find_split_boundaries(
    df: DataFrame,
    label_col: str,
    order: Sequence[str],
    share: float = VALIDATION_FRACTION,
) -> DataFrame:
    """Return the sort key of each class's last validation row, if any, as ``last_held_out``. Only keys are sorted.

    This small lookup table lets ``split_at_boundary`` assign splits without shuffling the full rows.
    """
    validation_keys = with_split(
        df.select(label_col, *order), label_col, order, share
    ).filter("split = 'validation'")
    return validation_keys.groupBy(label_col).agg(
        *named_columns(last_held_out=f"max(struct({column_list(order)}))")
    )


def split_at_boundary(label_col: str, order: Sequence[str]) -> str:
    return _split_name_expr(label_col, f"struct({column_list(order)}) <= last_held_out")


def split_sizes(n_rows: str, share: float = VALIDATION_FRACTION) -> dict[str, str]:
    """Return SQL expressions that compute a class's ``n_training`` and ``n_validation`` without sorting."""
    n_validation = validation_size(n_rows, share)
    return {"n_training": f"{n_rows} - {n_validation}", "n_validation": n_validation}


def count_splits(
    images: DataFrame, classes: DataFrame, share: float = VALIDATION_FRACTION
) -> DataFrame:
    """Add per-class split sizes and overall split totals to ``classes``."""
    counts = classes.join(
        images.groupBy("class_name").agg(*named_columns(_n_images="count(*)")),
        "class_name",
        "left",
    )
    sizes = counts.select(
        *classes.columns, *named_columns(**split_sizes("coalesce(_n_images, 0)", share))
    )
    totals = "sum(n_training) AS total_training, sum(n_validation) AS total_validation"
    with_totals = sizes.withColumn(
        "_totals", sizes.selectExpr(f"struct({totals})").scalar()
    )
    return with_totals.selectExpr("* EXCEPT (_totals)", "_totals.*")


def assign_batches(
    images: DataFrame,
    epochs: int = EPOCHS,
    batch_size: int = BATCH_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Assign a ``batch_no`` and ``slot`` per ``epoch`` to each image returned by ``split_images``.

    Training images are reshuffled every epoch using a hash of their path. Validation images have a fixed
    order, so they are sorted only once.
    """
    all_epochs = f"sequence(1, {epochs})"
    exploded = images.selectExpr(
        "path",
        "class_name",
        "split",
        f"explode(IF(split = 'training', {all_epochs}, array(0))) AS turn",
    )
    order = [
        f"IF(turn = 0, 0L, xxhash64({seed}, turn, path))",
        "class_name",
        "substring_index(path, '/', -1)",
        "path",
    ]
    return with_row_number(exploded, order, ["turn"]).selectExpr(
        f"explode(IF(turn = 0, {all_epochs}, array(turn))) AS epoch",
        "path",
        "split",
        f"(place - 1) DIV {batch_size} AS batch_no",
        f"int(pmod(place - 1, {batch_size})) AS slot",
    )
