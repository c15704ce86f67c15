"""Upload, clean, train on and report about labelled skin photographs. Locations are paths or URIs."""

import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from lesionlake.imaging.extractors import Extractor, OnnxExtractor, TileExtractor
from lesionlake.imaging.pixels import INPUT_SIZE, PIXEL_SCALE
from lesionlake.imaging.saved_model import ImageModel
from lesionlake.jobs import (
    chain,
    cleaning,
    publishing,
    scoring,
    serving,
    training,
    upload,
)
from lesionlake.learning.classifier import Classifier
from lesionlake.learning.training import TrainingSettings
from lesionlake.operators import splits
from lesionlake.operators.evaluation import get_valid_pairs
from lesionlake.queries import inputs
from lesionlake.queries.catalog import all_queries
from lesionlake.queries.stream_jobs import STREAM_JOBS
from lesionlake.session import build_session
from lesionlake.sources.class_folders import Tree
from lesionlake.sources.csv_exports import EXPORT_COLUMNS
from lesionlake.sources.csv_folder import write_csv
from lesionlake.sources.filesystem import timestamped_name
from lesionlake.sources.folder_bucket import open_bucket
from lesionlake.sources.model_store import ModelStore
from lesionlake.sources.tables import write_error_report
from lesionlake.streaming import files
from lesionlake.streaming.job import StreamJob

log = logging.getLogger(__name__)

# A command returns whether it succeeded.
Command = Callable[[SparkSession, Namespace], bool]


def _print_json_lines(rows: DataFrame) -> None:
    for row in rows.selectExpr(
        "to_json(struct(*), map('ignoreNullFields', 'false'))"
    ).toLocalIterator():
        print(row[0])


def _load_extractor(
    spark: SparkSession, given: Namespace, size: Sequence[int] = INPUT_SIZE
) -> Extractor | None:
    scale = PIXEL_SCALE if given.pixel_scale is None else given.pixel_scale
    settings = tuple(given.image_size or size), scale, given.pixel_offset or 0.0
    if given.onnx:
        return OnnxExtractor.from_file(spark, given.onnx, *settings)
    return (
        TileExtractor.load(spark.read.parquet(given.weights), *settings)
        if given.weights
        else None
    )


def _training_options(given: Namespace) -> dict:
    chosen = {
        name: getattr(given, name)
        for name in ("epochs", "batch_size", "seed", "shard_rows")
    }
    settings = TrainingSettings(**chosen, n_views=given.views)
    return {
        "run_id": given.run_id,
        "settings": settings,
        "validation_share": given.validation_share,
    }


def _upload(spark: SparkSession, given: Namespace) -> bool:
    """Copy a folder into a bucket's landing area. Fails if any file could not be uploaded."""
    done = upload.upload_folder(
        spark, given.source, given.bucket, given.uploader, given.packed
    )
    report = open_bucket(spark, given.bucket).report_folder("not_uploaded")
    write_error_report(
        done.files.filter("status != 'uploaded'"), report, "Files not uploaded"
    )
    return done.counts.succeeded


def _clean(spark: SparkSession, given: Namespace) -> bool:
    """Clean a landing area into a table, a label mapping and label folders. Fails if no record is left."""
    options = {
        name: getattr(given, name)
        for name in ("columns", "single_file", "keep_labels", "verify", "purge")
    }
    options["winners"] = (
        cleaning.deduplicate_feed(spark.read.parquet(given.feed))
        if given.feed
        else None
    )
    done = cleaning.clean_bucket(
        spark, given.bucket, given.output, given.packed, **options
    )
    output = open_bucket(spark, given.output)
    left_out = done.sort.files.filter("status != 'copied'")
    write_error_report(
        left_out, output.report_folder("not_sorted"), "Images not sorted"
    )
    if given.verify and not given.purge:
        expirable = output.report_folder("safe_to_expire")
        write_csv(done.verified.select("object_key"), expirable)
        log.info("The raw images that are safe to expire are listed in %s", expirable)
    return done.table.n_records_after > 0


def _merge(spark: SparkSession, given: Namespace) -> bool:
    """Merge a landing area's CSV exports into a stored metadata table."""
    table = cleaning.metadata_table(spark, given.table)
    report = f"{table.location}/rejected_exports/{timestamped_name()}"
    changes = cleaning.upsert_exports(
        open_bucket(spark, given.bucket, must_exist=True), table, report
    )
    _print_json_lines(changes.groupBy("action").count())
    return True


def _features(spark: SparkSession, given: Namespace) -> bool:
    """Store the pooled features of all images in class folders."""
    images = Tree(open_bucket(spark, given.images, must_exist=True), given.prefix)
    scoring.write_class_features(images, _load_extractor(spark, given), given.output)
    return True


def _train(spark: SparkSession, given: Namespace) -> bool:
    """Train a classifier on class folders and store it, with its reports, as a run."""
    locations = given.images, given.csv, _load_extractor(spark, given), given.store
    run = training.train_on_folders(
        spark, *locations, given.prefix, **_training_options(given)
    )
    if run and given.publish:
        ModelStore(open_bucket(spark, given.store)).point_to(run.run_id)
    return run is not None


def _score(spark: SparkSession, given: Namespace) -> bool:
    """Classify every image in a landing area with a trained model, or with the head in --weights."""
    if given.model:
        model = ImageModel.load(spark, given.model)
        size = given.image_size and tuple(given.image_size)
        network = _load_extractor(spark, given, model.extractor.size)
        model.require(
            network, size=size, scale=given.pixel_scale, offset=given.pixel_offset
        )
    elif given.weights:
        model = ImageModel(
            _load_extractor(spark, given),
            Classifier.from_weights(spark.read.parquet(given.weights)),
        )
    else:
        raise ValueError("Scoring needs a --model, or --weights that include a head")
    scoring.score_raw_images(
        open_bucket(spark, given.bucket, must_exist=True), *model, given.output
    )
    return True


def _classify(spark: SparkSession, given: Namespace) -> bool:
    """Classify the images of class folders with a saved model alone."""
    images = Tree(open_bucket(spark, given.images, must_exist=True), given.prefix)
    scoring.score_class_folders(spark, given.model, images, given.output)
    return True


def _publish(spark: SparkSession, given: Namespace) -> bool:
    """Evaluate the runs in a table of predictions, publish their reports and point to the latest."""
    pairs = get_valid_pairs(
        spark.read.parquet(given.predictions),
        spark.read.parquet(given.truth),
        len(given.classes),
    )
    return not publishing.publish(
        pairs, given.classes, ModelStore(open_bucket(spark, given.store))
    ).isEmpty()


def _report(spark: SparkSession, given: Namespace) -> bool:
    """Print the current run's health, statistics or description as JSON lines. Fails if no run loads."""
    run = serving.load_current_run(spark, given.store)
    _print_json_lines(getattr(run, given.about)())
    return run.loaded


def _chain(spark: SparkSession, given: Namespace) -> bool:
    """Upload, clean, train and publish in one go, and print the served statistics."""
    source, data = upload.open_upload_buckets(
        spark, given.source, given.bucket, given.packed
    )
    store = ModelStore(open_bucket(spark, given.store))
    extractor = _load_extractor(spark, given)
    served = chain.upload_and_serve(
        source, data, store, extractor, given.columns, **_training_options(given)
    )
    _print_json_lines(served)
    return not served.isEmpty()


def _run_stream(job: StreamJob, every: str | None) -> bool:
    job.start(
        **{"processingTime": every} if every else {"availableNow": True}
    ).awaitTermination()
    return True


def _watch(spark: SparkSession, given: Namespace) -> bool:
    """Land the files that appear in a folder. The newest file of each name wins."""
    source, bucket = upload.open_upload_buckets(
        spark, given.source, given.bucket, given.packed
    )
    if given.every:
        return _run_stream(files.watch_folder(source, bucket), given.every)
    files.land_new_files(source, bucket)
    return True


def _stream(spark: SparkSession, given: Namespace) -> bool:
    """Keep an output current while Parquet files are added to the tables of a dataset folder."""
    return _run_stream(
        STREAM_JOBS[given.job](spark, given.folder, given.output), given.every
    )


def _query(spark: SparkSession, given: Namespace) -> bool:
    """Run a ready-made query on a dataset folder, and show its first rows or write all as Parquet."""
    result = all_queries()[given.name](spark, given.folder)
    if given.output:
        result.write.parquet(given.output)
    else:
        result.show()
    return True


def _comma_separated(text: str) -> list[str]:
    return text.split(",")


def _folder_prefix(text: str) -> str:
    return f"{text.strip('/')}/".lstrip("/")


def _shared_option(*names: str, **details) -> ArgumentParser:
    """One option that several commands share."""
    holder = ArgumentParser(add_help=False)
    holder.add_argument(*names, **details)
    return holder


def _network_options(required: bool = True) -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    kinds = options.add_mutually_exclusive_group(required=required)
    kinds.add_argument(
        "--onnx", help="a pretrained convolutional network without its top"
    )
    kinds.add_argument("--weights", help="a Parquet table of layers")
    options.add_argument(
        "--image-size",
        type=int,
        nargs=2,
        metavar=("HEIGHT", "WIDTH"),
        help="default 224 224",
    )
    options.add_argument(
        "--pixel-scale", type=float, help="factor on each byte; default 1/255"
    )
    options.add_argument(
        "--pixel-offset", type=float, help="added after scaling; default 0"
    )
    return options


def _fitting_options() -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    options.add_argument(
        "--epochs", type=int, default=splits.EPOCHS, help="at most; default %(default)s"
    )
    options.add_argument(
        "--batch-size", type=int, default=splits.BATCH_SIZE, help="default %(default)s"
    )
    options.add_argument(
        "--validation-share",
        type=float,
        default=splits.VALIDATION_FRACTION,
        help="default %(default)s",
    )
    options.add_argument(
        "--seed",
        type=int,
        default=splits.SEED,
        help="for first weights, shuffles and augmentation",
    )
    options.add_argument(
        "--shard-rows",
        type=int,
        default=TrainingSettings.shard_rows,
        help="examples per task",
    )
    options.add_argument(
        "--views",
        type=int,
        help="reuse so many augmented views per image, to run the network less",
    )
    options.add_argument("--run-id", help="the id of a stopped run continues it")
    return options


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="lesionlake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    network = _network_options()
    fitting = _fitting_options()
    packed = _shared_option(
        "--packed", action="store_true", help="keep a new bucket's files in Parquet"
    )
    header = _shared_option(
        "--columns",
        type=_comma_separated,
        default=EXPORT_COLUMNS,
        help="the header of the exports",
    )
    any_header = "take every sheet that has the needed columns, and infer the other columns' types"
    header.add_argument(
        "--any-header",
        dest="columns",
        action="store_const",
        const=None,
        help=any_header,
    )
    prefix = _shared_option(
        "--prefix",
        type=_folder_prefix,
        default="",
        help="where in a bucket the class folders lie",
    )
    every = _shared_option(
        "--every",
        help='keep running at this interval, such as "1 minute", and not just catch up',
    )

    def add(
        command: Command,
        locations: str,
        *shared: ArgumentParser,
        **choices: Sequence[str],
    ) -> ArgumentParser:
        about = {"help": command.__doc__, "description": command.__doc__}
        options = commands.add_parser(
            command.__name__.removeprefix("_"), parents=shared, **about
        )
        options.set_defaults(command=command)
        for name in [*choices, *locations.split()]:
            options.add_argument(name, choices=choices.get(name))
        return options

    add(_upload, "source bucket", packed).add_argument(
        "--uploader", default=upload.UPLOADER, help="tags each copy"
    )
    clean = add(_clean, "bucket output", packed, header)
    clean.add_argument(
        "--feed",
        help="a Parquet table of records to use in place of the exports; the latest wins",
    )
    clean.add_argument(
        "--no-single-file",
        dest="single_file",
        action="store_false",
        help="skip the one-file table",
    )
    clean.add_argument(
        "--keep-labels",
        action="store_true",
        help="keep the numbers in the output's label mapping",
    )
    clean.add_argument(
        "--verify",
        action="store_true",
        help="list the raw images whose copy matches them",
    )
    clean.add_argument(
        "--purge", action="store_true", help="take those out of a packed bucket"
    )
    add(_merge, "bucket table")
    add(_features, "images output", prefix, network)
    train = add(_train, "images store", prefix, network, fitting)
    train.add_argument("--csv", help="a folder tree of CSV metadata to summarise")
    train.add_argument(
        "--publish", action="store_true", help="make the run the current one"
    )
    score = add(_score, "bucket output", _network_options(required=False))
    score.add_argument(
        "--model", help="a run's model folder; other options must not contradict it"
    )
    add(_classify, "model images output", prefix)
    publish = add(_publish, "predictions truth store")
    publish.add_argument(
        "--classes",
        type=_comma_separated,
        default=inputs.CLASS_NAMES,
        help="names in score order",
    )
    add(_report, "store", about=("health", "statistics", "info"))
    add(_chain, "source bucket store", packed, header, network, fitting)
    add(_watch, "source bucket", packed, every)
    add(_stream, "folder output", every, job=list(STREAM_JOBS))
    query = add(_query, "")
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of the queries below"
    )
    query.add_argument("folder")
    query.add_argument("--output", help="a new Parquet folder")
    query.formatter_class = RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}\n    {each.__doc__.splitlines()[0]}"
        for name, each in all_queries().items()
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    given = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lesionlake").setLevel(logging.INFO)
    return 0 if given.command(build_session(), given) else 1
