"""Tests that image decoding, resampling and feature extraction match reference implementations."""

import hashlib
import itertools
import weakref

import numpy as np
import onnxruntime
import pytest

from lesionlake.imaging import augmentation, decoding, pictures
from lesionlake.imaging.decoding import decode_images
from lesionlake.imaging.extractors import OnnxExtractor, TileExtractor
from lesionlake.imaging.features import (
    classify_files,
    with_augmented_features,
    with_features,
)
from lesionlake.imaging.pictures import Pictures
from lesionlake.learning.network import Layer
from lesionlake.queries import images, inputs, models, streams
from lesionlake.sources.tables import read_table
from tests import plain_pictures as plain
from tests.compare import assert_same_rows
from tests.samples import (
    encode_bmp,
    make_solid_jpeg,
    make_dataframe,
    encode_png,
    make_relu_model,
    read_rows,
)

SUFFIXES = (".jpg", ".jpeg", ".png", ".bmp")


@pytest.fixture(scope="module")
def stored(awkward):
    return plain.load_images(awkward)


@pytest.fixture(scope="module")
def network(awkward):
    return plain.ReferenceNetwork(awkward)


@pytest.fixture
def bitmaps(spark, awkward):
    return pictures.filter_valid_images(read_table(spark, awkward, "bitmaps"))


@pytest.fixture(params=["whole", "in strips"])
def either_decoder(request, monkeypatch):
    if request.param != "whole":
        monkeypatch.setattr(decoding, "STRIP_PIXELS", 10)


def hash_image(image: np.ndarray) -> str:
    return hashlib.sha256(image.tobytes()).hexdigest()


def test_lossless_formats_decode_to_exact_rgb(spark, either_decoder):
    rgba = np.random.default_rng(0).integers(0, 256, (3, 5, 4), np.uint8)
    rgb, grey = rgba[:, :, :3], rgba[:, :, [0, 0, 0]]
    cases = [
        ("png", encode_png(rgb, 2), rgb),
        ("png", encode_png(rgba, 6), rgb),
        ("png", encode_png(rgba[:, :, 0], 0), grey),
        ("png", encode_png(rgba[:, :, :2], 4), grey),
        ("png", encode_png((rgb * np.uint16(257)).astype(">u2"), 2), rgb),
        (
            "png",
            encode_png(
                np.arange(15, dtype=np.uint8).reshape(3, 5), 3, palette=rgb.tobytes()
            ),
            rgb,
        ),
        ("bmp", encode_bmp(rgb), rgb),
        ("bmp", encode_bmp(rgb, top_down=True), rgb),
    ]
    files_df = make_dataframe(
        spark,
        [(i, case[1]) for i, case in enumerate(cases)],
        "number int, content binary",
    )
    expected = [
        (i, image_format, 3, 5, image.tobytes())
        for i, (image_format, _, image) in enumerate(cases)
    ]
    assert_same_rows(decode_images(files_df), expected)


def test_jpeg_decoding_uses_standard_ycbcr_to_rgb_conversion(spark, either_decoder):
    y, cb, cr = 120, 90, 170
    rgb = [
        y + 1.402 * (cr - 128),
        y - 0.344136 * (cb - 128) - 0.714136 * (cr - 128),
        y + 1.772 * (cb - 128),
    ]
    cases = [
        (make_solid_jpeg([y, cb, cr], 5, 7), np.full((5, 7, 3), rgb)),
        (
            make_solid_jpeg([y, cb, cr], 16, 11, subsampled=True),
            np.full((16, 11, 3), rgb),
        ),
        (make_solid_jpeg([77], 8, 3), np.full((8, 3, 3), 77)),
    ]
    files_df = make_dataframe(
        spark,
        [(i, case[0]) for i, case in enumerate(cases)],
        "number int, content binary",
    )
    for row, (_, expected) in zip(
        sorted(decode_images(files_df).collect()), cases, strict=True
    ):
        assert (row.format, row.height, row.width, 3) == ("jpeg", *expected.shape)
        assert list(row.pixels) == pytest.approx(expected.ravel().tolist(), abs=1)


def test_invalid_files_decode_to_nulls_without_failing_the_job(spark, either_decoder):
    # Synthetic invalid inputs: truncated files, text, an unsupported format, and headers declaring a billion pixels.
    image = np.zeros((4, 4, 3), np.uint8)
    oversized_bmp = (
        encode_bmp(image)[:18]
        + (2**15).to_bytes(4, "little") * 2
        + encode_bmp(image)[26:]
    )
    invalid_files = [
        None,
        b"",
        b"B",
        b"BM is not a bitmap",
        b"\xff\xd8\xff",
        b"GIF89a",
        oversized_bmp,
    ]
    invalid_files += [
        encode_png(image, 2)[:40],
        encode_bmp(image)[:60],
        make_solid_jpeg([77], 2**15, 2**15),
    ]
    decoded_df = decode_images(
        make_dataframe(
            spark, [(content,) for content in invalid_files], "content binary"
        )
    )
    assert_same_rows(decoded_df, [(None,) * 4] * len(invalid_files))


def test_downsampling_during_decode_matches_full_resolution_resize(spark):
    shapes = [(301, 450), (225, 7), (3, 1000), (224, 224)]
    originals = [
        np.random.default_rng(1).integers(0, 256, (*shape, 3), np.uint8)
        for shape in shapes
    ]
    files_df = make_dataframe(
        spark,
        [(i, encode_bmp(image)) for i, image in enumerate(originals)],
        "n int, content binary",
    )
    decoded_df = decode_images(files_df, for_size=(224, 224))
    assert decoded_df.selectExpr("max(height)", "max(width)").first() == (224, 224)
    resized_df = (
        Pictures(decoded_df)
        .resize()
        .select(pictures.DIGEST)
        .select("n", "pixel_sha256")
    )
    assert_same_rows(
        resized_df,
        enumerate(hash_image(plain.resize_image(image)) for image in originals),
    )


def test_scores_135_megapixel_image(spark, awkward, network):
    banded_image = np.broadcast_to(
        (np.arange(11_600) // 50).astype(np.uint8)[:, None], (11_600, 11_600)
    )
    resized = banded_image[(2 * np.arange(224) + 1) * 11_600 // 448, :224]
    model = inputs.load_saved_extractor(spark, awkward), inputs.load_saved_head(
        spark, awkward
    )
    scored_df = classify_files(
        make_dataframe(spark, [(encode_png(banded_image, 0),)], "content binary"),
        *model,
    )
    assert_same_rows(
        scored_df.drop("feature_mean"), [network.verdict(np.dstack([resized] * 3))]
    )


def test_feature_extraction_decodes_once_in_a_single_stage(spark, tiny):
    files_df = inputs.training_bucket(spark, tiny).objects().select("content")
    features_df = with_features(
        decode_images(files_df).filter("pixels IS NOT NULL"),
        inputs.load_saved_extractor(spark, tiny),
    )
    plan = features_df._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("lesionlake_decode_image"),
        plan.count("MapInArrow"),
        plan.count("Exchange"),
    ) == (1, 1, 0)


def test_decoding_matches_spark_image_data_source(spark, awkward, tmp_path):
    actual = images.image_decode(spark, awkward).collect()
    stored_files = {
        row["path"]: row["content"] for row in read_rows(awkward, "training_files")
    }
    labelled_paths = [
        path
        for path in stored_files
        if path.startswith("train/") and "/" in path[7:] and path[6] != "/"
    ]
    files = {
        path: stored_files[path]
        for path in labelled_paths
        if path.lower().endswith(SUFFIXES)
    }
    decoded = plain.decode_with_spark(spark, files, tmp_path)

    expected = [
        (path, "invalid", *[None] * 6) for path in files.keys() - decoded.keys()
    ]
    for path, image in decoded.items():
        image_format = {0xFF: "jpeg", 0x89: "png", 0x42: "bmp"}[files[path][0]]
        means = image.mean(axis=(0, 1)).tolist()
        expected.append(
            (
                path,
                image_format,
                *image.shape[:2],
                *means,
                None if image_format == "jpeg" else hash_image(image),
            )
        )
    assert {row.format for row in actual} == {"jpeg", "png", "bmp", "invalid"}
    assert_same_rows(actual, expected)


def test_resize(spark, awkward, stored):
    resized = {
        image_id: plain.resize_image(image) for image_id, image in stored.items()
    }
    expected = [
        (image_id, *stored[image_id].shape[:2], hash_image(image), int(image.sum()))
        for image_id, image in resized.items()
    ]
    assert_same_rows(images.image_resize(spark, awkward), expected)


def test_rescale(spark, awkward, stored):
    scaled = {
        image_id: plain.resize_image(image) / 255 for image_id, image in stored.items()
    }
    expected = [
        (image_id, *x.mean(axis=(0, 1)).tolist(), float(x.min()), float(x.max()))
        for image_id, x in scaled.items()
    ]
    assert_same_rows(images.image_rescale(spark, awkward), expected)


def test_flip(spark, awkward, stored, bitmaps):
    expected = [
        (image_id, *image.shape[:2], hash_image(np.flip(image, 1)))
        for image_id, image in stored.items()
    ]
    assert_same_rows(images.image_flip(spark, awkward), expected)
    flipped_df = Pictures(bitmaps).mirror().select(pictures.PIXELS)
    assert_same_rows(Pictures(flipped_df).mirror().select(pictures.PIXELS), bitmaps)


@pytest.mark.parametrize(
    ("query", "arguments", "ends", "unit"),
    [
        (images.image_rotate, ["angle"], (-20, 20), 1),
        (images.image_shift, ["shift_y", "shift_x"], (-20, 20), 100),
        (images.image_zoom, ["zoom_y", "zoom_x"], (80, 120), 100),
    ],
    ids=["rotate", "shift", "zoom"],
)
def test_warps_match_reference_at_augmentation_range_bounds(
    spark, awkward, stored, query, arguments, ends, unit
):
    expected = [
        (
            image_id,
            *params,
            *plain.moments(
                plain.warp_image(image, **dict(zip(arguments, np.divide(params, unit))))
            ),
        )
        for image_id, image in stored.items()
        for params in itertools.product(ends, repeat=len(arguments))
    ]
    assert_same_rows(query(spark, awkward), expected)


def test_rescaled_images_can_be_selected_as_floats(spark):
    single_pixel_df = make_dataframe(spark, [("dot", 1, 1, b"\xff\x00\xff")], "bitmaps")
    scaled_df = (
        Pictures(single_pixel_df)
        .resize((1, 2))
        .rescale(2 / 255, -1)
        .select(pictures.VALUES)
    )
    assert_same_rows(scaled_df, [("dot", 1, 2, [1.0, -1.0, 1.0] * 2)])


def test_augmented_views_match_their_sampled_warp_params(
    spark, awkward, stored, network, bitmaps
):
    views = images.image_augment(spark, awkward).collect()
    assert sorted(view[:2] for view in views) == sorted(
        itertools.product(stored, [1, 2, 3])
    )
    extractor = inputs.load_saved_extractor(spark, awkward)
    features_df = with_augmented_features(
        bitmaps.repartition(3), extractor, "image_id", [1, 2, 3]
    )
    features = {
        (row.image_id, row.epoch): row.features for row in features_df.collect()
    }
    for view in views:
        expected = plain.warp_image(
            plain.resize_image(stored[view.image_id]), *view[2:8]
        )
        assert view[8:] == pytest.approx(plain.moments(expected / 255), abs=1e-9)
        assert features[view[:2]] == pytest.approx(network.features(expected), abs=1e-4)


def test_augmented_tile_features_are_computed_in_jvm_for_any_image_size(spark):
    rng = np.random.default_rng(3)
    layer = Layer(rng.normal(0, 0.5, (192, 5)), rng.normal(size=5))
    shapes = [
        (1, 1),
        (12, 16),
        (20, 23),
        (37, 30),
        (70, 56),
        (3, 200),
        (224, 224),
        (300, 451),
    ]
    originals = {
        str(shape): rng.integers(0, 256, (*shape, 3), np.uint8) for shape in shapes
    }
    df = make_dataframe(
        spark,
        [
            (image_id, *image.shape[:2], image.tobytes())
            for image_id, image in originals.items()
        ],
        "bitmaps",
    )
    views_df = with_augmented_features(
        df, TileExtractor(layer), "image_id", range(1, 7)
    )
    assert "MapInArrow" not in views_df._jdf.queryExecution().executedPlan().toString()
    actual = views_df.selectExpr(
        "image_id", "features", augmentation.sample_warp_params("image_id", "epoch")
    ).collect()
    assert len(actual) == 6 * len(shapes)
    for image_id, features, params in actual:
        tiles = (
            plain.warp_image(plain.resize_image(originals[image_id]), *params)
            .reshape(28, 8, 28, 24)
            .swapaxes(1, 2)
        )
        expected = (
            (tiles.reshape(-1, 192) / 255 @ layer.kernel + layer.bias)
            .clip(0, 6)
            .mean(axis=0)
        )
        assert features == pytest.approx(expected, abs=1e-5)


def test_sampled_warp_params_are_uniform_and_independent(spark):
    params_expr = f"array({augmentation.sample_warp_params('string(id)', '1')}, {augmentation.sample_warp_params('string(id)', '2')})"
    samples = np.array(
        [row[0] for row in spark.range(4000).selectExpr(params_expr).collect()], float
    )
    for i, (low, high) in enumerate(augmentation.AUGMENTATION_RANGES.values()):
        quantiles = np.sort(samples[:, 0, i] - low) / (high - low)
        assert (
            0 <= quantiles[0]
            and quantiles[-1] <= 1
            and np.abs(quantiles - np.linspace(0, 1, 4000)).max() < 0.04
        )
    assert samples[:, :, -1].mean() == pytest.approx(0.5, abs=0.03)
    assert np.abs(np.corrcoef(samples.reshape(4000, -1).T) - np.eye(12)).max() < 0.07


def test_extract_features(spark, awkward, stored, network):
    expected = [
        (image_id, channel, float(value))
        for image_id, image in stored.items()
        for channel, value in enumerate(network.features(plain.resize_image(image)))
    ]
    assert_same_rows(images.extract_features(spark, awkward), expected)
    with pytest.raises(ValueError, match="tiles"):
        TileExtractor.load(read_table(spark, awkward, "network_weights"), (100, 224))


@pytest.mark.parametrize(
    "shape", [(1, 3, 2, 4), (1, 2, 4, 3)], ids=["colours first", "colours last"]
)
def test_onnx_extractor_scales_input_and_pools_per_channel(spark, tmp_path, shape):
    (tmp_path / "relu.onnx").write_bytes(make_relu_model(*shape))
    extractor = OnnxExtractor.from_file(
        spark, f"{tmp_path}/relu.onnx", (2, 4), scale=0.5, offset=-10
    )
    two_pixel_df = make_dataframe(
        spark, [("pair", 1, 2, bytes([0, 40, 200, 60, 40, 100]))], "bitmaps"
    )
    assert with_features(two_pixel_df, extractor).first().features == [10, 10, 65]
    assert extractor.n_features == 3


@pytest.mark.parametrize("shape", [(3, 2, 4), (1, 3, 4, 2), (8, 3, 2, 4), (1, 1, 2, 4)])
def test_onnx_extractor_rejects_invalid_input_shape(spark, tmp_path, shape):
    (tmp_path / "relu.onnx").write_bytes(make_relu_model(*shape))
    with pytest.raises(ValueError, match="shape"):
        OnnxExtractor.from_file(spark, f"{tmp_path}/relu.onnx", (2, 4))


def test_pretrained_batch_inference_matches_single_image_inference(
    spark, awkward, tmp_path
):
    session = onnxruntime.InferenceSession(
        read_rows(awkward, "pretrained_networks")[0]["onnx"]
    )
    files = {
        row["path"]: row["content"] for row in read_rows(awkward, "training_files")
    }
    decoded = plain.decode_with_spark(spark, files, tmp_path)
    actual = models.extract_pretrained_features(spark, awkward).collect()
    assert len(actual) == images.image_decode(spark, awkward).count()
    for row in actual:
        assert (row.features is None) == (row.path not in decoded)
        if row.features:
            (feature_maps,) = session.run(
                None,
                {
                    "images": plain.resize_image(decoded[row.path])[None].astype(
                        np.float32
                    )
                    / 255
                },
            )
            assert row.features == pytest.approx(
                feature_maps.mean(axis=(0, 1, 2)), abs=1e-4
            )


def test_extractor_passes_views_to_model_unchanged_without_retaining_them(spark, tiny):
    session = onnxruntime.InferenceSession(
        read_rows(tiny, "pretrained_networks")[0]["onnx"]
    )
    nchw_batch = (
        np.random.default_rng(4).uniform(0, 255, (35, 3, 40, 72)).astype(np.float32)
    )
    live_views = weakref.WeakValueDictionary()
    live_counts = []

    def generate_views():
        for i, chw_image in enumerate(nchw_batch):
            live_counts.append(len(live_views))
            yield live_views.setdefault(
                i, chw_image.transpose(1, 2, 0).copy(order="CK"[i % 2])
            )

    features = inputs.load_pretrained_extractor(spark, tiny, (40, 72)).pool(
        generate_views()
    )
    (feature_maps,) = session.run(
        None, {"images": nchw_batch.transpose(0, 2, 3, 1) / 255}
    )
    assert np.array(features) == pytest.approx(feature_maps.mean(axis=(1, 2)), abs=1e-4)
    assert max(live_counts) == 1


def test_network_setting_overrides_pretrained_model(spark, tiny, tmp_path, settings):
    (tmp_path / "relu.onnx").write_bytes(make_relu_model(1, 2, 4, 3))
    settings({inputs.NETWORK_SETTING: f"{tmp_path}/relu.onnx"})
    assert inputs.load_pretrained_extractor(spark, tiny, (2, 4)).n_features == 3


def test_end_to_end_file_scoring_matches_reference(spark, awkward, network, tmp_path):
    objects = {
        row["object_key"]: row["content"] for row in read_rows(awkward, "raw_objects")
    }
    files = {
        key: objects[key]
        for key in objects
        if key.startswith("raw/img/") and key.lower().endswith(SUFFIXES)
    }
    decoded = plain.decode_with_spark(spark, files, tmp_path)
    expected = [
        (key, key.split("/")[-1].split(".")[0], *network.verdict(decoded.get(key)))
        for key in files
    ]
    assert_same_rows(models.score_image_files(spark, awkward), expected)


def test_streaming_file_scoring_matches_reference(spark, awkward, network, tmp_path):
    uploads = {
        row["path"]: row["content"] for row in read_rows(awkward, "upload_files")
    }
    files = {
        path: uploads[path]
        for path in uploads
        if path.startswith("img/") and path.lower().endswith(SUFFIXES)
    }
    decoded = plain.decode_with_spark(spark, files, tmp_path)
    expected = [(path, *network.verdict(decoded.get(path))) for path in files]
    assert_same_rows(streams.stream_score_images(spark, awkward), expected)
