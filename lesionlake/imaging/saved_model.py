"""Save and load a self-contained model folder for scoring: network, input settings, head and class names."""

import hashlib
import json
from typing import NamedTuple

from pyspark.sql import SparkSession

from lesionlake.imaging.extractors import Extractor, OnnxExtractor, TileExtractor
from lesionlake.learning.classifier import Classifier
from lesionlake.learning.training import BEST_MODEL_FILE
from lesionlake.sources.filesystem import qualify, read_file, resolve, write_file

MODEL_CONFIG_FILE = "model.json"

_EXTRACTORS = {
    extractor_cls.FILE_NAME: extractor_cls
    for extractor_cls in (OnnxExtractor, TileExtractor)
}


def _file_digest(uri: str) -> str:
    return hashlib.sha256(read_file(*resolve(uri))).hexdigest()


class ImageModel(NamedTuple):
    extractor: Extractor
    classifier: Classifier

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model. The config is written last and records the checksums of the other files."""
        folder, extractor = qualify(spark, folder), self.extractor
        write_file(*resolve(f"{folder}/{extractor.FILE_NAME}"), extractor.to_bytes())
        self.classifier.save(spark, f"{folder}/{BEST_MODEL_FILE}")
        config = {
            "network": extractor.FILE_NAME,
            "size": extractor.size,
            "scale": extractor.scale,
            "offset": extractor.offset,
            "sha256": {
                name: _file_digest(f"{folder}/{name}")
                for name in (extractor.FILE_NAME, BEST_MODEL_FILE)
            },
        }
        write_file(
            *resolve(f"{folder}/{MODEL_CONFIG_FILE}"),
            json.dumps(config, indent=2).encode(),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ImageModel":
        """Load a saved model. Raises ``ValueError`` if it is incomplete or a checksum does not match."""
        folder = qualify(spark, folder)
        try:
            config = json.loads(read_file(*resolve(f"{folder}/{MODEL_CONFIG_FILE}")))
            network = config["network"]
            digests = config["sha256"]
            settings = tuple(config["size"]), config["scale"], config["offset"]
            digests_match = all(
                _file_digest(f"{folder}/{name}") == digests[name]
                for name in (network, BEST_MODEL_FILE)
            )
        except (FileNotFoundError, KeyError) as exc:
            raise ValueError(f"The model in {folder} is incomplete: {exc}") from exc
        if not digests_match:
            raise ValueError(
                f"The files of the model in {folder} do not belong together"
            )
        extractor = _EXTRACTORS[network].from_file(
            spark, f"{folder}/{network}", *settings
        )
        return cls(extractor, Classifier.load(spark, f"{folder}/{BEST_MODEL_FILE}"))

    def require(self, network: Extractor | None = None, **settings: object) -> None:
        """Raise ``ValueError`` if a given network, ``size``, ``scale`` or ``offset`` differs from the model's."""
        if network and network.to_bytes() != self.extractor.to_bytes():
            raise ValueError("The model was trained on another network")
        for name, value in settings.items():
            if value is not None and value != getattr(self.extractor, name):
                raise ValueError(
                    f"The model was trained with the {name} {getattr(self.extractor, name)}, not {value}"
                )
