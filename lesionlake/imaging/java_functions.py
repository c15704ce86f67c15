"""Java UDFs built from this package's sources, compiled with Janino like Spark's own generated code."""

import threading
import zipfile
from importlib import resources

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession
from pyspark.sql.types import DataType

from lesionlake.functions.expressions import literal
from lesionlake.plans.tasks import artifact_folder

_SOURCES = ("DecodeImage", "TrainingView")

_compiled_cache: dict[str, tuple[dict[str, JavaObject], str]] = {}
_registered_udfs: set[tuple[str, str]] = set()
_registration_lock = threading.Lock()


def _compile(spark: SparkSession) -> tuple[dict[str, JavaObject], str]:
    """Compile the Java sources and return the classes by name and the URI of a JAR for the executors."""
    classes = {}
    jar_path = artifact_folder() / "lesionlake-imaging.jar"
    with zipfile.ZipFile(jar_path, "w") as archive:
        for source in _SOURCES:
            compiler = getattr(spark._jvm, "org.codehaus.janino.SimpleCompiler")()
            compiler.cook(
                resources.files(__package__).joinpath(f"{source}.java").read_text()
            )
            for name, bytecode in compiler.getBytecodes().items():
                archive.writestr(f"{name.replace('.', '/')}.class", bytecode)
                classes[name] = compiler.getClassLoader().loadClass(name)
    return classes, jar_path.as_uri()


def register_java_udf(
    spark: SparkSession, name: str, class_name: str, return_type: str
) -> str:
    """Register a Java class as a SQL UDF and return the UDF name. ``return_type`` is a DDL string."""
    app_id = spark.sparkContext.applicationId
    java_session = spark._jsparkSession
    with _registration_lock:
        if app_id not in _compiled_cache:
            _compiled_cache[app_id] = _compile(spark)
        if (java_session.sessionUUID(), name) not in _registered_udfs:
            classes, jar_uri = _compiled_cache[app_id]
            spark.sql(f"ADD JAR {literal(jar_uri)}")
            udf = classes[f"lesionlake.{class_name}"].newInstance()
            java_session.udf().register(
                name,
                udf,
                java_session.parseDataType(DataType.fromDDL(return_type).json()),
            )
            _registered_udfs.add((java_session.sessionUUID(), name))
    return name
