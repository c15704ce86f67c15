"""Entry points of the form ``query(spark, folder)`` that run each corpus operator on a full table in a dataset folder.

The tables are ``documents (doc_id, text, lang, ...)``, ``labels (doc_id, toxic)``, ``benchmark (item_id, text)``
and ``pages (page_id, url, html)``. The ``*_SQL`` constants are brute-force reference queries in DuckDB SQL.
"""

from pyspark.sql import DataFrame, SparkSession

from lesionlake.functions.expressions import named_columns
from lesionlake.llm import (
    decontamination,
    jaccard_join,
    line_dedup,
    pii,
    quality,
    sharding,
    toxicity,
    url_filter,
    warc,
)
from lesionlake.llm.bpe import BytePairCodec
from lesionlake.llm.identifiers import DETECTORS
from lesionlake.llm.toxicity_model import ToxicityModel
from lesionlake.plans.scratch import scratch_folder

IS_HELD_OUT = "crc32(string(doc_id)) % 5 = 0"
N_SHARDS = 16
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group the documents whose five-word shingles have a Jaccard similarity of 0.8 or more."""
    return jaccard_join.near_duplicate_groups(read_table(spark, folder, "documents"))


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, text, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(words[i : i + 4], ' ')
                                    FOR i IN generate_series(1, greatest(len(words) - 4, 1))]) AS shingle
    FROM split WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
links AS (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
          FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
    JOIN sizes x ON a = x.doc_id JOIN sizes y ON b = y.doc_id WHERE 100 * n >= 80 * (x.n_shingles + y.n_shingles - n)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON other = a)
SELECT doc_id, n_shingles, component_id, if(n_shingles = 0, doc_id, min(doc_id) OVER (PARTITION BY text)) AS class_id
FROM (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY ALL)
JOIN sizes USING (doc_id) JOIN split USING (doc_id)"""


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate runs of lines and long passages from each document, keeping the first occurrence."""
    return line_dedup.remove_repeated_chunks(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page as allowed or blocked based on its URL."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return url_filter.classify_urls(
        pages, url_filter.build_rule_table(spark, URL_RULES)
    ).drop("url")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each document's quality against the reference distributions for its language."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    return quality.evaluate_quality(docs).drop("text", "lang")


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to one of 16 shards of roughly equal byte size."""
    metadata = named_columns(
        size=sharding.TEXT_BYTES,
        text_crc32="crc32(coalesce(text, ''))",
        text_hash="xxhash64(text)",
    )
    index = read_table(spark, folder, "documents").select("doc_id", *metadata)
    assignments = sharding.assign_shards(
        index, N_SHARDS, size="size", group="text_hash"
    )
    return assignments.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the toxicity model, holding out the labels of 20% of the documents for evaluation."""
    return toxicity.fit(
        toxicity.sample_examples(docs, labels.filter(f"NOT {IS_HELD_OUT}"))
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity and flag those in the holdout set."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.with_toxicity(
        docs, toxicity_model(docs, read_table(spark, folder, "labels"))
    )
    return scored.selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    encoded = BytePairCodec(spark).encode(
        read_table(spark, folder, "documents"), with_decoded=True
    )
    return encoded.select(
        "doc_id",
        *named_columns(
            n_tokens="bigint(size(ids))",
            ids_sha256="sha2(array_join(CAST(ids AS ARRAY<STRING>), ','), 256)",
            decoded_sha256="sha2(decoded, 256)",
        ),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives in a scratch folder, read them back and resolve revisit records."""
    archive_folder = scratch_folder(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), archive_folder)
    resolved = warc.resolve_revisits(
        warc.read_records(warc.list_archives(spark, archive_folder))
    )
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


ARCHIVED_PAGES_SQL = """
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
       if(payload_bytes >= 100 AND page_id > first_id, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', first_id, NULL) AS refers_to
FROM (SELECT page_id, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY payload) AS first_id FROM pages)"""


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers and names."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return decontamination.flag_contaminated(
        docs, read_table(spark, folder, "benchmark")
    ).drop("text")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """List the PII in each document and the terms that could disclose it."""
    format_spans = "array_join(transform({}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')".format
    entity_spans = f"filter(spans, span -> span.kind != '{pii.TERM}')"
    counts = {
        f"n_{detector.kind}": f"bigint(size(filter(spans, span -> span.kind = '{detector.kind}')))"
        for detector in DETECTORS
    }
    sanitised = pii.sanitise(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    digests = named_columns(
        base_sha256=f"sha2({format_spans(entity_spans)}, 256)",
        spans=format_spans("spans"),
    )
    return sanitised.select("doc_id", *named_columns(**counts), *digests)
