"""Convert distinct texts into shingle sets, with shingles ordered by corpus-wide frequency.

One row per shingle would shuffle many times the corpus size. Instead, each block of texts pre-aggregates its
shingle counts and sends one packed row to the owner of each hash range. The owners sum the counts and respond in
the same order. Even a shingle that occurs in a third of the corpus is therefore sent only once per block.
"""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lesionlake.functions.expressions import named_columns
from lesionlake.llm import blocks
from lesionlake.llm.prefixes import PrefixScheme
from lesionlake.llm.words import (
    hash_strings,
    not_space,
    sorted_distinct,
    split_words,
    window_hashes,
)
from lesionlake.plans.tasks import ship_package

DIGEST = f"unhex(sha2({blocks.TEXT}, 256))"


def _build_shingle_sets(
    texts: pa.Table, set_keys: pa.Table, width: int
) -> tuple[list[int], list[np.ndarray]]:
    """Return the ids and sorted shingle hashes of the sets assigned to a block."""
    set_keys = set_keys.filter(pc.is_valid(set_keys["set_id"])).sort_by("set_id")
    matched_texts = texts["text"].take(pc.index_in(set_keys["digest"], texts["digest"]))
    if matched_texts.null_count:
        raise ValueError("The documents changed while they were being compared.")
    words = split_words(pc.ascii_lower(matched_texts.combine_chunks()), not_space)
    hashes = hash_strings(words.distinct)[words.codes]
    shingles = window_hashes(hashes, width)
    sets = [
        (
            sorted_distinct(shingles[start : end - width + 1])
            if end - start >= width
            else window_hashes(hashes[start:end], max(end - start, 1))
        )
        for start, end in pairwise(words.offsets.tolist())
    ]
    return set_keys["set_id"].to_pylist(), sets


def _concat_tokens(sets: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.empty(0, np.uint64), *sets])


def _count_block_tokens(block: int, sets: list[np.ndarray], n_owners: int) -> pa.Table:
    """Count a block's tokens and pack them into one row per owner.

    A hash's high 32 bits select the owner and only the low 32 are shuffled. A collision can only overestimate a count.
    """
    tokens, counts = np.unique(_concat_tokens(sets), return_counts=True)
    owner_ids = ((tokens >> 32) * np.uint64(n_owners) >> 32).astype(np.int64)
    starts = np.flatnonzero(np.diff(owner_ids, prepend=-1))
    offsets = np.append(starts, len(tokens))
    return pa.table(
        {
            "block": np.full(len(starts), block),
            "owner": owner_ids[starts],
            "tokens": blocks.pack(tokens.astype(np.uint32), offsets),
            "counts": blocks.pack(counts.astype(np.uint32), offsets),
        }
    )


def _compute_frequency_levels(partial_counts: pa.Table) -> pa.Table:
    tokens, offsets = blocks.unpack(partial_counts["tokens"], np.uint32)
    token_ids = np.unique(tokens, return_inverse=True)[1]
    totals = np.bincount(
        token_ids, blocks.unpack(partial_counts["counts"], np.uint32)[0]
    )
    levels = np.log2(totals).astype(np.uint8)[token_ids]
    return partial_counts.select(["block", "owner"]).append_column(
        "levels", blocks.pack(levels, offsets)
    )


def _index_set(
    set_id: int, tokens: np.ndarray, levels: np.ndarray, scheme: PrefixScheme
) -> dict:
    row = {"set_id": set_id, "size": len(tokens)}
    n_shared = np.count_nonzero(levels)
    if n_shared and n_shared >= scheme.least_overlap(len(tokens)):
        order = np.argsort(levels, kind="stable")[-n_shared:]
        row["commonness"] = levels.mean()
        row["shared"] = tokens[order].view(np.int64)
        row["prefix"] = list(
            scheme.signatures(len(tokens), tokens[order], levels[order])
        )
    return row


def index_sets(
    docs: DataFrame, classes: DataFrame, n_bytes: int, width: int, scheme: PrefixScheme
) -> DataFrame:
    """Index the shingle set of each exact-duplicate class ``(set_id, digest, class_id)``, using document ``class_id``.

    Every set has a ``size``. Sets that share enough shingles to be match candidates also have those ``shared``
    shingles, their ``prefix`` signatures and ``commonness``, the mean frequency level. Texts are shuffled once.
    """
    ship_package(docs.sparkSession)
    n_blocks = max(
        math.ceil(n_bytes / blocks.BLOCK_SIZE),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    schema = StructType.fromDDL(
        "set_id bigint, size bigint, commonness double, shared array<bigint>, "
        "prefix array<struct<signature: bigint, reach: int>>"
    )
    arrow_schema = to_arrow_schema(schema)

    def count_shingles(key: tuple, texts: pa.Table, set_keys: pa.Table) -> pa.Table:
        return _count_block_tokens(
            key[0].as_py(), _build_shingle_sets(texts, set_keys, width)[1], n_blocks
        )

    def index_block(texts: pa.Table, keys_and_levels: pa.Table) -> pa.Table:
        set_ids, sets = _build_shingle_sets(texts, keys_and_levels, width)
        level_lookup = blocks.unpack(
            keys_and_levels.sort_by("owner")["levels"].drop_null(), np.uint8
        )[0]
        levels = level_lookup[np.unique(_concat_tokens(sets), return_inverse=True)[1]]
        set_levels = np.split(
            levels, blocks.lengths_to_offsets([len(tokens) for tokens in sets])[1:-1]
        )
        return pa.Table.from_pylist(
            [_index_set(*args, scheme) for args in zip(set_ids, sets, set_levels)],
            arrow_schema,
        )

    block_expr = f"pmod(xxhash64(class_id, digest), {n_blocks}) AS block"
    hashed_docs = docs.select(
        *named_columns(class_id="doc_id", digest=DIGEST, text=blocks.TEXT)
    )
    texts = hashed_docs.selectExpr(block_expr, "digest", "text").groupBy("block")
    set_keys = classes.selectExpr(block_expr, "digest", "set_id")
    partial_counts = texts.cogroup(set_keys.groupBy("block")).applyInArrow(
        count_shingles, "block bigint, owner bigint, tokens binary, counts binary"
    )
    frequency_levels = partial_counts.groupBy("owner").applyInArrow(
        _compute_frequency_levels, "block bigint, owner bigint, levels binary"
    )
    keys_and_levels = set_keys.unionByName(frequency_levels, allowMissingColumns=True)
    return texts.cogroup(keys_and_levels.groupBy("block")).applyInArrow(
        index_block, schema
    )
