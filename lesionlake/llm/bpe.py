"""Byte-level BPE tokenization that deduplicates the corpus's words and encodes each distinct word once.

1. Spark splits the texts into words, at boundaries where the tokenizer always splits.
2. Each block of documents is stored dictionary-encoded: its distinct words, plus a word index per position.
3. The words are hash-partitioned. Each partition (``owner``) encodes its distinct words and returns ids per block.
4. The results are joined to the stored blocks, which are bucketed to avoid a shuffle, and expanded by position.

Decoding looks up each id in a broadcast decode table inside the task, because exploding to one row per token
costs several times more than everything else. Neither document texts nor their token sequences are shuffled,
and each word is shuffled at most once per block.
"""

import functools
import json
import math
import os
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from lesionlake.functions.expressions import literal, named_columns
from lesionlake.llm import blocks
from lesionlake.llm.words import hash_strings
from lesionlake.llm.workspace import store_bucketed
from lesionlake.plans.tasks import Batches, map_batches

WORDS_PER_BLOCK = 3_000_000
WORDS_PER_BUCKET = 400_000
_WORDS_PER_CALL = 10_000
_WORDS_PER_BATCH = 250_000

# Leading whitespace, then either letters followed by a space or punctuation, or everything up to the next whitespace.
_WORD = literal(r"(?U)\s*+(?:\p{L}++(?=[ .,;:!?])|\S*+)")
_UNSPLIT_TOKEN = re.compile(r"[^\s.,;:!?]+")
_WORD_SEPARATOR = b"\xff"


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _validate_tokenizer(config: dict) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    added_tokens_supported = all(
        _UNSPLIT_TOKEN.fullmatch(token["content"])
        and not (token["lstrip"] or token["rstrip"] or token["single_word"])
        for token in config["added_tokens"]
    )
    if (
        not (is_byte_level and added_tokens_supported)
        or pre_tokenizer["add_prefix_space"]
        or config["normalizer"]
    ):
        raise ValueError(
            "Only a byte-level tokenizer without a normaliser or prefix space encodes word by word."
        )


def _build_decode_table(config: dict) -> pa.BinaryArray:
    """Return each token's bytes, indexed by token id. A final empty entry is used for all unknown ids."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    unicode_to_byte = dict(
        enumerate((byte for byte in range(256) if byte not in printable), 256)
    )
    vocab = config["model"]["vocab"]
    token_bytes = {
        token_id: text.translate(unicode_to_byte).encode("latin-1")
        for text, token_id in vocab.items()
    }
    token_bytes |= {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    return pa.array(
        [token_bytes.get(token_id, b"") for token_id in range(max(token_bytes) + 2)],
        pa.binary(),
    )


@functools.lru_cache(maxsize=1)
def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _compress_ints(values: np.ndarray) -> bytes:
    """Compress small integers. Grouping their bytes by significance first halves the compressed size."""
    return zstandard.compress(
        values.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _decompress_ints(compressed: bytes) -> np.ndarray:
    return (
        np.stack(
            np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(4, -1),
            axis=1,
        )
        .view("<i4")
        .ravel()
    )


def _join_words(words: pa.Array) -> bytes:
    return pc.binary_join(
        pa.ListArray.from_arrays([0, len(words)], words.cast(pa.binary())),
        _WORD_SEPARATOR,
    )[0].as_py()


def _split_words(joined: bytes) -> pa.BinaryArray:
    return pc.split_pattern(pa.array([joined]), _WORD_SEPARATOR).flatten()


def _build_block_row(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    docs = pa.Table.from_batches(batches)
    dict_encoded = pc.list_flatten(docs["words"]).dictionary_encode().combine_chunks()
    columns = {
        "doc_ids": pa.ListArray.from_arrays(
            [0, len(docs)], docs["doc_id"].combine_chunks()
        ),
        "lengths": [_compress_ints(pc.list_value_length(docs["words"]).to_numpy())],
        "positions": [_compress_ints(dict_encoded.indices.to_numpy())],
        "words": [_join_words(dict_encoded.dictionary)],
        "n_words": [len(dict_encoded.dictionary)],
    }
    return pa.record_batch(columns)


def _group_into_blocks(batches: Batches, words_per_block: int) -> Batches:
    buffer, n_buffered_words = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered_words += len(batch["words"].values)
        if n_buffered_words >= words_per_block:
            yield _build_block_row(buffer)
            buffer, n_buffered_words = [], 0
    if n_buffered_words:
        yield _build_block_row(buffer)


def _partition_words(
    words: pa.Array, n_owners: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Hash-partition the words and return ``(owner, word indices)`` for each non-empty partition."""
    word_owners = hash_strings(words) % np.uint64(n_owners)
    order = np.argsort(word_owners, kind="stable")
    owners, starts = np.unique(word_owners[order], return_index=True)
    return zip(owners.tolist(), np.split(order, starts[1:]))


def _build_encode_requests(batches: Batches, n_owners: int) -> Batches:
    for batch in batches:
        for block_id, joined in zip(batch["block"].to_pylist(), batch["words"]):
            words = _split_words(joined.as_py())
            requests = [
                (owner, _join_words(words.take(indices)))
                for owner, indices in _partition_words(words, n_owners)
            ]
            rows = [
                {
                    "block": block_id,
                    "owner": owner,
                    "words": zstandard.compress(payload, 1),
                }
                for owner, payload in requests
            ]
            yield pa.RecordBatch.from_pylist(rows)


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    ids, lengths = [], []
    for start in range(0, len(words), _WORDS_PER_CALL):
        chunk = (
            words.slice(start, _WORDS_PER_CALL)
            .cast(pa.string())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        encoded = tokenizer.encode(
            chunk, is_pretokenized=True, add_special_tokens=False
        )
        ids.append(np.array(encoded.ids, np.int32))
        lengths.append(
            np.bincount(np.array(encoded.word_ids, int), minlength=len(chunk))
        )
    return pa.ListArray.from_arrays(
        blocks.lengths_to_offsets(np.concatenate(lengths)), np.concatenate(ids)
    )


def _process_encode_requests(requests: pa.Table, tokenizer_json: str) -> pa.Table:
    request_words = [
        _split_words(zstandard.decompress(words))
        for words in requests["words"].to_pylist()
    ]
    dict_encoded = pa.concat_arrays(request_words).dictionary_encode()
    tokens_by_word = _encode_words(
        _load_tokenizer(tokenizer_json), dict_encoded.dictionary
    )
    lengths, ids = [], []
    for start, end in pairwise(
        blocks.lengths_to_offsets([len(words) for words in request_words])
    ):
        request_tokens = tokens_by_word.take(dict_encoded.indices[start:end])
        lengths.append(_compress_ints(np.diff(request_tokens.offsets)))
        ids.append(_compress_ints(request_tokens.values.to_numpy()))
    return pa.table(
        {
            "block": requests["block"],
            "owner": requests["owner"],
            "lengths": lengths,
            "ids": ids,
        }
    )


def _ids_by_word(block: pa.StructScalar, n_owners: int) -> pa.ListArray:
    responses = {response["owner"]: response for response in block["answers"].as_py()}
    owners, word_indices = zip(
        *_partition_words(_split_words(block["words"].as_py()), n_owners)
    )
    lengths, ids = (
        np.concatenate([_decompress_ints(responses[owner][field]) for owner in owners])
        for field in ("lengths", "ids")
    )
    return pa.ListArray.from_arrays(blocks.lengths_to_offsets(lengths), ids).take(
        np.argsort(np.concatenate(word_indices))
    )


def _assemble_token_ids(batches: Batches, n_owners: int) -> Batches:
    for block in (row for batch in batches for row in batch.to_struct_array()):
        tokens_by_word = _ids_by_word(block, n_owners)
        lengths, positions = (
            _decompress_ints(block[field].as_py()) for field in ("lengths", "positions")
        )
        offsets = blocks.lengths_to_offsets(lengths)
        for start, end in blocks.chunk_ranges(lengths, _WORDS_PER_BATCH):
            tokens_by_position = tokens_by_word.take(
                positions[offsets[start] : offsets[end]]
            )
            doc_token_offsets = tokens_by_position.offsets.take(
                offsets[start : end + 1] - offsets[start]
            )
            ids = pa.ListArray.from_arrays(doc_token_offsets, tokens_by_position.values)
            yield pa.record_batch(
                {"doc_id": block["doc_ids"].values[start:end], "ids": ids}
            )


def _decode_token_ids(
    ids: pa.ListArray, decode_table: pa.BinaryArray
) -> pa.StringArray:
    unknown_id = len(decode_table) - 1
    token_bytes = decode_table.take(
        np.minimum(
            ids.flatten().fill_null(unknown_id).to_numpy().view(np.uint32), unknown_id
        )
    )
    offsets = blocks.lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
    joined = pc.binary_join(
        pa.ListArray.from_arrays(offsets, token_bytes, mask=ids.is_null()), b""
    )
    texts = [
        raw if raw is None else raw.decode(errors="replace")
        for raw in joined.to_pylist()
    ]
    return pa.array(texts, pa.string())


class BytePairCodec:
    """BPE encoder and decoder that matches the ``tokenizers`` library, without truncation or padding.

    The driver reads and broadcasts the tokenizer file, whose size scales with the vocabulary.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        words_per_block: int = WORDS_PER_BLOCK,
    ):
        with open(path or default_tokenizer_path(), encoding="utf-8") as file:
            tokenizer_json = file.read()
        config = json.loads(tokenizer_json)
        _validate_tokenizer(config)
        self.source: Broadcast[str] = spark.sparkContext.broadcast(tokenizer_json)
        self.pieces: Broadcast[pa.BinaryArray] = spark.sparkContext.broadcast(
            _build_decode_table(config)
        )
        self.words_per_block = words_per_block

    def encode(self, docs: DataFrame, with_decoded: bool = False) -> DataFrame:
        """Return each row's ``doc_id`` and token ``ids``, plus the ``decoded`` text if ``with_decoded`` is set.

        Special tokens that appear in the text are encoded as such, but none are added. Null or empty text yields
        an empty array. Null and duplicate ``doc_id`` values are preserved, other columns are dropped, and empty
        input returns an empty DataFrame.
        """
        tokenizer_json = self.source
        decode_table = self.pieces
        words = docs.select(
            "doc_id",
            *named_columns(words=f"regexp_extract_all({blocks.TEXT}, {_WORD}, 0)"),
        )
        id_type = words.dtypes[0][1]
        word_blocks = map_batches(
            words,
            functools.partial(_group_into_blocks, words_per_block=self.words_per_block),
            f"doc_ids array<{id_type}>, lengths binary, positions binary, words binary, n_words bigint",
        )
        bucketed = store_bucketed(
            word_blocks.selectExpr("*", "monotonically_increasing_id() AS block"),
            "block",
            "words",
        )
        n_words = bucketed.selectExpr("coalesce(sum(n_words), 0)").first()[0]
        n_owners = max(
            math.ceil(n_words / WORDS_PER_BUCKET),
            docs.sparkSession.sparkContext.defaultParallelism,
        )

        def process_requests(requests: pa.Table) -> pa.Table:
            return _process_encode_requests(requests, tokenizer_json.value)

        def assemble_output(batches: Batches) -> Batches:
            for batch in _assemble_token_ids(batches, n_owners):
                if with_decoded:
                    batch = batch.append_column(
                        "decoded", _decode_token_ids(batch["ids"], decode_table.value)
                    )
                yield batch

        build_requests = functools.partial(_build_encode_requests, n_owners=n_owners)
        requests = map_batches(
            bucketed.select("block", "words"),
            build_requests,
            "block bigint, owner bigint, words binary",
        )
        responses = (
            requests.repartition(n_owners, "owner")
            .groupBy("owner")
            .applyInArrow(
                process_requests,
                "block bigint, owner bigint, lengths binary, ids binary",
            )
        )
        block_responses = responses.groupBy("block").agg(
            *named_columns(answers="collect_list(struct(owner, lengths, ids))")
        )
        schema = f"doc_id {id_type}, ids array<int>" + (
            ", decoded string" if with_decoded else ""
        )
        return map_batches(
            bucketed.join(block_responses.hint("merge"), "block"),
            assemble_output,
            schema,
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Add a ``decoded`` text column from ``ids``, using a map-side join to the broadcast decode table.

        Special tokens are kept as text, null and unknown ids are skipped, and invalid UTF-8 is replaced with
        U+FFFD. A null array decodes to null.
        """
        decode_table = self.pieces
        return blocks.with_block_columns(
            encoded,
            lambda ids: [_decode_token_ids(ids, decode_table.value)],
            "decoded string",
            ids="CAST(ids AS ARRAY<INT>)",
        )
