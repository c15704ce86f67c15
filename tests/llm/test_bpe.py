"""Tests that per-word BPE encoding matches the reference tokenizer and decodes to the original text."""

import os
import random

import pytest
from tokenizers import Tokenizer

from lesionlake.llm.bpe import BytePairCodec, default_tokenizer_path
from tests.compare import assert_same_rows
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_prose
from tests.samples import make_dataframe

TEXT_FRAGMENTS = [
    *"  \n\t\r\x1c\x85\xa0\u180e\u200b\u2028\u3000.,;:!?'|<a7é\u0301中\U0001f600\U00031350",
    "'s",
    "'ll",
    "word",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer_path())


def test_encode_matches_reference_tokenizer_without_shuffling_blocks(spark, tokenizer):
    rng = random.Random(4)
    random_texts = [
        "".join(rng.choices([*TEXT_FRAGMENTS, "<|endoftext|>"], k=rng.randint(1, 14)))
        for _ in range(6000)
    ]
    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 300_000), *random_texts]
    encoded = BytePairCodec(spark, words_per_block=1000).encode(
        documents(spark, texts), with_decoded=True
    )
    expected_ids = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert_same_rows(
        encoded,
        [
            (doc_id, ids, text or "")
            for doc_id, (ids, text) in enumerate(zip(expected_ids, texts))
        ],
    )
    assert "Bucketed: true" in encoded._jdf.queryExecution().executedPlan().toString()
    assert spark.catalog.listTables() == []


def test_decode_matches_reference_tokenizer_for_arbitrary_ids(spark, tokenizer):
    rng = random.Random(5)
    sequences = [
        [],
        [50256, 60000, 64],
        list(range(50257)),
        *(rng.choices(range(300), k=5) for _ in range(500)),
    ]
    expected = [
        (ids, tokenizer.decode(ids, skip_special_tokens=False)) for ids in sequences
    ]
    expected += [(None, None), ([None, -1, 64], "a")]
    encoded = make_dataframe(spark, [row[:1] for row in expected], "ids array<int>")
    assert_same_rows(BytePairCodec(spark).decode(encoded), expected)


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
