"""Redact personally identifiable information (PII) and the context terms that could disclose it.

The protected entities are email addresses, IP addresses, card numbers and phone numbers. An entity's information
content is ``IC = -log p(entity)``, and the amount a term discloses is their pointwise mutual information (PMI). Both
are estimated from document frequencies over the whole corpus. If ``PMI / IC`` exceeds a threshold, the term is
generalised in the documents that mention the entity, or removed if its generalisation also discloses too much.

See Sánchez and Batet, "C-sanitized: a privacy model for document redaction and sanitization", JASIST 2016.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lesionlake.functions.expressions import double, named_columns
from lesionlake.llm.blocks import TEXT, split_into_blocks, with_block_columns
from lesionlake.llm.frames import DOCUMENT_KEY, join_results, unused_name
from lesionlake.llm.identifiers import DETECTORS, Detector, Mention, find_mentions
from lesionlake.llm.words import (
    hash_strings,
    lower_case_words,
    sorted_distinct,
    word_spans,
)
from lesionlake.llm.workspace import Store, workspace
from lesionlake.plans.joins import lookup_join
from lesionlake.plans.tasks import Batches, map_batches

TERM = "term"


@dataclass(frozen=True)
class RedactionPolicy:
    """Redaction settings. A term co-occurs with an entity if it appears anywhere in a document that mentions it.

    Co-occurrence in fewer than ``min_documents`` documents is ignored, as any rare word would look fully disclosing.
    A term's generalisation is its entry in ``broader``, keyed by lowercase word, or else its prefix followed by ``*``.
    """

    max_disclosure: float = 0.9
    min_documents: int = 3
    broader: Mapping[str, str] = field(default_factory=dict)
    stem_length: int = 3
    detectors: Sequence[Detector] = DETECTORS


class _Terms:
    """Tokenized texts, with the hash, generalisation and generalisation hash of each distinct word."""

    def __init__(self, texts: pa.Array, policy: RedactionPolicy):
        self.texts = texts
        self.words = lower_case_words(texts)
        vocabulary = self.words.distinct
        narrow, broad = (
            pa.array(list(terms), pa.string())
            for terms in (policy.broader, policy.broader.values())
        )
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(vocabulary, 0, policy.stem_length), "*", ""
        )
        mapped = pc.binary_join_element_wise("[", broad, "]", "").take(
            pc.index_in(vocabulary, narrow)
        )
        self.general = pc.coalesce(mapped, stems).dictionary_encode()
        self.general_codes = self.general.indices.to_numpy()
        self.hashes = hash_strings(vocabulary).view(np.int64)
        self.general_hashes = hash_strings(self.general.dictionary).view(np.int64)

    def outside(
        self, mentions: Sequence[list[Mention]]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, for each text, the codes and spans of the words that do not overlap any mention."""
        spans = word_spans(self.texts)
        for doc_mentions, (start, end) in zip(mentions, pairwise(self.words.offsets)):
            max_ends = np.maximum.accumulate(
                [0, *(mention.end for mention in doc_mentions)]
            )
            n_started = np.searchsorted(
                [mention.start for mention in doc_mentions], spans[start:end, 1]
            )
            is_outside = max_ends[n_started] <= spans[start:end, 0]
            yield self.words.codes[start:end][is_outside], spans[start:end][is_outside]


def _document_frequencies(docs: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Count the documents containing each term and generalisation, pre-aggregating per block before the shuffle."""

    def count_terms(batches: Batches) -> Batches:
        for block in split_into_blocks(batches):
            terms = _Terms(block["text"], policy)
            row_bits = terms.words.text_numbers() << 32
            codes = terms.words.codes
            for hashes, indices in (
                (terms.hashes, codes),
                (terms.general_hashes, terms.general_codes[codes]),
            ):
                counts = np.bincount(
                    sorted_distinct(row_bits | indices) & 0xFFFFFFFF,
                    minlength=len(hashes),
                )
                yield pa.record_batch({"term": hashes, "n_documents": counts})

    partial_counts = map_batches(
        docs.select("text"), count_terms, "term bigint, n_documents bigint"
    )
    return (
        partial_counts.groupBy("term")
        .agg(*named_columns(n_term="sum(n_documents)"))
        .filter(f"n_term >= {policy.min_documents}")
    )


def _find_docs_with_entities(docs: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return the documents that mention an entity, with their distinct entity hashes in ``entities``."""

    def extract_entities(batches: Batches) -> Batches:
        for block in split_into_blocks(batches):
            if mentions := find_mentions(block["text"], policy.detectors):
                names = pa.array(
                    [
                        list({f"{m.kind}:{m.entity}" for m in doc_mentions})
                        for doc_mentions in mentions.values()
                    ]
                )
                entities = pa.ListArray.from_arrays(
                    names.offsets, hash_strings(names.values).view(np.int64)
                )
                yield block.take(list(mentions)).append_column("entities", entities)

    return map_batches(
        docs,
        extract_entities,
        f"key {dict(docs.dtypes)['key']}, text string, entities array<bigint>",
    )


def _find_recurring_entities(
    entity_docs: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return ``(key, entity, n_entity)`` for entities that occur in at least ``policy.min_documents`` documents.

    Entities that occur in exactly the same documents, such as copies of an address list, are disclosed by the same
    terms, so only one representative is kept.
    """
    mentions = entity_docs.selectExpr("key", "explode(entities) AS entity")
    aggregates = named_columns(
        n_entity="count(*)", documents="sum(CAST(xxhash64(key) AS DECIMAL(28)))"
    )
    recurring = (
        mentions.groupBy("entity")
        .agg(*aggregates)
        .filter(f"n_entity >= {policy.min_documents}")
    )
    representatives = recurring.groupBy("n_entity", "documents").agg(
        *named_columns(entity="min(entity)")
    )
    return lookup_join(mentions, representatives.drop("documents"), "entity", "inner")


def _distinct_terms(docs: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return ``(key, term)`` for each document's distinct terms and their generalisations."""

    def extract_terms(batches: Batches) -> Batches:
        for block in split_into_blocks(batches):
            terms = _Terms(block["text"], policy)
            hash_pairs = np.column_stack(
                [terms.hashes, terms.general_hashes[terms.general_codes]]
            )[terms.words.codes]
            doc_terms = [
                sorted_distinct(hash_pairs[start:end].ravel())
                for start, end in pairwise(terms.words.offsets)
            ]
            yield pa.record_batch(
                {
                    "key": block["key"],
                    "terms": pa.array(doc_terms, pa.list_(pa.int64())),
                }
            )

    term_lists = map_batches(
        docs.select("key", "text"),
        extract_terms,
        f"key {dict(docs.dtypes)['key']}, terms array<bigint>",
    )
    return term_lists.selectExpr("key", "explode(terms) AS term")


def _find_disclosing_terms(
    docs: DataFrame, policy: RedactionPolicy, store: Store
) -> DataFrame:
    """Return, per document, the terms that exceed the disclosure threshold for an entity it mentions."""
    n_documents = double(docs.count())

    def exceeds_threshold(n_both: str, n_term: str) -> str:
        disclosure = f"try_divide(ln({n_documents} * {n_both} / n_entity / {n_term}), ln({n_documents} / n_entity))"
        return f"{disclosure} > {double(policy.max_disclosure)}"

    entity_docs = store(_find_docs_with_entities(docs, policy))
    recurring = store(_find_recurring_entities(entity_docs, policy))
    terms = _distinct_terms(
        lookup_join(
            entity_docs, recurring.select("key").distinct(), "key", "left_semi"
        ),
        policy,
    )
    with_frequencies = lookup_join(
        terms, _document_frequencies(docs, policy), "term", "inner"
    )
    by_document = with_frequencies.groupBy("key").agg(
        *named_columns(terms="collect_set(struct(term, n_term))")
    )
    # Co-occurrence is bounded by the smaller document frequency. Prune pairs that are safe even at that upper bound.
    candidate_terms = f"filter(terms, own -> {exceeds_threshold('least(n_entity, own.n_term)', 'own.n_term')})"
    paired = lookup_join(recurring, by_document, "key", "inner").selectExpr(
        "* EXCEPT (terms)", f"inline({candidate_terms})"
    )
    doc_pairs = store(
        paired.selectExpr("key", "struct(entity, n_entity, term, n_term) AS pair")
    )
    pair_counts = (
        doc_pairs.groupBy("pair")
        .count()
        .filter(f"count >= {policy.min_documents}")
        .select("*", "pair.*")
    )
    disclosing_pairs = pair_counts.filter(exceeds_threshold("count", "n_term")).select(
        "pair"
    )
    return (
        lookup_join(doc_pairs, disclosing_pairs, "pair", "left_semi")
        .groupBy("key")
        .agg(*named_columns(terms="collect_set(pair.term)"))
    )


def _apply_edits(text: str, edits: list[tuple[int, int, str, str]]) -> str:
    parts, cursor = [], 0
    for start, end, _, replacement in edits:
        if start >= cursor:
            parts += [text[cursor:start], replacement]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _sanitise_block(
    text: pa.Array, disclosing_terms: pa.ListArray, policy: RedactionPolicy
) -> list[list | pa.Array]:
    mentions = find_mentions(text, policy.detectors)
    edits = {
        row: [(m.start, m.end, m.kind, f"[{m.kind.upper()}]") for m in doc_mentions]
        for row, doc_mentions in mentions.items()
    }
    flagged_indices = pc.indices_nonzero(disclosing_terms.is_valid())
    terms = _Terms(text.take(flagged_indices), policy)
    rows = flagged_indices.to_pylist()
    for row, (codes, spans) in zip(
        rows, terms.outside([mentions[row] for row in rows])
    ):
        disclosing_hashes = disclosing_terms[row].values.to_numpy()
        mask = np.isin(terms.hashes[codes], disclosing_hashes)
        remove_mask = np.isin(
            terms.general_hashes[terms.general_codes[codes[mask]]], disclosing_hashes
        )
        for span, generalised, should_remove in zip(
            spans[mask].tolist(),
            terms.general.take(codes[mask]).to_pylist(),
            remove_mask,
        ):
            edits[row].append(
                (*span, TERM, "[REMOVED]" if should_remove else generalised)
            )
        edits[row].sort(key=lambda edit: edit[0])
    redacted_spans = [
        [(kind, start, end) for start, end, kind, _ in edits.get(row, ())]
        for row in range(len(text))
    ]
    redacted_texts = pa.array(
        [
            _apply_edits(text[row].as_py(), doc_edits)
            for row, doc_edits in edits.items()
        ],
        text.type,
    )
    return [
        redacted_spans,
        pc.replace_with_mask(text, pa.array(map(bool, redacted_spans)), redacted_texts),
    ]


def sanitise(docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()) -> DataFrame:
    """Add the ``sanitised`` text and the ``spans (kind, start, end)`` that were redacted from the original.

    Spans are code point offsets, sorted by start. Spans of different kinds may overlap, in which case they share one
    placeholder. Documents without entities are unchanged, and null text becomes an empty string.
    Duplicate rows count as separate documents and get identical results. An entity mentioned in every document has
    zero information content, so no term discloses it. Empty input produces empty output.
    """
    terms_column = unused_name(docs, "_telling")
    keyed = docs.select(*named_columns(key=DOCUMENT_KEY, text=TEXT))
    with workspace(docs.sparkSession, "contexts") as store:
        disclosing_terms = _find_disclosing_terms(keyed, policy, store)
        joined = join_results(
            docs,
            DOCUMENT_KEY,
            disclosing_terms,
            lambda match: {terms_column: f"{match}.terms"},
        )
    output_schema = "spans array<struct<kind: string, start: bigint, end: bigint>>, sanitised string"
    return with_block_columns(
        joined,
        lambda text, terms: _sanitise_block(text, terms, policy),
        output_schema,
        text=TEXT,
        terms=terms_column,
    ).drop(terms_column)
