"""Detect and redact personal data (PII), along with terms that could re-identify it after redaction.

The protected entities are email addresses, IP addresses, card numbers and phone numbers. Following
Sánchez and Batet ("C-sanitized", 2016), a term's *disclosure* of an entity is their pointwise mutual information
divided by the entity's information content, both estimated from corpus-wide document frequencies. The score is 1 if
the term only occurs with that entity, in which case searching for the term would recover the entity.
"""

from __future__ import annotations

import re
import string
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from tallyhouse.llm import tasks
from tallyhouse.llm.documents import (
    TEXT_KEY,
    select_texts_with_hash,
    replace_spans,
    select_texts,
)
from tallyhouse.llm.steps import CheckpointWriter
from tallyhouse.operators.joins import lookup_join

SPAN_KINDS = ("email", "ip", "card", "phone", "term")
REDACTION_PLACEHOLDER = "[REMOVED]"
# Prefix length kept when a term is generalised, e.g. the postcode 94107 becomes 941*.
STEM_CHARS = 3

_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TERM_PATTERN = re.compile(r"\w+")

_SPANS_TYPE = "array<struct<start: int, end: int>>"
_MENTIONS_SCHEMA = f"text string, mentions array<struct<kind: string, entity: long, places: {_SPANS_TYPE}>>"
_TERMS_SCHEMA = f"term string, places {_SPANS_TYPE}"


def find_personal_data(
    docs: DataFrame, max_disclosure: float = 0.9, min_documents: int = 2
) -> DataFrame:
    """Return one row per span to redact: ``TEXT_KEY``, ``kind``, ``start``, ``end`` and ``replacement``.

    Offsets are 0-based code points. A term co-occurs with an entity in any document containing both, regardless of
    distance. The term is redacted throughout those documents if there are at least ``min_documents`` of them and its
    disclosure exceeds ``max_disclosure``. It is generalised to its stem if the stem is within that threshold, and
    removed otherwise.

    The full text is scanned. Texts with no entities, including null or empty ones, have no spans. Duplicate rows emit
    their spans once, but each counts towards document frequencies. Rows with a null ``doc_id`` and extra columns are
    ignored. Empty input returns no rows.
    """
    with CheckpointWriter(docs.sparkSession, select_texts(docs).count()) as checkpoints:
        pii_docs = _flat_map_texts(
            select_texts_with_hash(docs), _extract_mentions, _MENTIONS_SCHEMA
        )
        pii_docs = checkpoints.store(
            pii_docs.groupBy(*pii_docs.columns).agg(F.count("*").alias("copies"))
        )
        mentions = pii_docs.select(*TEXT_KEY, "copies", F.inline("mentions"))

        entities = checkpoints.store(_find_frequent_entities(mentions, min_documents))
        texts = pii_docs.join(entities, TEXT_KEY, "left_semi").select(*TEXT_KEY, "text")
        terms = checkpoints.store(_flat_map_texts(texts, _terms, _TERMS_SCHEMA))
        pairs = checkpoints.store(
            _build_candidate_pairs(
                select_texts(docs),
                entities,
                terms,
                max_disclosure,
                min_documents,
                checkpoints.n_rows,
            )
        )
        disclosing_forms = checkpoints.store(
            _find_disclosing_forms(
                pairs, max_disclosure, min_documents, checkpoints.n_rows
            )
        )
        term_spans = _with_replacements(terms, disclosing_forms).withColumn(
            "kind", F.lit("term")
        )

        placeholder = F.format_string("[%s]", F.upper("kind")).alias("replacement")
        spans = mentions.select(*TEXT_KEY, "kind", "places", placeholder).unionByName(
            term_spans
        )
        return checkpoints.result(
            spans.select(*TEXT_KEY, "kind", F.inline("places"), "replacement")
        )


def redact_personal_data(docs: DataFrame, **thresholds: float) -> DataFrame:
    """Redact every span that ``find_personal_data`` detects with the given thresholds."""
    return replace_spans(docs, find_personal_data(docs, **thresholds))


def find_entity_mentions(text: str) -> Iterator[tuple[str, int, int, str]]:
    """Yield (kind, start, end, normalised value) for each mention.

    Each kind uses leftmost matching, and matches that fail validation are dropped.
    """
    search_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        # Scan backwards from the @ to keep the search linear on long runs of letters.
        search_start = max(
            search_start, text.rfind("@", search_start, domain.start()) + 1
        )
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_EMAIL_LOCAL_CHARS)
        )
        if start < domain.start():
            search_start = domain.end()
            yield "email", start, search_start, text[start:search_start].lower()
    for match in _IP_PATTERN.finditer(text):
        octets = [octet.lstrip("0") or "0" for octet in match[0].split(".")]
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets):
            yield "ip", *match.span(), ".".join(octets)
    for match in _CARD_PATTERN.finditer(text):
        if 13 <= len(number := _extract_digits(match[0])) <= 19 and _passes_luhn(
            number
        ):
            yield "card", *match.span(), number
    for match in _PHONE_PATTERN.finditer(text):
        if 9 <= len(number := _extract_digits(match[0])) <= 15:
            yield "phone", *match.span(), number


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _passes_luhn(number: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in number[-2::-2])
    return (sum(map(int, number[::-2])) + sum(doubled)) % 10 == 0


def _flat_map_texts(
    texts: DataFrame, find: Callable[[str], Iterator[dict]], columns_ddl: str
) -> DataFrame:
    """Flat-map ``find`` over texts that could contain an entity, returning ``TEXT_KEY`` plus ``columns_ddl``."""
    schema = DataType.fromDDL(f"doc_id long, text_hash long, {columns_ddl}")
    return tasks.map_slices(
        texts, partial(_search_batch, find, to_arrow_schema(schema)), schema
    )


def _search_batch(
    find: Callable[[str], Iterator[dict]], schema: pa.Schema, batch: pa.RecordBatch
) -> pa.RecordBatch:
    rows = []
    for doc in batch.filter(
        pc.match_substring_regex(batch["text"], "[0-9@]")
    ).to_pylist():
        text = doc.pop("text")
        rows += [doc | result for result in find(text)]
    return pa.RecordBatch.from_pylist(rows, schema)


def _extract_mentions(text: str) -> Iterator[dict]:
    """Yield one row with the text and the spans of each entity, or nothing if the text has no entities."""
    spans_by_entity = defaultdict(list)
    for kind, start, end, value in find_entity_mentions(text):
        spans_by_entity[
            kind, xxhash.xxh64_intdigest(f"{kind}:{value}".encode()) >> 1
        ].append((start, end))
    if spans_by_entity:
        yield {
            "text": text,
            "mentions": [(*entity, spans) for entity, spans in spans_by_entity.items()],
        }


def _terms(text: str) -> Iterator[dict]:
    """Yield one row per distinct term, with its spans outside entity mentions.

    Uses the same tokenization as ``_count_document_frequencies``.
    """
    mention_mask = bytearray(len(text))
    spans_by_term = {}
    for _, start, end, _ in find_entity_mentions(text):
        mention_mask[start:end] = b"\1" * (end - start)
    for word in _TERM_PATTERN.finditer(text):
        spans = spans_by_term.setdefault(word[0].lower(), [])
        if mention_mask.find(1, *word.span()) < 0:
            spans.append(word.span())
    for term, spans in spans_by_term.items():
        yield {"term": term, "places": spans}


def _count_document_frequencies(batches: tasks.Batches) -> tasks.Batches:
    """Yield a task's partial document frequencies for terms and stems, flushing whenever the counter grows large."""
    doc_frequencies = Counter()

    def flush() -> pa.RecordBatch:
        counts = {
            "form": pa.array(list(doc_frequencies), pa.string()),
            "n_form": pa.array(list(doc_frequencies.values()), pa.int64()),
        }
        doc_frequencies.clear()
        return pa.record_batch(counts)

    for batch in tasks.slice_batches(batches, "text"):
        for text in batch["text"].to_pylist():
            terms = set(map(str.lower, _TERM_PATTERN.findall(text)))
            doc_frequencies.update(terms)
            doc_frequencies.update(
                [stem + "*" for stem in {term[:STEM_CHARS] for term in terms}]
            )
        if len(doc_frequencies) > 1 << 19:
            yield flush()
    yield flush()


def _term_stem() -> Column:
    return F.concat(F.substring("term", 1, STEM_CHARS), F.lit("*"))


def _disclosure_score(n_both: Column, n_documents: int) -> Column:
    information_content = F.log2(F.lit(float(n_documents)) / F.col("n_entity"))
    return F.try_divide(
        information_content + F.log2(n_both / F.col("n_form")), information_content
    )


def _find_frequent_entities(mentions: DataFrame, min_documents: int) -> DataFrame:
    """Return each document's entities whose document frequency, ``n_entity``, is at least ``min_documents``.

    Entities that occur in exactly the same documents are disclosed by the same terms. They are merged into one
    ``entity``, keyed by a hash of those documents, so that a duplicated address list is not joined to its terms once
    per address.
    """
    counts = mentions.groupBy("entity").agg(
        F.sum("copies").alias("n_entity"),
        F.bit_xor(F.xxhash64(*TEXT_KEY)).alias("documents"),
    )
    frequent_mentions = lookup_join(
        mentions, counts.where(F.col("n_entity") >= min_documents), "entity", "inner"
    )
    return frequent_mentions.select(
        *TEXT_KEY, "copies", F.col("documents").alias("entity"), "n_entity"
    ).distinct()


def _build_candidate_pairs(
    texts: DataFrame,
    entities: DataFrame,
    terms: DataFrame,
    max_disclosure: float,
    min_documents: int,
    n_documents: int,
) -> DataFrame:
    """Return each document's pairs of an entity and a ``form`` (a term or stem) that could exceed ``max_disclosure``.

    The co-occurrence count is bounded by the smaller of the two document frequencies. Pairs that stay within the
    threshold even at that bound are pruned.
    """
    partial_counts = tasks.map_batches(
        texts.select("text"), _count_document_frequencies, "form string, n_form long"
    )
    form_counts = (
        partial_counts.groupBy("form")
        .agg(F.sum("n_form").alias("n_form"))
        .where(F.col("n_form") >= min_documents)
    )
    forms = terms.select(
        *TEXT_KEY, F.explode(F.array("term", _term_stem())).alias("form")
    ).distinct()
    return (
        lookup_join(forms, form_counts, "form", "inner")
        .join(entities, TEXT_KEY)
        .where(
            _disclosure_score(F.least("n_entity", "n_form"), n_documents)
            > max_disclosure
        )
        .select(
            *TEXT_KEY,
            "copies",
            "form",
            F.xxhash64("entity", "form").alias("pair"),
            "n_entity",
            "n_form",
        )
    )


def _find_disclosing_forms(
    pairs: DataFrame, max_disclosure: float, min_documents: int, n_documents: int
) -> DataFrame:
    """Return, per document, each ``form`` that exceeds ``max_disclosure`` for one of the document's entities."""
    n_both = F.col("n_both")
    pair_counts = pairs.groupBy("pair", "n_entity", "n_form").agg(
        F.sum("copies").alias("n_both")
    )
    disclosing_pairs = pair_counts.where(
        (n_both >= min_documents)
        & (_disclosure_score(n_both, n_documents) > max_disclosure)
    )
    return (
        lookup_join(pairs, disclosing_pairs.select("pair"), "pair", "left_semi")
        .select(*TEXT_KEY, "form")
        .distinct()
    )


def _with_replacements(terms: DataFrame, disclosing_forms: DataFrame) -> DataFrame:
    """Return the spans (``places``) and ``replacement`` for each disclosing term in each document."""
    disclosing_terms = terms.join(
        disclosing_forms.withColumnRenamed("form", "term"),
        [*TEXT_KEY, "term"],
        "left_semi",
    )
    stem_flags = disclosing_forms.withColumn("stem_reveals", F.lit(True))
    joined_df = disclosing_terms.withColumn("form", _term_stem()).join(
        stem_flags, [*TEXT_KEY, "form"], "left"
    )
    stem_is_safe = F.col("stem_reveals").isNull() & (F.length("term") > STEM_CHARS)
    return joined_df.select(
        *TEXT_KEY,
        "places",
        F.when(stem_is_safe, _term_stem())
        .otherwise(REDACTION_PLACEHOLDER)
        .alias("replacement"),
    )
