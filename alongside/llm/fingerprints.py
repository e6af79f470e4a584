"""I-Match fingerprints with randomised lexicons (Chowdhury et al., 2002; Kołcz, Chowdhury and Alspector, 2004).

Very common terms are uninformative, and very rare ones are typos and serial numbers. The *lexicon* contains the
remaining terms, selected by an inverse document frequency (IDF) range. A *signature* is the hash of a document's
sorted, distinct lexicon terms, so it is invariant to term order, repetition and terms outside the lexicon.

Changing a single lexicon term changes that signature, so the lexicon is also randomly partitioned into subsets.
Each has its own signature, and a term affects only one of them. Subset sizes decay geometrically, so documents
of any length have some subsets with few terms. Only built-in Spark functions are used.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alongside.llm.documents import row_key, text_or_empty
from alongside.operators.skew import broadcast_if_small
from alongside.sources.scratch import materialize

TERM_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"
# Each term is encoded as an int, with its subset index in the high bits and its hash in this many low bits.
TERM_BITS = 25


@dataclass(frozen=True)
class IMatch:
    #: Inclusive bounds on the IDF, ln(documents / documents containing the term).
    min_idf: float = math.log(10)
    max_idf: float = math.log(10_000)
    subsets: int = 48
    #: The size of each subset relative to the previous one.
    shrink: float = 0.9
    seed: int = 0

    def __post_init__(self) -> None:
        if not (1 <= self.subsets <= 1 << (31 - TERM_BITS) and 0 < self.shrink < 1):
            raise ValueError(
                "there must be 1 to 64 subsets, and shrink must lie between 0 and 1"
            )


def build_lexicon(docs: DataFrame, imatch: IMatch = IMatch()) -> DataFrame:
    """Materialize (term, documents, idf) for terms in the IDF range. All rows count, including duplicates and nulls.

    For any corpus, the lexicon size is at most exp(max_idf) times the average number of distinct terms per document.
    """
    doc_frequencies = (
        docs.select(F.explode(_extract_terms()).alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("documents"))
    )
    term_idfs = doc_frequencies.filter("term <> ''").withColumn(
        "idf", F.log(docs.count() / F.col("documents"))
    )
    return materialize(
        term_idfs.filter(
            F.col("idf").between(imatch.min_idf - 1e-9, imatch.max_idf + 1e-9)
        )
    )


def fingerprint(
    docs: DataFrame, lexicon: DataFrame, imatch: IMatch = IMatch()
) -> DataFrame:
    """Return doc_id, text_hash, n_terms (lexicon terms only) and fingerprint for each distinct (doc_id, text).

    A fingerprint is a space-separated list of 'name:signature' parts: first 'all' for the whole lexicon, then
    the index of each subset in which the document has a term. A text without lexicon terms gets only a 'text'
    part containing its hash, so that such texts do not all collide. Null is treated as an empty string.
    """
    term_lookup = broadcast_if_small(
        lexicon.select(
            F.xxhash64("term").alias("hash"), _encode_term(imatch).alias("code")
        )
    )
    doc_codes = (
        docs.select(row_key().alias("key"), _extract_terms().alias("terms"))
        .select("key", F.posexplode("terms").alias("place", "term"))
        .join(term_lookup, F.xxhash64("term") == F.col("hash"), "left")
        .filter("code IS NOT NULL OR place = 0")
        .groupBy("key.doc_id", "key.text_hash")
        .agg(F.sort_array(F.collect_set("code")).alias("codes"))
    )
    return doc_codes.withColumn("ends", _subset_ends(F.col("codes"))).select(
        "doc_id",
        "text_hash",
        F.size("codes").alias("n_terms"),
        _signatures().alias("fingerprint"),
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction (0 to 1) of part names in either fingerprint that have the same signature in both."""
    left_parts = F.split(left, " ")
    right_parts = F.split(right, " ")
    names = F.transform(
        F.concat(left_parts, right_parts), lambda part: F.substring_index(part, ":", 1)
    )
    return F.array_size(F.array_intersect(left_parts, right_parts)) / F.array_size(
        F.array_distinct(names)
    )


def _extract_terms() -> Column:
    """Extract the distinct lowercase terms. The array is never empty, but may contain the empty string."""
    return F.array_distinct(F.split(F.lower(text_or_empty()), TERM_SEPARATOR_PATTERN))


def _encode_term(imatch: IMatch) -> Column:
    term_hash = F.xxhash64(F.lit(imatch.seed), "term")
    uniform = F.shiftrightunsigned(term_hash, 32) / 2.0**32
    subset = F.floor(
        F.log(1 - uniform * (1 - imatch.shrink**imatch.subsets))
        / math.log(imatch.shrink)
    )
    return (
        F.shiftleft(subset, TERM_BITS) + F.pmod(term_hash, F.lit(1 << TERM_BITS))
    ).cast("int")


def _subset_ends(codes: Column) -> Column:
    """Return the exclusive end offset of each subset in the sorted codes."""

    def get_end_offset(code: Column, index: Column) -> Column:
        next_subset = F.shiftright(F.get(codes, index + 1), TERM_BITS)
        return F.when(~next_subset.eqNullSafe(F.shiftright(code, TERM_BITS)), index + 1)

    return F.array_compact(F.transform(codes, get_end_offset))


def _signatures() -> Column:
    codes, ends = F.col("codes"), F.col("ends")

    def format_part(name: Column, signature: Column) -> Column:
        return F.concat_ws(":", name, F.hex(signature))

    def build_subset_part(end: Column, index: Column) -> Column:
        start = F.coalesce(F.get(ends, index - 1), F.lit(0))
        signature = F.shiftrightunsigned(
            F.xxhash64(F.slice(codes, start + 1, end - start)), 32
        )
        return format_part(F.shiftright(codes[start], TERM_BITS), signature)

    parts = F.concat_ws(
        " ",
        format_part(F.lit("all"), F.xxhash64(codes)),
        F.transform(ends, build_subset_part),
    )
    return F.when(F.size(codes) > 0, parts).otherwise(
        format_part(F.lit("text"), F.col("text_hash"))
    )
