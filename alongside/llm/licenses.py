"""Identify licences by looking up digests of canonical texts.

Canonicalization removes differences that do not affect a licence: case, whitespace, punctuation, comment markers,
list numbers, copyright lines and spelling variants. The result is joined to a catalogue on its digest. Any other
change in wording produces a different digest, so a modified licence never matches the original.
"""

from __future__ import annotations

import itertools
import re
import unicodedata

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alongside.llm.arrays import map_texts
from alongside.llm.documents import to_keyed_bytes, text_or_empty
from alongside.llm.license_texts import LONG_TEXT_DIGESTS, built_in_texts
from alongside.llm.words import normalize_text
from alongside.operators.skew import broadcast_if_small
from alongside.sources.scratch import materialize

# Maps spellings that are equivalent in a licence to their canonical form.
EQUIVALENTS = {
    b"&": b"and",
    b"acknowledgement": b"acknowledgment",
    b"analogue": b"analog",
    b"authoris": b"authoriz",
    b"behaviour": b"behavior",
    b"catalogue": b"catalog",
    b"centre": b"center",
    b"favour": b"favor",
    b"fulfilment": b"fulfillment",
    b"holder": b"owner",
    b"https": b"http",
    b"judgement": b"judgment",
    b"labour": b"labor",
    b"licenc": b"licens",
    b"offence": b"offense",
    b"organis": b"organiz",
    b"programme": b"program",
    b"recognis": b"recogniz",
    b"utilis": b"utiliz",
    b"whilst": b"while",
}

_COPYRIGHT_LINE = re.compile(
    rb"^[^\w\n(]*+(?:copyright:? *+(?:\(c\)|\d{4}|[\[<])|\(c\) *+\d{4}).*", re.MULTILINE
)
_LIST_MARKER = re.compile(rb"\n[^\w\n]*+(?:\d{1,2}[.)]|[a-h]\)) ")
_PUNCTUATION = bytes(
    byte for byte in range(128) if not chr(byte).isalnum() and chr(byte) != "\n"
)


def scan_licenses(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Return doc_id, text_hash, licenses (sorted identifiers) and matches for each distinct (doc_id, text).

    The full text is matched against the (license_id, text) rows of `catalogue` (the built-in one by default) and
    the digests of common long licences. If it has no match, whole paragraphs and lines are used as a fallback to
    detect headers and notices. Each match has first_line and last_line (one-based), scope ('text', 'paragraph' or
    'line') and license_id. Null texts and texts without words never match, and a text listed under two
    identifiers matches both.
    """
    catalogue = (
        built_in_catalogue(docs.sparkSession) if catalogue is None else catalogue
    )
    units = map_texts(
        to_keyed_bytes(docs),
        lambda texts: {"units": [_extract_match_units(text) for text in texts]},
        "units array<struct<first_line: int, last_line: int, scope: string, digest: binary>>",
    )
    is_match = F.col("license_id").isNotNull()
    match_struct = F.when(
        is_match, F.struct("first_line", "last_line", "scope", "license_id")
    )
    full_text_matches = F.filter("matches", lambda match: match["scope"] == "text")
    return (
        units.select("key", F.inline("units"))
        .join(broadcast_if_small(_hash_catalogue(catalogue)), "digest", "left")
        .filter(is_match | (F.col("scope") == "text"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_set(match_struct)).alias("matches"))
        .withColumn(
            "matches",
            F.when(F.size(full_text_matches) > 0, full_text_matches).otherwise(
                F.col("matches")
            ),
        )
        .select(
            "key.*",
            F.sort_array(F.array_distinct("matches.license_id")).alias("licenses"),
            "matches",
        )
    )


def built_in_catalogue(spark: SparkSession) -> DataFrame:
    license_ids, texts = zip(*built_in_texts())
    return spark.createDataFrame(pa.table({"license_id": license_ids, "text": texts}))


def read_catalogue(spark: SparkSession, directory: str) -> DataFrame:
    """Read (license_id, text) rows from a directory with one file per licence, named like 'Apache-2.0.txt'."""
    files = spark.read.text(directory, wholetext=True)
    return files.select(
        F.regexp_replace("_metadata.file_name", r"\.txt$", ""), "value"
    ).toDF("license_id", "text")


def canonical_lines(text: bytes) -> list[bytes]:
    """Return the canonical form of each line. Concatenating them gives a form that is independent of line wrapping."""
    if not text.isascii():
        text = (
            unicodedata.normalize("NFKC", text.decode(errors="replace"))
            .replace("©", "(c)")
            .encode("utf-8")
        )
    text = normalize_text(text.removeprefix(b"\xef\xbb\xbf"))
    if b"copyright" in text or b"(c)" in text:
        text = _COPYRIGHT_LINE.sub(b"", text)
    text = _LIST_MARKER.sub(b"\n", b"\n" + text)[1:]
    for variant, canonical in EQUIVALENTS.items():
        text = text.replace(variant, canonical)
    return text.translate(None, _PUNCTUATION).split(b"\n")


def canonical_digest(text: bytes) -> bytes:
    """Hash the canonical form of a full text, so that equivalent variants share a digest."""
    return _digest(canonical_lines(text))


def _hash_catalogue(catalogue: DataFrame) -> DataFrame:
    texts = catalogue.select("license_id", text_or_empty().cast("binary").alias("data"))
    digests = map_texts(
        texts,
        lambda batch: {"digest": [canonical_digest(text) for text in batch]},
        "digest binary",
    )
    precomputed_digests = [
        {"license_id": license_id, "digest": bytes.fromhex(digest)}
        for license_id, variants in LONG_TEXT_DIGESTS.items()
        for digest in variants
    ]
    digests = digests.unionByName(
        catalogue.sparkSession.createDataFrame(
            pa.Table.from_pylist(precomputed_digests)
        )
    )
    return materialize(
        digests.dropna().filter(F.col("digest") != _digest([])).distinct()
    )


def _extract_match_units(text: bytes) -> list[tuple[int, int, str, bytes]]:
    lines = canonical_lines(text)
    units = [(1, len(lines), "text", _digest(lines))]
    for is_nonempty, numbered_lines in itertools.groupby(
        enumerate(lines, 1), lambda line: bool(line[1])
    ):
        if is_nonempty:
            line_numbers, paragraph = zip(*numbered_lines)
            units += [
                (number, number, "line", _digest([line]))
                for number, line in zip(line_numbers, paragraph)
            ]
            if len(paragraph) > 1:
                units.append(
                    (line_numbers[0], line_numbers[-1], "paragraph", _digest(paragraph))
                )
    return units


def _digest(lines: list[bytes]) -> bytes:
    return xxhash.xxh3_128_digest(b"".join(lines))
