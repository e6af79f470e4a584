"""Cluster and deduplicate documents by the Jaccard similarity of their word shingles.

Documents with identical shingle sets are first collapsed into one node, so duplicates cost the same as a single
document. The chosen-path search runs on compact sketches of the nodes, and only its candidates are shingled again
for exact comparison. Tables with one row per document or set grow with the corpus and use far more memory than
their stored size suggests, so they are never broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alongside.graph.components import connected_components
from alongside.llm.arrays import map_texts
from alongside.llm.chosen_path import Similarity, candidate_edges
from alongside.llm.documents import to_keyed_bytes, to_keyed_rows, select_keys
from alongside.llm.exact_links import compute_exact_links
from alongside.llm.shingles import to_list_array, shingle_sets, summarize_sets
from alongside.operators.skew import allow_skew_split
from alongside.sources.scratch import keeps_only_result, materialize


@keeps_only_result
def jaccard_join(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """Return doc_id, text_hash, class_id, n_links and representative for each row of `docs`.

    Two rows are linked if the Jaccard similarity of their shingles is at least the threshold, ignoring case and
    punctuation. `n_links` counts the other rows that a row is linked to, including its duplicates. A class is a
    connected component of the link graph. Its representative has the smallest doc_id, which becomes the `class_id`;
    nulls sort first, and the text hash breaks ties. Null texts and texts without words are never linked.

    There are no false positives. Each true link is missed with probability at most 1 - recall.
    """

    def summarize_batch(batch: list[bytes]) -> dict:
        return summarize_sets(
            shingle_sets(batch, similarity.shingle_words), similarity.seed
        )

    texts = to_keyed_bytes(docs)
    doc_sketches = materialize(
        map_texts(texts, summarize_batch, "digest binary, sketch binary")
    )
    sets = materialize(
        doc_sketches.filter("digest IS NOT NULL")
        .groupBy("digest", "sketch")
        .agg(F.count("*").alias("copies"), F.min("key").alias("key"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    links_by_digest = sets.join(
        _compute_links(sets, texts, similarity).hint("merge"), "node", "left"
    ).select(
        "digest",
        F.coalesce("first", "key").alias("first"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    representative_key = F.coalesce("first", "key")
    return doc_sketches.join(links_by_digest.hint("merge"), "digest", "left").select(
        "key.*",
        representative_key["doc_id"].alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        (representative_key == F.col("key")).alias("representative"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the representative row of each `jaccard_join` class unchanged, deduplicated by id and text."""
    representative_keys = select_keys(
        jaccard_join(docs, similarity).filter("representative")
    )
    return (
        to_keyed_rows(docs)
        .join(representative_keys.hint("merge"), "key", "left_semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )


@keeps_only_result
def _compute_links(
    sets: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return (node, links, first) for each set linked to another set; `first` is the smallest key in its class."""
    shingle_words = similarity.shingle_words
    groups = _candidate_groups(sets, similarity)
    candidates = groups.join(sets.hint("merge"), "node").select(
        "key", "group", "node", "copies"
    )
    members = map_texts(
        texts.join(candidates.hint("merge"), "key").dropDuplicates(["key"]).drop("key"),
        lambda batch: {"shingles": to_list_array(shingle_sets(batch, shingle_words))},
        "shingles array<long>",
    )
    members = materialize(members.withColumn("size", F.array_size("shingles")))
    links = materialize(compute_exact_links(members, similarity.threshold))

    components = connected_components(
        links.selectExpr("node AS source", "root AS target")
    )
    representatives = (
        components.join(sets.hint("merge"), "node")
        .groupBy("component")
        .agg(F.min("key").alias("first"))
    )
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    node_representatives = components.join(
        allow_skew_split(representatives).hint("merge"), "component"
    )
    return node_representatives.join(link_counts.hint("merge"), "node").drop(
        "component"
    )


@keeps_only_result
def _candidate_groups(sets: DataFrame, similarity: Similarity) -> DataFrame:
    return connected_components(candidate_edges(sets, similarity)).toDF("node", "group")
