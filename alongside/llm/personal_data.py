"""Pseudonymise personal data (PII) with keyed surrogates, using only built-in Spark functions.

Replacement is format-preserving: an address becomes another address, a card number a valid card number, and a
female name another female name in the same script. Each entity maps to one surrogate across the corpus regardless
of spelling, which preserves references between mentions. Surrogates never collide with each other or with real
values in the corpus. The exception is known given names, which are non-identifying and are permuted among themselves.

Surrogates are generated once per distinct entity, so that cost does not depend on how often an entity occurs.
"""

from __future__ import annotations

import functools
import itertools
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alongside.llm import entities, surrogates
from alongside.llm.documents import to_keyed_rows, row_key, text_or_empty
from alongside.llm.names import SCRIPTS, Script
from alongside.sources.scratch import keeps_only_result, materialize


def replace_personal_data(
    docs: DataFrame,
    key: str,
    scripts: Sequence[Script] = SCRIPTS,
    report: str | None = None,
) -> DataFrame:
    """Replace names and `entities.PATTERNS` matches in `text` with surrogates, preserving all rows and columns.

    Null texts, texts without PII and numbers rejected by `entities.classify_mention` are left unchanged. The
    result is deterministic for a given corpus and key. Anyone with access to the query plan can recompute the
    surrogates, so event logs are as sensitive as the key. `report` names a column to add or overwrite with the
    (kind, surrogate) of each replacement in order; original values are never included in the output.
    """
    if not key:
        raise ValueError("the key must not be empty")
    text = F.col("row.text").cast("string")
    edits = F.col("edits")
    segments = F.split(text, entities.mention_pattern(F.col("names")))
    rewritten_text = F.array_join(
        F.zip_with(
            segments,
            edits["surrogate"],
            lambda segment, surrogate: F.concat_ws("", segment, surrogate),
        ),
        "",
    )
    row = F.col("row").withField(
        "text", F.when(edits.isNull(), text).otherwise(rewritten_text)
    )
    if report:
        replacements = F.filter(edits, lambda edit: edit["kind"].isNotNull())
        row = row.withField(
            report,
            F.coalesce(
                F.transform(replacements, lambda edit: edit.dropFields("place")),
                F.array(),
            ),
        )
    # The edits scale with the corpus, so use a sort-merge join instead of broadcasting them.
    docs_with_edits = to_keyed_rows(docs).join(
        _build_edits(docs, key, scripts).hint("merge"), "key", "left"
    )
    return docs_with_edits.select(F.inline(F.array(row)))


def assign_surrogates(
    mentions: DataFrame, key: str, scripts: Sequence[Script] = SCRIPTS
) -> DataFrame:
    """Return a collision-free (kind, identity, surrogate) mapping for each distinct (kind, identity) in `mentions`.

    A candidate is generated for each entity and rejected if it matches a real value, is already assigned, or was
    also generated for an identity that sorts earlier. The few rejected entities are retried with new candidates.
    """
    kind = F.col("kind")
    identity = F.col("identity")
    attempt = F.col("attempt")
    given_name_map = F.from_json(
        F.lit(json.dumps(surrogates.build_given_name_mapping(key, scripts))),
        "map<string, string>",
    )
    seed = surrogates.keyed_digest(key, F.concat_ws(" ", kind, attempt, identity))
    candidate = surrogates.generate_surrogate(
        kind, identity, F.col("seed"), attempt, scripts
    )

    distinct_entities = materialize(
        mentions.select(
            kind,
            identity,
            F.try_element_at(given_name_map, identity).alias("surrogate"),
        ).distinct()
    )
    assigned_batches = [distinct_entities.filter("surrogate IS NOT NULL")]
    pending = distinct_entities.filter("surrogate IS NULL")
    for attempt_number in itertools.count():
        assignments = functools.reduce(DataFrame.unionByName, assigned_batches)
        if pending.isEmpty():
            return assignments
        reserved_values = distinct_entities.select(
            kind, identity.alias("surrogate")
        ).unionByName(assignments.drop("identity"))
        candidates = (
            pending.withColumn("attempt", F.lit(attempt_number))
            .withColumn("seed", seed)
            .withColumn("surrogate", candidate)
        )
        ranked_candidates = materialize(
            candidates.select("kind", "surrogate", "identity")
            .unionByName(reserved_values, allowMissingColumns=True)
            .groupBy("kind", "surrogate")
            .agg(
                F.sort_array(F.collect_list(identity)).alias("rivals"),
                F.every(identity.isNotNull()).alias("free"),
            )
            .select(
                "kind",
                "surrogate",
                "free",
                F.posexplode("rivals").alias("rank", "identity"),
            )
        )
        assigned_batches.append(
            ranked_candidates.filter("free AND rank = 0").select(
                distinct_entities.columns
            )
        )
        pending = ranked_candidates.filter("NOT free OR rank > 0")


@keeps_only_result
def _build_edits(docs: DataFrame, key: str, scripts: Sequence[Script]) -> DataFrame:
    """Return (key, names, edits) for each text with mentions, where `edits` lists each match's replacement in order."""
    mention, kind = F.col("mention"), F.col("kind")
    texts = docs.select(row_key().alias("key"), text_or_empty().alias("text"))
    texts = texts.withColumn(
        "names", entities.extract_name_words(F.col("text"), scripts)
    )
    mentions = materialize(
        texts.select(
            "key",
            F.posexplode(
                entities.extract_mentions(F.col("text"), F.col("names"))
            ).alias("place", "mention"),
        )
        .withColumn("kind", entities.classify_mention(mention))
        .withColumn("identity", entities.normalize_mention(mention, kind))
    )
    assignments = assign_surrogates(mentions.filter(kind.isNotNull()), key, scripts)
    replacement = F.coalesce(
        surrogates.format_like_mention(
            mention, kind, F.col("identity"), F.col("surrogate")
        ),
        mention,
    )
    return (
        mentions.join(assignments, ["kind", "identity"], "left")
        .groupBy("key")
        .agg(
            F.collect_set(F.when(kind == "name", mention)).alias("names"),
            F.sort_array(
                F.collect_set(F.struct("place", "kind", replacement.alias("surrogate")))
            ).alias("edits"),
        )
    )
