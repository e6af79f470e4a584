"""Mix corpus sources according to target weights, preserving the proportions within each shard.

The mix consists of fixed-size blocks of words, allocated to sources with the Sainte-Laguë apportionment
method: block k (zero-based) of a source has the quotient target / (2k + 1), and the highest quotients are
selected. Shards are filled in that order, so every shard gets an integer quota of each source and the first n
shards form a proportional allocation for every n. A source's blocks are built from its documents in a seeded
random order, starting a new epoch when the source is exhausted.

A source whose target is smaller than one block might be allocated none. Such sources skip apportionment: each gets
its target rounded to the nearest word, packed into shared blocks at the end. The last block may be partial.

Only the word count reads the text. Ranks and offsets use range-partitioned prefix sums, so neither the number
of sources nor their size is limited by what fits in one task. Uses only built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alongside.llm.documents import row_key, text_or_empty
from alongside.llm.ordering import with_row_index, with_prefix_sum
from alongside.sources.scratch import keeps_only_result, materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
QUOTIENTS_PER_ROW = 256


@dataclass(frozen=True)
class MixingConfig:
    #: The size of the mix, as a multiple of the size of the corpus.
    budget: float = 1.0
    #: Maximum number of passes over a source.
    max_epochs: int = 3
    block_words: int = 1024
    #: The block size is reduced if the mix would have fewer blocks, since a source can miss its target by one block.
    min_blocks: int = 20_000
    shard_blocks: int = 4096
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.budget < 0
            or min(
                self.max_epochs, self.block_words, self.min_blocks, self.shard_blocks
            )
            < 1
        ):
            raise ValueError(
                "the budget must not be negative, and all counts must be positive"
            )


@dataclass(frozen=True)
class MixPlan:
    #: One row per input row: doc_id, text_hash, source, size, source_size, target (per source) and taken (words sampled).
    documents: DataFrame
    #: Columns: shard, source, blocks. Blocks shared by small sources appear only in `pieces`.
    quotas: DataFrame
    #: Output layout: shard, slot, position (within the block), doc_id, text_hash, first_word and n_words.
    pieces: DataFrame


def mix_sources(
    docs: DataFrame, weights: DataFrame, mixing: MixingConfig = MixingConfig()
) -> MixPlan:
    """Build a mixing plan for `docs` from the (source, weight) rows of `weights`. `docs` needs a `source` column.

    The budget is split across sources by weight. Each target is capped at `max_epochs` times the source size, and
    the excess is redistributed to the other sources. Null is treated as a regular source. Sources without a
    positive weight are not sampled, and a source with multiple weights uses the largest. Null text counts as zero
    words, and duplicate rows count as separate documents. Quotient ties are broken by source sort order, so the
    result is deterministic.
    """
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    doc_sizes = materialize(
        docs.select(row_key().alias("key"), _source_key(), word_count.alias("size"))
    )
    sources = _compute_targets(doc_sizes, weights, mixing)
    total_words = (
        sources.agg(F.sum(F.col("target").cast("decimal(38, 6)"))).first()[0] or 0
    )
    block_words = max(
        1, min(mixing.block_words, round(total_words) // mixing.min_blocks)
    )
    is_small = (F.col("target") >= 1) & (F.col("target") < block_words)
    small_sources = sources.filter(is_small).select(
        "origin", F.round("target").cast("long").alias("reach")
    )
    small_source_words = small_sources.agg(F.sum("reach")).first()[0] or 0
    n_blocks = max(0, round((round(total_words) - small_source_words) / block_words))
    allocations = _apportion(
        sources.filter(~is_small), n_blocks, block_words, mixing.shard_blocks
    )
    quotas = allocations.groupBy("shard", "origin.source").agg(
        F.count("*").alias("blocks")
    )

    doc_offsets = _with_source_offsets(doc_sizes, sources, mixing.seed)
    word_quotas = materialize(
        allocations.groupBy("origin").agg(
            (F.count("*") * block_words).alias("reach"), F.lit(0).alias("shift")
        )
    )
    # Allocations and documents scale with the corpus, so use sort-merge joins instead of broadcasting them.
    pieces = _split_into_pieces(
        doc_offsets, word_quotas, block_words, mixing.max_epochs
    ).join(allocations.hint("merge"), ["origin", "block"])
    if small_source_words:
        small_quotas = materialize(
            with_prefix_sum(
                small_sources,
                [F.desc("reach"), "origin.source"],
                F.col("reach"),
                "shift",
            )
        )
        small_pieces = _split_into_pieces(
            doc_offsets, small_quotas, block_words, mixing.max_epochs
        )
        block_index_expr = f"(block + {allocations.count()})"
        shard_slot_exprs = (
            f"{block_index_expr} div {mixing.shard_blocks} AS shard",
            f"{block_index_expr} % {mixing.shard_blocks} AS slot",
        )
        pieces = pieces.unionByName(small_pieces.selectExpr("*", *shard_slot_exprs))
    sampled_counts = pieces.groupBy("row").agg(F.sum("n_words").alias("taken"))
    documents = doc_offsets.join(sampled_counts.hint("merge"), "row", "left").fillna(
        {"taken": 0}
    )
    return MixPlan(
        documents.select(
            "key.*", "origin.source", "size", "source_size", "target", "taken"
        ),
        quotas,
        pieces.select("shard", "slot", "position", "key.*", "first_word", "n_words"),
    )


def build_mixed_corpus(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Apply a mixing plan to `docs`, returning one row per document per sampled epoch and dropping unsampled documents.

    The output has the input columns, with `epoch` (zero-based) and `n_words` added or overwritten. The document
    that exhausts a source's quota is truncated after its last sampled word.
    """
    size = F.col("size")
    remaining_words = F.col("taken") - F.col("epoch") * F.col("size")
    text = F.col("row.text")
    sampled_counts = plan.documents.groupBy(
        F.struct("doc_id", "text_hash").alias("key"), _source_key(), size
    )
    sampled_counts = materialize(
        sampled_counts.agg(F.sum("taken").alias("taken")).filter("taken > 0")
    )
    truncated_text = F.array_join(
        F.slice(F.split(text, r"(?<=\S)(?=\s)"), 1, remaining_words.cast("int")), ""
    )
    row = F.col("row").withField(
        "text", F.when(remaining_words < size, truncated_text).otherwise(text)
    )
    return (
        docs.select(row_key().alias("key"), _source_key(), F.struct("*").alias("row"))
        .join(sampled_counts.hint("merge"), ["key", "origin"])
        .dropDuplicates(["key", "origin"])
        .withColumn("epoch", F.expr("explode(sequence(0, (taken - 1) div size))"))
        .select(
            F.inline(
                F.array(
                    row.withField("epoch", F.col("epoch")).withField(
                        "n_words", F.least(remaining_words, size)
                    )
                )
            )
        )
    )


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return (source, weight) rows, assigning `cycle` round-robin to the sources in code point order, nulls last."""
    sources = materialize(docs.select("source").distinct())
    indexed_sources = with_row_index(sources, [F.asc_nulls_last("source")], "position")
    weight = F.lit([float(value) for value in cycle])[
        (F.col("position") % len(cycle)).cast("int")
    ]
    return indexed_sources.select("source", weight.alias("weight"))


def _source_key() -> Column:
    """Wrap `source` in a struct to get a null-safe join key."""
    return F.struct("source").alias("origin")


@keeps_only_result
def _compute_targets(
    sized: DataFrame, weights: DataFrame, mixing: MixingConfig
) -> DataFrame:
    """Compute (origin, source_size, cap, target), raising the words per unit weight until no new source is capped."""
    weights = (
        weights.filter("weight > 0 AND NOT isnan(weight)")
        .groupBy(_source_key())
        .agg(F.max("weight").alias("weight"))
    )
    sources = materialize(
        sized.groupBy("origin")
        .agg(
            F.sum("size").alias("source_size"),
            (F.sum("size") * mixing.max_epochs).alias("cap"),
        )
        .join(weights, "origin", "left")
        .withColumn("weight", F.coalesce(F.col("weight").cast("double"), F.lit(0.0)))
    )
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = F.col("weight") * words_per_weight >= F.col("cap")
        corpus_words, n_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, F.col("cap")).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight").cast("decimal(38, 18)"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target",
                F.least(
                    F.col("weight") * words_per_weight, F.col("cap").cast("double")
                ),
            )
        words_per_weight = (mixing.budget * corpus_words - capped_words) / float(
            uncapped_weight
        )
        prev_n_capped = n_capped


@keeps_only_result
def _apportion(
    sources: DataFrame, blocks: int, block_words: int, shard_blocks: int
) -> DataFrame:
    """Allocate `blocks` blocks to sources by highest quotient, returning (origin, block, shard, slot) rows."""
    # The rounding error is at most half a block per source, which bounds the number of candidate quotients.
    slack_factor = 1 + sources.count() / max(blocks, 1)
    n_candidates = F.least(
        F.ceil(F.col("cap") / block_words),
        F.ceil(F.col("target") * slack_factor / block_words) + 1,
    )
    quotients = (
        sources.filter("target > 0")
        .select("origin", "target", n_candidates.alias("bids"))
        .selectExpr(
            "*", f"explode(sequence(0L, bids - 1, {QUOTIENTS_PER_ROW**2})) AS region"
        )
        .selectExpr(
            "*",
            f"explode(sequence(0L, least(bids - region - 1, {QUOTIENTS_PER_ROW - 1}))) AS lane",
        )
        .repartition("origin", "region", "lane")
        .selectExpr("*", f"least(region + {QUOTIENTS_PER_ROW**2}, bids) - 1 AS last")
        .selectExpr(
            "origin",
            "target",
            f"explode(sequence(region + lane, last, {QUOTIENTS_PER_ROW})) AS block",
        )
        .selectExpr("origin", "block", "target / (2 * block + 1) AS quotient")
    )
    ranked = with_row_index(
        quotients,
        [F.desc("quotient"), F.asc_nulls_last("origin.source"), "block"],
        "seat",
    )
    allocations = ranked.filter(F.col("seat") < blocks)
    return allocations.selectExpr(
        "origin",
        "block",
        f"seat div {shard_blocks} AS shard",
        f"seat % {shard_blocks} AS slot",
    )


@keeps_only_result
def _with_source_offsets(sized: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Add each document's source size and target, a `row` ID, and its word `offset` in the source's seeded order."""
    with_sort_key = sized.withColumn("draw", F.xxhash64("key", F.lit(seed)))
    doc_offsets = with_prefix_sum(
        with_sort_key, ["origin.source", "draw", "key"], F.col("size"), "before"
    )
    sources = materialize(
        with_prefix_sum(
            sources, ["origin.source"], F.col("source_size"), "source_start"
        )
    )
    return doc_offsets.join(sources, "origin").select(
        F.monotonically_increasing_id().alias("row"),
        *("key", "origin", "size", "source_size", "target"),
        (F.col("before") - F.col("source_start")).alias("offset"),
    )


def _split_into_pieces(
    doc_offsets: DataFrame, word_quotas: DataFrame, block_words: int, max_epochs: int
) -> DataFrame:
    """Split documents at block boundaries, taking each source's first `reach` words and placing them at offset `shift`."""
    block_start = F.col("block") * block_words
    piece_start = F.greatest("start", block_start)
    return (
        doc_offsets.join(word_quotas, "origin")
        .withColumn("epoch", F.explode(F.lit(list(range(max_epochs)))))
        .withColumn("start", F.expr("shift + epoch * source_size + offset"))
        .withColumn("stop", F.expr("least(start + size, shift + reach)"))
        .filter("start < stop")
        .selectExpr(
            "*",
            f"explode(sequence(start div {block_words}, (stop - 1) div {block_words})) AS block",
        )
        .withColumn("position", piece_start - block_start)
        .withColumn("first_word", piece_start - F.col("start"))
        .withColumn("n_words", F.least("stop", block_start + block_words) - piece_start)
    )
