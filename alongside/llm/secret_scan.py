"""Detect credentials in text: a high-recall regex extracts candidates and a random forest filters false positives.

Checksums, identifiers, long words and placeholders can resemble keys. The classifier distinguishes them by length,
character class transitions, dictionary coverage, file path and surrounding words. It is trained on labelled
findings with Spark ML and then compiled to a SQL expression, so scanning uses only built-in Spark functions
and the model can be stored as a plain string.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alongside.llm.documents import row_key, text_or_empty
from alongside.sources.scratch import materialize, scratch_scope

# Documented credential formats of common providers.
SECRET_PATTERNS = {
    "private_key": r"-----BEGIN ",
    "aws_access_key": r"(?:AKIA|ASIA)[0-9A-Z]{16}$",
    "github_token": r"(?:gh[pousr]|github_pat)_\w{30}",
    "gitlab_token": r"glpat-[\w-]{20}",
    "slack_token": r"xox[abprs]-[\w-]{10}",
    "stripe_key": r"[rs]k_live_\w{16}",
    "google_api_key": r"AIza[\w-]{35}$",
    "json_web_token": r"eyJ[\w-]+\.[\w-]+\.",
}
# Keywords found near credentials, near harmless random strings, and near or in placeholders, respectively.
SECRET_WORDS = "api access auth bearer credential key pass private pwd secret token"
HARMLESS_WORDS = "base64 build checksum commit digest etag hash integrity md5 request revision sha trace uuid version"
PLACEHOLDER_WORDS = "change dummy example fake insert placeholder redacted replace sample todo xxxx your"
# Path substrings that indicate files with dummy values and files with real configuration, respectively.
SAMPLE_PATHS = "doc example fixture lock mock readme sample spec test"
SETTINGS_PATHS = "conf credential deploy env ini properties secret setting yaml yml"
# Words common in identifiers and prose.
DICTIONARY = (
    "abstract account action address admin and application buffer cache class client code config connection "
    "content context control count create data default delete environment error event factory false field file "
    "for format function get group handler header here http index input instance item length list load local "
    "manage max message method model name none not null number object option output page path process "
    "provider read required resource response result server service session set size source state status store "
    "string system table test text the time tion true type undefined update user value view with word write "
    f"{SECRET_WORDS} {HARMLESS_WORDS} {PLACEHOLDER_WORDS}"
)
CONTEXT_CHARACTERS = 40

_ASSIGNMENT_PREFIX = r"(?:=>?+|:)[ \t]{0,32}+[\"']?"
# Matches a private key's header lines and body. Line breaks may be escaped when the key is inside a quoted string.
_KEY_BODY = r"(?:(?:\s|\\[rn]){1,8}[A-Z][\w-]{1,20}: [^\n\\]*+){0,4}[\w+/=\s\\]*+"
_CANDIDATE_PATTERN = "|".join(
    [
        rf"-----BEGIN [A-Z ]{{0,20}}PRIVATE KEY(?: BLOCK)?-----{_KEY_BODY}(?:-----END [A-Z ]{{1,40}}-----)?",
        r":[^\s:@/\"']{6,}+(?=@[\w-]++\.\w)",
        rf"{_ASSIGNMENT_PREFIX}(?!//|\w++://|-----BEGIN)[^\s\"',;&]{{6,}}+",
        r"(?<![\w+/-])(?=[\w+/-][\w+/.-]{19})(?![A-Za-z][a-z]*+\.?(?![\w+/.-]))[\w+/.-]*[\w+/-]={0,2}",
    ]
)


@dataclass(frozen=True)
class RandomForestConfig:
    #: Maximum number of findings in the seeded training sample.
    max_rows: int = 100_000
    trees: int = 25
    depth: int = 8
    seed: int = 0


def find_candidates(docs: DataFrame, path_col: str | None = None) -> DataFrame:
    """Extract candidate credentials: private keys, assigned values, passwords in URLs and long tokens.

    Returns one row per candidate for each distinct (doc_id, text, path), where `path_col` is the file path column.
    Columns: doc_id, text_hash, path, start (zero-based code point offset), value, and the same-line context `before`
    and `after` it. Null texts have no candidates, and a null path is treated as empty. The output contains
    plaintext secrets.
    """
    text = F.col("text")
    match = F.col("match")
    segments = F.col("gaps")
    match_index = F.col("place")
    file_path = (
        F.coalesce(F.col(path_col).cast("string"), F.lit("")) if path_col else F.lit("")
    )
    prefix = F.regexp_extract(match, f"^{_ASSIGNMENT_PREFIX}", 0)
    context_length = F.lit(CONTEXT_CHARACTERS)
    running_window = Window.partitionBy("key", "path").orderBy("place")
    return (
        docs.select(
            row_key().alias("key"),
            file_path.alias("path"),
            text_or_empty().alias("text"),
        )
        .withColumn("matches", F.regexp_extract_all(text, F.lit(_CANDIDATE_PATTERN), 0))
        .withColumn(
            "gaps", F.when(F.size("matches") > 0, F.split(text, _CANDIDATE_PATTERN))
        )
        .select(
            "key",
            "path",
            "gaps",
            F.posexplode(F.when(segments.isNotNull(), F.col("matches"))).alias(
                "place", "match"
            ),
        )
        .select(
            *("key", "path", "place"),
            (F.length(segments[match_index]) + F.length(match)).alias("advance"),
            F.substr(match, F.length(prefix) + 1).alias("value"),
            F.concat(
                F.substring_index(
                    F.right(segments[match_index], context_length), "\n", -1
                ),
                prefix,
            ).alias("before"),
            F.substring_index(
                F.left(segments[match_index + 1], context_length), "\n", 1
            ).alias("after"),
        )
        .distinct()
        .withColumn("start", F.sum("advance").over(running_window) - F.length("value"))
        .select("key.*", "path", "start", "value", "before", "after")
    )


def train_secret_filter(
    findings: DataFrame, config: RandomForestConfig = RandomForestConfig()
) -> str:
    """Train a random forest on `find_candidates` rows with a boolean `is_secret` label and return it as a SQL expression.

    Rows with a null label are ignored. If either class is missing, the returned model accepts every candidate.
    """
    featurized = _with_features(findings.filter("is_secret IS NOT NULL").fillna(""))
    sort_key = F.xxhash64("value", "before", "after", "path", F.lit(config.seed)).alias(
        "draw"
    )
    feature_names = list(_features())
    with scratch_scope(findings.sparkSession):
        examples = materialize(
            featurized.select(
                *feature_names, F.col("is_secret").cast("int").alias("label"), sort_key
            )
        )
        # A single sorted partition makes the random forest's internal sampling deterministic.
        sample = materialize(
            examples.orderBy("draw", "label").limit(config.max_rows)
        ).coalesce(1)
        if sample.select("label").distinct().count() < 2:
            return "1D"
        classifier = RandomForestClassifier(
            numTrees=config.trees, maxDepth=config.depth, seed=config.seed
        )
        model = classifier.fit(
            VectorAssembler(inputCols=feature_names, outputCol="features").transform(
                sample
            )
        )
    tree_exprs = [
        _tree_to_sql(iter(tree.toDebugString.splitlines()[1:]), feature_names)
        for tree in model.trees
    ]
    return f"({' + '.join(tree_exprs)}) / {len(tree_exprs)}"


def scan_secrets(
    docs: DataFrame, model_sql: str, path_col: str | None = None, min_score: float = 0.5
) -> DataFrame:
    """Return the `find_candidates` matches whose score (the fraction of trees voting secret) is at least `min_score`.

    Columns: doc_id, text_hash, start, length, kind (a key of `SECRET_PATTERNS`, or 'generic'), score and hint (the
    first tenth of the value, up to four characters). Documents without findings are omitted.
    """
    value = F.col("value")
    kind = F.coalesce(
        *(
            F.when(value.rlike(f"^{pattern}"), name)
            for name, pattern in SECRET_PATTERNS.items()
        ),
        F.lit("generic"),
    )
    # The explode blocks predicate pushdown, which would inline the feature expressions into every tree node.
    scored = _with_features(find_candidates(docs, path_col)).withColumn(
        "score", F.explode(F.array(F.expr(model_sql)))
    )
    return scored.filter(F.col("score") >= min_score).select(
        *("doc_id", "text_hash", "start"),
        F.length(value).alias("length"),
        kind.alias("kind"),
        "score",
        F.left(value, F.least(F.floor(F.length(value) / 10), F.lit(4))).alias("hint"),
    )


def _with_features(candidates: DataFrame) -> DataFrame:
    return candidates.withColumns(
        {name: value.cast("double") for name, value in _features().items()}
    )


def _features() -> dict[str, Column]:
    value = F.col("value")
    before = F.lower("before")
    after = F.lower("after")
    path = F.lower("path")
    length = F.greatest(F.length(value), F.lit(1))
    preceding_word = F.regexp_extract(before, r"([\w-]+)\W*$", 1)
    placeholder_pattern = rf"\b(?:{_regex_alternation(PLACEHOLDER_WORDS)})\b(?!\.\w)"

    def match_ratio(pattern: str, text: Column = value) -> Column:
        return 1 - F.length(F.regexp_replace(text, pattern, "")) / length

    return {
        "characters": length,
        "transitions": F.regexp_count(value, F.lit(r"[a-z]+|[A-Z]+|\d+|[^a-zA-Z\d]+"))
        / length,
        "variety": F.size(F.array_distinct(F.split(value, "")))
        / F.least(length, F.lit(16)),
        "digit_share": match_ratio(r"\d+"),
        "capital_share": match_ratio("[A-Z]+"),
        "symbol_share": match_ratio(r"[^a-zA-Z\d]+"),
        "dictionary_share": match_ratio(_regex_alternation(DICTIONARY), F.lower(value)),
        "has_known_format": value.rlike(f"^(?:{'|'.join(SECRET_PATTERNS.values())})"),
        "has_brackets": value.rlike(r"[(\[{<]"),
        "is_placeholder": F.lower(value).rlike(_regex_alternation(PLACEHOLDER_WORDS)),
        "is_assigned": before.rlike(f"{_ASSIGNMENT_PREFIX}$"),
        "follows_secret_word": preceding_word.rlike(_regex_alternation(SECRET_WORDS)),
        "follows_harmless_word": preceding_word.rlike(
            _regex_alternation(HARMLESS_WORDS)
        ),
        "near_secret_word": before.rlike(_regex_alternation(SECRET_WORDS)),
        "near_placeholder_word": F.concat_ws(" ", before, after).rlike(
            placeholder_pattern
        ),
        "precedes_host": after.startswith("@"),
        "in_sample_file": path.rlike(_regex_alternation(SAMPLE_PATHS)),
        "in_settings_file": path.rlike(_regex_alternation(SETTINGS_PATHS)),
    }


def _regex_alternation(words: str) -> str:
    return "|".join(sorted(words.split(), key=len, reverse=True))


def _tree_to_sql(lines: Iterator[str], feature_names: Sequence[str]) -> str:
    """Convert a tree's `toDebugString` lines to SQL. A node is either 'If', subtree, 'Else', subtree or a 'Predict' leaf."""
    line = next(lines).strip()
    if line.startswith("Predict: "):
        return f"{line.removeprefix('Predict: ')}D"
    feature_index, threshold = re.fullmatch(
        r"If \(feature (\d+) <= (\S+)\)", line
    ).groups()
    left_sql = _tree_to_sql(lines, feature_names)
    _ = next(lines)
    right_sql = _tree_to_sql(lines, feature_names)
    return f"if({feature_names[int(feature_index)]} <= {threshold}D, {left_sql}, {right_sql})"
