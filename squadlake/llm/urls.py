"""Classify URLs as allowed or blocked by rules, falling back to boosted trees on lexical features.

Features, rules and the trained trees are all column expressions, so classification takes a single
pass with no Python UDFs. The URLs are shuffled only to join the statistics of rare suffixes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadlake.functions.documents import let
from squadlake.llm.corpus import stored
from squadlake.llm.url_suffixes import RATE_COLUMNS, SuffixRates, compute_suffix_rates

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Rule(NamedTuple):
    """A verdict for the URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def _parse_urls(df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``extra_cols``, ``url`` and its parsed ``host``, ``path`` and ``query``."""
    url, pattern = (
        F.coalesce(F.col("url"), F.lit("")),
        r"://([^/?#]*)([^?#]*)\??([^#]*)",
    )
    host, path, query = (F.regexp_extract(url, pattern, group) for group in (1, 2, 3))
    host = F.translate(host, _UPPER, _UPPER.lower())
    return df.select(
        *extra_cols,
        url.alias("url"),
        host.alias("host"),
        path.alias("path"),
        query.alias("query"),
    )


def _entropy(text: Column) -> Column:
    """Compute Shannon entropy in bits per character from run lengths of the sorted characters."""

    def entropy_from_runs(run_ends: Column, length: Column) -> Column:
        probabilities = F.transform(
            run_ends,
            lambda end, i: (end - F.zeroifnull(F.get(run_ends, i - 1))) / length,
        )
        return F.aggregate(
            probabilities, F.lit(0.0), lambda acc, p: acc - p * F.log2(p)
        )

    def entropy_from_sorted(chars: Column) -> Column:
        run_ends = F.filter(
            F.sequence(F.lit(1), F.size(chars)),
            lambda i: ~chars[i - 1].eqNullSafe(F.get(chars, i)),
        )
        return let(run_ends, lambda ends: entropy_from_runs(ends, F.size(chars)))

    return let(F.sort_array(F.split(text, "")), entropy_from_sorted)


def _lexical_features() -> dict[str, Column]:
    def count_matches(col_name: str, pattern: str) -> Column:
        return F.regexp_count(col_name, F.lit(pattern))

    def digit_ratio(col_name: str) -> Column:
        return count_matches(col_name, "[0-9]") / F.greatest(
            F.length(col_name), F.lit(1)
        )

    return {
        "length": F.length("url"),
        "host_length": F.length("host"),
        "query_length": F.length("query"),
        "depth": count_matches("path", "[^/]+"),
        "host_depth": count_matches("host", "[^.]+"),
        "host_hyphens": count_matches("host", "-"),
        "digit_ratio": digit_ratio("url"),
        "host_digit_ratio": digit_ratio("host"),
        "entropy": _entropy(F.col("url")),
        "host_entropy": _entropy(F.col("host")),
        "parameters": count_matches("query", "[^&;]+"),
    }


def _build_features() -> Column:
    features = _lexical_features() | {name: F.col(name) for name in RATE_COLUMNS}
    return F.struct(
        *(value.cast("double").alias(name) for name, value in features.items())
    )


def _tree_to_sql(node, feature_names: Sequence[str], weight: float) -> str:
    """Convert the MLlib regression subtree rooted at ``node`` to a SQL expression."""
    if not node.numDescendants():
        return f"{weight * node.prediction()!r}D"
    split = node.split()
    left, right = (
        _tree_to_sql(child, feature_names, weight)
        for child in (node.leftChild(), node.rightChild())
    )
    return f"IF(features.{feature_names[split.featureIndex()]} <= {split.threshold()!r}D, {left}, {right})"


@dataclass(frozen=True)
class UrlModel:
    """Suffix statistics, and trees as SQL expressions that sum to the log-odds of blocking."""

    suffix_rates: SuffixRates
    trees: Sequence[str]

    def with_score(self, parsed: DataFrame) -> DataFrame:
        """Add ``features`` and the probability ``block_score`` (the base rate if no trees)."""
        logit = F.aggregate(
            F.array(*map(F.expr, self.trees)), F.lit(0.0), lambda acc, x: acc + x
        )
        score = (
            1 / (1 + F.exp(-logit)) if self.trees else F.lit(self.suffix_rates.overall)
        )
        features_df = self.suffix_rates.added_to(parsed).withColumn(
            "features", _build_features()
        )
        return features_df.withColumn("block_score", score)


def train_url_model(
    labelled_df: DataFrame,
    max_labelled: int = 100_000,
    num_trees: int = 16,
    max_depth: int = 3,
) -> UrlModel:
    """Fit gradient-boosted trees to rows of ``url`` and ``blocked``.

    Suffix statistics use all rows. The trees train on at most ``max_labelled`` URLs, sampled by
    hash. Rows with a null are ignored. Duplicate URLs are labelled by majority vote, with ties
    counted as blocked. The model has no trees unless both classes are present.
    """
    deduped_df = stored(
        labelled_df.select("url", F.col("blocked").cast("int"))
        .dropna()
        .groupBy("url")
        .agg((F.avg("blocked") >= 0.5).cast("double").alias("label"))
    )
    suffix_rates = compute_suffix_rates(_parse_urls(deduped_df, "label"))
    sample_df = _parse_urls(
        deduped_df.orderBy(F.xxhash64("url")).limit(max_labelled), "label"
    )
    train_df = stored(
        suffix_rates.added_to(sample_df, out_of_fold=True)
        .select(_build_features().alias("features"), "label")
        .select("features.*", "label")
    )
    if train_df.select("label").distinct().count() < 2:
        return UrlModel(suffix_rates, [])
    feature_names = train_df.columns[:-1]
    classifier = GBTClassifier(
        maxIter=num_trees,
        maxDepth=max_depth,
        stepSize=0.3,
        minInstancesPerNode=3,
        seed=1,
    )
    gbt_model = classifier.fit(
        VectorAssembler(inputCols=feature_names, outputCol="features").transform(
            train_df
        )
    )
    # MLlib's margin is half the log-odds.
    weighted_trees = zip(gbt_model.trees, gbt_model.treeWeights)
    tree_exprs = [
        _tree_to_sql(tree._java_obj.rootNode(), feature_names, 2 * weight)
        for tree, weight in weighted_trees
    ]
    return UrlModel(suffix_rates, tree_exprs)


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule; ties go to the first."""

    def match_rule(rule: Rule) -> Column:
        host_matches = F.concat(F.lit("."), "host").endswith(f".{rule.host}")
        name = F.lit(rule.host + rule.path)
        verdict = F.lit(rule.verdict)
        result = F.struct(name.alias("name"), verdict.alias("verdict"))
        return F.when(host_matches & F.col("path").startswith(rule.path), result)

    matches = map(
        match_rule, sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    )
    return F.coalesce(*matches, F.lit(None).cast("struct<name string, verdict string>"))


def generate_seed_labels(
    pages_df: DataFrame, rules: Sequence[Rule], abuse_words: Sequence[str]
) -> DataFrame:
    """Generate heuristic labels for an unlabelled crawl, as ``url`` and ``blocked`` columns.

    A URL is labelled as blocked if a rule blocks it or a word of its host is in ``abuse_words``.
    All other URLs serve as negative examples.
    """
    has_abuse_word = F.arrays_overlap(
        F.split("host", "[^a-z]+"), F.lit(list(abuse_words))
    )
    blocked_by_rule = _match_longest_rule(rules)["verdict"].eqNullSafe("block")
    return _parse_urls(pages_df).select(
        "url", (has_abuse_word | blocked_by_rule).alias("blocked")
    )


def classify_urls(
    pages_df: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` per row.

    The host follows the first ``://``, with ASCII letters lowercased. A null URL, or one without
    ``://``, has an empty host and path and is still scored. The longest matching rule sets the
    verdict. If none matches, it is ``block`` for scores above ``threshold`` and ``allow`` otherwise.
    """
    model_verdict = F.when(F.col("block_score") > threshold, "block").otherwise("allow")
    return (
        model.with_score(_parse_urls(pages_df, "page_id"))
        .withColumn("fitting", _match_longest_rule(rules))
        .select(
            *("page_id", "host", "path"),
            F.col("fitting.name").alias("rule"),
            F.coalesce("fitting.verdict", model_verdict).alias("verdict"),
            "block_score",
        )
    )
