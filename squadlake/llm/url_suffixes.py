"""Block rates per URL suffix (target encoding), computed over all labelled URLs.

A few suffixes, such as ``com``, cover most of a crawl, while the number of domains grows with the
crawl. Common suffixes therefore use a broadcast join, and only rare ones need a shuffle join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadlake.llm.corpus import stored

RATE_COLUMNS = ("top_level_rate", "domain_rate", "subdomain_rate", "extension_rate")

# A suffix is common if at least 1 in N labelled URLs has it, so each suffix type has at most N.
MAX_COMMON_SUFFIXES = 2**14

# Pseudo-count used to smooth each suffix's block rate toward the overall rate.
_SMOOTHING = 2

_NUM_FOLDS = 4


def _fold_id() -> Column:
    return F.pmod(F.hash("url"), _NUM_FOLDS)


def _suffix_keys() -> list[Column]:
    """Return hashed join keys for the host's last 1, 2 and 3 labels and the path's file extension."""
    extension = F.lower(F.regexp_extract("path", r"\.([0-9A-Za-z]{1,8})\z", 1))
    suffixes = [
        *(F.substring_index("host", ".", -num_labels) for num_labels in (1, 2, 3)),
        extension,
    ]
    return [
        F.xxhash64(F.lit(name), suffix) for name, suffix in zip(RATE_COLUMNS, suffixes)
    ]


@dataclass(frozen=True)
class SuffixRates:
    """Lookup tables from ``suffix`` to ``rates``: each out-of-fold rate, then the all-folds rate."""

    common: DataFrame
    rare: DataFrame | None
    overall: float

    def added_to(self, urls: DataFrame, out_of_fold: bool = False) -> DataFrame:
        """Add :data:`RATE_COLUMNS` to a DataFrame with ``url``, ``host`` and ``path`` columns.

        Unseen suffixes default to the overall rate. Set ``out_of_fold`` for training examples to
        prevent target leakage, since each example's rates would otherwise include its own label.
        """
        rate = F.col("rates")[_fold_id() if out_of_fold else _NUM_FOLDS]
        salt = F.xxhash64(*urls.columns)
        for name, key in zip(RATE_COLUMNS, _suffix_keys()):
            urls = urls.join(F.broadcast(self.common), key == F.col("suffix"), "left")
            urls = urls.withColumn(name, rate).drop("suffix", "rates")
            if self.rare is not None:
                # Salt the join key of rows that already have a rate to avoid skew on common suffixes.
                join_key = F.when(F.col(name).isNull(), key).otherwise(salt)
                urls = urls.join(self.rare, join_key == F.col("suffix"), "left")
                urls = urls.withColumn(name, F.coalesce(name, rate)).drop(
                    "suffix", "rates"
                )
        return urls.fillna(self.overall, list(RATE_COLUMNS))


def compute_suffix_rates(labelled_urls: DataFrame) -> SuffixRates:
    """Compute suffix block rates from ``url``, ``host``, ``path`` and ``label`` (1 = blocked)."""
    num_urls, overall_rate = labelled_urls.agg(
        F.count("*"), F.zeroifnull(F.avg("label"))
    ).first()

    def compute_out_of_fold_rate(fold: int) -> Column:
        label = F.when(F.col("fold") != fold, F.col("label"))
        return (F.zeroifnull(F.sum(label)) + _SMOOTHING * overall_rate) / (
            F.count(label) + _SMOOTHING
        )

    suffix_stats = stored(
        labelled_urls.select(
            "label", _fold_id().alias("fold"), F.array(*_suffix_keys()).alias("keys")
        )
        .select("label", "fold", F.explode("keys").alias("suffix"))
        .groupBy("suffix")
        .agg(
            F.array(*map(compute_out_of_fold_rate, range(_NUM_FOLDS + 1))).alias(
                "rates"
            ),
            (F.count("*") * MAX_COMMON_SUFFIXES >= num_urls).alias("common"),
        )
    )
    common, rare = (
        suffix_stats.filter(predicate).drop("common")
        for predicate in ("common", "NOT common")
    )
    return SuffixRates(common, None if rare.isEmpty() else rare, overall_rate)
