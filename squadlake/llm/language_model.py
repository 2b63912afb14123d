"""Score texts with an n-gram model whose counts are stored in a log-frequency Bloom filter.

N-gram counts are pre-aggregated per block of texts to avoid skew: even a phrase that makes up a
third of the corpus is shuffled only once per block.

A filter of all n-grams grows with the corpus and is too large to broadcast, so it has two tiers.
N-grams above a relative frequency threshold, which bounds their number, go into a broadcast filter
that is probed map-side. The rest go into per-shard filters. Each block sends its first-tier misses
to the shards as lookup requests, one n-gram order at a time to limit disk usage.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from squadlake.filesystem import StoragePath
from squadlake.llm.arrays import to_list_array, find_run_starts, unpacked
from squadlake.llm.corpus import stored, text_as_utf8
from squadlake.llm.log_bloom import LogFrequencyCode
from squadlake.llm.ngrams import (
    TokenBlock,
    pack_by_shard,
    split_ngram_keys,
    get_shard_ids,
)
from squadlake.llm.workers import rebatch_by_size, ship_package_to_executors
from squadlake.operators.frames import union_by_name
from squadlake.session import checkpointed_with_totals

BLOCK_BYTES = 4 * 2**20

# Bytes of text per shard for a single n-gram order, which yields a few million n-grams.
SHARD_BYTES = 16 * 2**20

# Upper bound on the number of n-grams that can reach the broadcast filter's count threshold.
MAX_BROADCAST_GRAMS = 2**22

_MAX_PARTITIONS = 2**17
_QUESTIONS_PER_TASK = 2**23
_PROBE_BATCH_SIZE = 2**16

_COUNTS_SCHEMA = (
    "shard long, words binary, word_counts binary, grams binary, gram_counts binary"
)
_SHARDS_SCHEMA = """shard long, words binary, word_counts binary, filter binary, tokens long,
    frequent binary, frequent_levels binary"""
_PACKED_BLOCK_SCHEMA = "words binary, lengths binary, picks binary"
_LOOKUP_REQUEST_SCHEMA = "shard long, words binary, grams binary, block long"
_LOOKUP_RESPONSE_SCHEMA = "block long, shard long, word_counts binary, levels binary"
_SCORES_SCHEMA = "n_tokens long, n_known long, base_score double, score double"

# A saved model is a shard table plus a settings file, written last to mark the save as complete.
_SHARDS_FOLDER = "shards"
_SETTINGS_FILE = "model.json"
_SAVED_TOTALS = ("shards", "texts", "tokens", "vocabulary")


@dataclass(frozen=True)
class Smoothing:
    """Settings for Witten-Bell-style interpolation of n-gram orders up to ``order``.

    For a context seen c times, the next lower order is weighted as ``strength * c ** growth``
    observations. This approximates the number of distinct successors, which follows Heaps' law.
    """

    order: int = 3
    strength: float = 8.0
    growth: float = 0.75

    def __post_init__(self) -> None:
        if self.order < 1 or self.strength <= 0:
            raise ValueError(
                "a model needs an order of at least 1 and a positive strength"
            )


@dataclass(frozen=True)
class _FrequentNgramFilter:
    """The broadcast filter of frequent n-grams. Levels are stored as offsets above ``floor``."""

    code: LogFrequencyCode
    floor: int
    bits: np.ndarray

    @classmethod
    def of(
        cls, shards: DataFrame, code: LogFrequencyCode, floor: int
    ) -> _FrequentNgramFilter:
        # Use twice the bits, since a false positive here makes a rare n-gram look frequent.
        code = replace(code, bits_per_event=2 * code.bits_per_event)
        keys, levels = shards["frequent", "frequent_levels"].toArrow().columns
        level_offsets = unpacked(levels, np.uint8)[0] - floor
        return cls(code, floor, code.fill(unpacked(keys, np.uint64)[0], level_offsets))

    def levels(self, grams: np.ndarray) -> np.ndarray:
        """Return the level of each n-gram, or 0 if it must be looked up in its shard."""
        level_offsets = self.code.probe(self.bits, grams)
        return np.where(level_offsets > 0, level_offsets + self.floor, 0)


@dataclass(frozen=True)
class _Scorer:
    """The model state that a task needs for scoring, apart from the shard table."""

    code: LogFrequencyCode
    smoothing: Smoothing
    first_tier: Broadcast[_FrequentNgramFilter]
    shards: int
    texts: int
    tokens: int
    vocabulary: int

    def _probabilities(self, block: TokenBlock, responses: pa.Table) -> np.ndarray:
        def lookup_counts(n: int) -> np.ndarray:
            grams, inverse = np.unique(block.grams(n, self.shards), return_inverse=True)
            levels = self.first_tier.value.levels(grams)
            levels[levels == 0] = _get_response_column(responses, n, "levels", np.uint8)
            return self.code.count_of(levels)[inverse]

        counts = np.minimum(lookup_counts(1), self.tokens)
        probs = (counts + 1) / (self.tokens + self.vocabulary + 1)
        for n in range(2, self.smoothing.order + 1):
            # Cap each count by its prefix and suffix counts, which corrects most false positives.
            context_counts = block.before(counts, self.texts)
            counts = np.minimum(lookup_counts(n), np.minimum(context_counts, counts))
            weight = (
                self.smoothing.strength
                * np.maximum(context_counts, 1) ** self.smoothing.growth
            )
            probs = (counts + weight * probs) / (context_counts + weight)
        return probs

    def questions(
        self, n: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each packed block's per-shard requests: its rare n-grams, and words if n = 1."""
        for row in (
            batch.slice(idx, 1) for batch in batches for idx in range(len(batch))
        ):
            block = TokenBlock.unpacked(row)
            words = block.words if n == 1 else block.words[:0]
            grams = np.sort(block.grams(n, self.shards))
            grams = grams[find_run_starts(grams)]
            rare_grams = grams[self.first_tier.value.levels(grams) == 0]
            requests = pack_by_shard(
                words=(get_shard_ids(words, self.shards), words),
                grams=split_ngram_keys(rare_grams),
            )
            yield requests.append_column(
                "block", pa.repeat(row["block"][0], len(requests))
            )

    def scores(self, row: pa.Table, responses: pa.Table) -> pa.Table:
        """Score the texts of one packed block, given the responses to all its lookup requests."""
        block = TokenBlock.unpacked(row)
        word_counts = _get_response_column(responses, 1, "word_counts", np.int64)
        unigram_log_probs = np.log10(
            (word_counts + 1) / (self.tokens + self.vocabulary + 1)
        )
        return pa.table(
            {
                "doc_id": row["ids"].combine_chunks().flatten(),
                "n_tokens": block.lengths,
                "n_known": block.per_text(np.minimum(word_counts, 1)[block.picks]),
                "base_score": block.per_text(unigram_log_probs[block.picks]),
                "score": block.per_text(
                    np.log10(self._probabilities(block, responses))
                ),
            }
        )


def _get_response_column(
    responses: pa.Table, n: int, name: str, kind: type
) -> np.ndarray:
    """Unpack one column of a block's responses for n-gram order ``n``, in request order."""
    return unpacked(responses.filter(pc.field("n") == n).sort_by("shard")[name], kind)[
        0
    ]


def _iter_token_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[tuple[pa.Array, TokenBlock]]:
    for batch in rebatch_by_size(batches, "text", block_bytes):
        yield batch["doc_id"], TokenBlock.of(batch["text"])


def _count_blocks(
    order: int, shards: int, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, block in _iter_token_blocks(batches, block_bytes):
        grams = np.concatenate([block.grams(n, shards) for n in range(1, order + 1)])
        grams, counts = np.unique(grams, return_counts=True)
        word_shards, (gram_shards, keys) = get_shard_ids(
            block.words, shards
        ), split_ngram_keys(grams)
        yield pack_by_shard(
            words=(word_shards, block.words),
            word_counts=(word_shards, np.bincount(block.picks).astype(np.uint32)),
            grams=(gram_shards, keys),
            gram_counts=(gram_shards, counts.astype(np.uint32)),
        )


def _sum_counts_by_key(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    starts = find_run_starts(keys[order])
    return keys[order[starts]], np.add.reduceat(counts[order], starts, dtype=np.int64)


def _build_shard(code: LogFrequencyCode, floor: int, pieces: pa.Table) -> pa.Table:
    def merge_counts(
        key_col: str, kind: type, count_col: str
    ) -> tuple[np.ndarray, np.ndarray]:
        return _sum_counts_by_key(
            unpacked(pieces[key_col], kind)[0],
            unpacked(pieces[count_col], np.uint32)[0],
        )

    words, word_counts = merge_counts("words", np.uint64, "word_counts")
    keys, counts = merge_counts("grams", np.uint32, "gram_counts")
    levels = code.level_of(counts)
    is_rare = levels <= floor
    shard_prefix = np.uint64(pieces["shard"][0].as_py() << 32)
    return pa.table(
        {
            "shard": pieces["shard"][:1],
            "words": [words.tobytes()],
            "word_counts": [word_counts.tobytes()],
            "filter": [code.fill(keys[is_rare], levels[is_rare]).tobytes()],
            "tokens": [int(word_counts.sum())],
            "frequent": [(shard_prefix | keys[~is_rare]).tobytes()],
            "frequent_levels": [levels[~is_rare].tobytes()],
        }
    )


def _pack_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for ids, block in _iter_token_blocks(batches, block_bytes):
        row = {
            "ids": to_list_array(ids, np.array([len(ids)])),
            "tokens": [len(block.picks)],
        }
        yield pa.record_batch(
            row | {name: [value] for name, value in block.packed().items()}
        )


def _lookup_in_shard(
    code: LogFrequencyCode, requests: pa.Table, shard: pa.Table
) -> pa.Table:
    """Serve a shard's lookup requests. A shard with no training data has no row, so all miss."""
    vocab = unpacked(shard["words"], np.uint64)[0]
    bits = unpacked(shard["filter"], np.uint8)[0]
    words, word_offsets = unpacked(requests["words"], np.uint64)
    indices = vocab.searchsorted(words)
    is_known = np.append(vocab, np.uint64(0))[indices] == words
    counts = (
        np.append(unpacked(shard["word_counts"], np.int64)[0], 0)[indices] * is_known
    )
    keys, key_offsets = unpacked(requests["grams"], np.uint32)
    key_batches = np.array_split(keys, len(keys) // _PROBE_BATCH_SIZE + 1)
    levels = np.concatenate([code.probe(bits, batch) for batch in key_batches])

    def pack_by_request(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return pa.array(
            [values[start:end].tobytes() for start, end in zip(offsets, offsets[1:])],
            pa.binary(),
        )

    return pa.table(
        {
            "block": requests["block"],
            "shard": requests["shard"],
            "word_counts": pack_by_request(counts, word_offsets),
            "levels": pack_by_request(levels, key_offsets),
        }
    )


def _repartition_and_group(rows: DataFrame, groups: int, *keys: str) -> GroupedData:
    """Repartition and group by ``keys``, using about one partition per group."""
    return rows.repartition(max(min(groups, _MAX_PARTITIONS), 1), *keys).groupBy(*keys)


def _texts(docs: DataFrame) -> DataFrame:
    ship_package_to_executors(docs.sparkSession)
    return docs.select("doc_id", text_as_utf8().alias("text"))


@dataclass(frozen=True)
class LanguageModel:
    """A trained n-gram model. ``shards`` is its materialised shard table."""

    shards: DataFrame
    _scorer: _Scorer

    @property
    def tokens(self) -> int:
        """The number of training tokens, including end-of-text tokens."""
        return self._scorer.tokens

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

        ``score`` is the smoothed log10 probability of the text and its end-of-text token, based on
        the filter's quantised counts. ``base_score`` is a unigram baseline using exact counts with
        add-one smoothing. ``n_known`` is the number of tokens that were seen in training.

        A null or empty text has only the end-of-text token. Rows are scored independently,
        regardless of id, and no other columns are read. A task needs about 40 times the size of
        its longest text in memory.
        """
        texts, scorer = _texts(docs), self._scorer
        id_type = texts.schema["doc_id"].dataType.simpleString()
        packed = texts.mapInArrow(
            partial(_pack_blocks, BLOCK_BYTES),
            f"ids array<{id_type}>, tokens long, {_PACKED_BLOCK_SCHEMA}",
        )
        blocks, totals = checkpointed_with_totals(
            packed.withColumn("block", F.monotonically_increasing_id()),
            stored,
            blocks=F.count("*"),
            tokens=F.zeroifnull(F.sum("tokens")),
        )
        orders = range(1, scorer.smoothing.order + 1)
        responses = union_by_name(
            self._answers(blocks, totals["tokens"], n) for n in orders
        )
        blocks, responses = (
            _repartition_and_group(df, totals["blocks"], "block")
            for df in (blocks, responses)
        )
        return blocks.cogroup(responses).applyInArrow(
            lambda row, block_responses: scorer.scores(row, block_responses),
            f"doc_id {id_type}, {_SCORES_SCHEMA}",
        )

    def save(self, folder: str) -> None:
        """Save the model for :meth:`load`. ``folder`` must be new and shared by all executors."""
        scorer = self._scorer
        settings = {
            "code": asdict(scorer.code),
            "smoothing": asdict(scorer.smoothing),
            "floor": scorer.first_tier.value.floor,
            "totals": {name: getattr(scorer, name) for name in _SAVED_TOTALS},
        }
        self.shards.write.parquet(f"{folder}/{_SHARDS_FOLDER}")
        settings_file = StoragePath(
            self.shards.sparkSession, f"{folder}/{_SETTINGS_FILE}"
        )
        settings_file.create(json.dumps(settings, indent=2))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LanguageModel:
        """Load a saved model. It produces the same scores without needing the training texts.

        Raises ``FileNotFoundError`` if no :meth:`save` to ``folder`` has completed.
        """
        if not (
            settings_file := StoragePath(spark, f"{folder}/{_SETTINGS_FILE}")
        ).exists():
            raise FileNotFoundError(f"{folder} holds no finished language model")
        settings = json.loads(settings_file.read())
        code = LogFrequencyCode(**settings["code"])
        smoothing = Smoothing(**settings["smoothing"])
        shards = spark.read.schema(_SHARDS_SCHEMA).parquet(f"{folder}/{_SHARDS_FOLDER}")
        first_tier = spark.sparkContext.broadcast(
            _FrequentNgramFilter.of(shards, code, settings["floor"])
        )
        return cls(shards, _Scorer(code, smoothing, first_tier, **settings["totals"]))

    def _answers(self, blocks: DataFrame, tokens: int, n: int) -> DataFrame:
        """Look up the n-gram levels for each block and shard, plus the word counts if n = 1."""
        code = self._scorer.code
        num_shards = self._scorer.shards
        # Salt the requests and replicate the shards: a corpus much larger than the training set
        # sends each shard more requests than one task can hold.
        num_salts = tokens // (num_shards * _QUESTIONS_PER_TASK) + 1
        requests = blocks.drop("ids").mapInArrow(
            partial(self._scorer.questions, n), _LOOKUP_REQUEST_SCHEMA
        )
        cleared_columns = dict.fromkeys(
            () if n == 1 else ("words", "word_counts"), F.lit(b"")
        )
        requests, shards = (
            _repartition_and_group(
                df.withColumn("copy", salt), num_shards * num_salts, "shard", "copy"
            )
            for df, salt in (
                (requests, F.pmod(F.xxhash64("block"), num_salts)),
                (
                    self.shards.withColumns(cleared_columns),
                    F.expr(f"explode(sequence(0L, {num_salts - 1}))"),
                ),
            )
        )
        responses = requests.cogroup(shards).applyInArrow(
            lambda shard_requests, shard: _lookup_in_shard(code, shard_requests, shard),
            _LOOKUP_RESPONSE_SCHEMA,
        )
        return stored(responses).withColumn("n", F.lit(n))


def train_language_model(
    docs: DataFrame,
    smoothing: Smoothing = Smoothing(),
    code: LogFrequencyCode = LogFrequencyCode(),
) -> LanguageModel:
    """Train a model on every n-gram of every full text. The filter grows with the corpus.

    Texts are split on ASCII whitespace, A-Z is lowercased, and each text gets an end-of-text token.
    Null texts are treated as empty, and duplicate rows are counted each time. A model trained on
    no rows gives every text a score of 0.
    """
    texts = _texts(docs)
    num_texts, total_bytes = texts.agg(
        F.count("*"), F.sum(F.octet_length("text") + 1)
    ).first()
    num_shards = max(math.ceil((total_bytes or 0) * smoothing.order / SHARD_BYTES), 1)
    # Each word takes at least two bytes with its separator, and each text adds one end token.
    max_grams = smoothing.order * ((total_bytes or 0) // 2 + num_texts)
    floor = int(code.level_of(np.array(max_grams // MAX_BROADCAST_GRAMS)))
    partial_counts = texts.mapInArrow(
        partial(_count_blocks, smoothing.order, num_shards, BLOCK_BYTES), _COUNTS_SCHEMA
    )
    shards, totals = checkpointed_with_totals(
        _repartition_and_group(partial_counts, num_shards, "shard").applyInArrow(
            lambda pieces: _build_shard(code, floor, pieces), _SHARDS_SCHEMA
        ),
        stored,
        tokens=F.expr("zeroifnull(sum(tokens))"),
        vocabulary=F.expr("zeroifnull(sum(length(words) DIV 8))"),
    )
    first_tier = docs.sparkSession.sparkContext.broadcast(
        _FrequentNgramFilter.of(shards, code, floor)
    )
    return LanguageModel(
        shards, _Scorer(code, smoothing, first_tier, num_shards, num_texts, **totals)
    )
