"""Partition ordered rows into contiguous shards, minimizing the size of the largest shard."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from functools import reduce
from operator import attrgetter, or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from squadlake.llm.corpus import stored, text_as_bytes
from squadlake.llm.expressions import constant_array, bisect_last_at_most
from squadlake.llm.ordering import with_running_totals
from squadlake.operators.frames import with_group_totals

# The search reads groups in pages of at most this many bytes, which also caps the groups per page.
MAX_PAGE_BYTES = 2**18
_GROUPS_PER_PAGE = 128
_PAGES_PER_FETCH = 32
_MAX_CACHED_GROUPS = 2**20


class _PagedGroupLayout:
    """A paged view of contiguous group offsets that fetches only pages near candidate boundaries.

    ``groups`` is stored in sorted order, so a fetch reads only the row groups containing its pages.
    """

    def __init__(self, groups: DataFrame) -> None:
        self._groups = groups
        size = F.col("stop") - F.col("start")
        count, self.total, self.largest = groups.agg(
            F.count("*"), F.zeroifnull(F.max("stop")), F.zeroifnull(F.max(size))
        ).first()
        self._width = min(
            MAX_PAGE_BYTES, _GROUPS_PER_PAGE * (self.total // max(count, 1) + 1)
        )
        self._pages: dict[int, list[Row]] = {}

    def _fetch(self, pages: set[int]) -> None:
        if sum(map(len, self._pages.values())) > _MAX_CACHED_GROUPS:
            self._pages.clear()
        page_bounds = {
            page: (page * self._width, (page + 1) * self._width) for page in pages
        }
        overlaps = (
            (F.col("stop") > low) & (F.col("start") < high)
            for low, high in page_bounds.values()
        )
        fetched_groups = sorted(self._groups.filter(reduce(or_, overlaps)).collect())
        for page, (low, high) in page_bounds.items():
            self._pages[page] = [
                group
                for group in fetched_groups
                if group.stop > low and group.start < high
            ]

    def group_at(self, position: int, stride: int) -> Row:
        """Return the group containing ``position``, prefetching pages every ``stride`` bytes."""
        if position // self._width not in self._pages:
            prefetch_offsets = (
                position + step * stride for step in range(_PAGES_PER_FETCH)
            )
            pages = {
                offset // self._width
                for offset in prefetch_offsets
                if 0 <= offset < self.total
            }
            self._fetch(pages - set(self._pages))
        page = self._pages[position // self._width]
        return page[bisect_right(page, position, key=attrgetter("start")) - 1]

    def cuts_around(self, position: int, stride: int) -> tuple[int, int]:
        """Return the nearest group boundaries at or before, and at or after, ``position``."""
        if not 0 < position < self.total:
            return (0, 0) if position <= 0 else (self.total, self.total)
        group = self.group_at(position, stride)
        return group.start, group.start if group.start == position else group.stop


def _find_min_capacity(layout: _PagedGroupLayout, num_shards: int) -> int:
    """Binary search for the smallest shard capacity at which greedy packing fits every group."""

    def is_feasible(capacity: int) -> bool:
        offset = 0
        for _ in range(num_shards):
            offset, _ = layout.cuts_around(offset + capacity, capacity)
        return offset == layout.total

    avg_size = -(-layout.total // num_shards)
    capacities = range(max(avg_size, layout.largest), avg_size + layout.largest + 1)
    return capacities[bisect_left(capacities, True, key=is_feasible)]


def _compute_shard_starts(
    layout: _PagedGroupLayout, num_shards: int, capacity: int
) -> list[int]:
    """Return shard start offsets that respect ``capacity``, balancing sizes where possible."""
    earliest = [layout.total]
    for _ in range(num_shards - 1):
        earliest.append(layout.cuts_around(earliest[-1] - capacity, -capacity)[1])
    starts = [0]
    for remaining in range(num_shards - 1, 0, -1):
        target_size = -(-(layout.total - starts[-1]) // (remaining + 1))
        target = starts[-1] + target_size
        before, after = layout.cuts_around(target, target_size)
        nearest = (
            before
            if before > starts[-1] and target - before <= after - target
            else after
        )
        latest, _ = layout.cuts_around(starts[-1] + capacity, target_size)
        starts.append(min(max(nearest, earliest[remaining]), latest))
    return [start for start in starts if start < layout.total]


def _with_group_offsets(
    rows: DataFrame, size: Column, group: Column, order: Column
) -> DataFrame:
    """Sort rows and add running totals. Each group's last row also gets the group's start offsets."""
    numbered = stored(
        rows.select(
            F.struct("*").alias("row"),
            F.greatest(size.cast("long"), F.lit(1)).alias("size"),
            group.alias("group"),
            order.alias("order"),
            F.monotonically_increasing_id().alias("serial"),
        ).selectExpr("row", "size", "group", "struct(order, serial) AS place")
    )
    grouped = with_group_totals(
        numbered,
        ["group"],
        first=F.min("place.order"),
        last=F.max("place"),
        group_size=F.sum("size"),
        group_rows=F.count("*"),
    ).selectExpr(
        "struct(first, group, place) AS key",
        "place = last AS closes_group",
        *("row", "size", "group_size", "group_rows"),
    )
    return stored(
        with_running_totals(stored(grouped), "key", "size").selectExpr(
            *("row", "rank", "stop"),
            "IF(closes_group, stop - group_size, NULL) AS start",
            "IF(closes_group, rank + 1 - group_rows, NULL) AS rows_before",
        )
    )


def assign_shards(
    rows: DataFrame, num_shards: int, size: Column, group: Column, order: Column
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` within that shard, both zero-based and consecutive.

    Rows with the same ``group``, including null, stay together. Groups are sorted by their minimum
    ``order``, then by ``group``, and each shard gets a contiguous range of them. The largest shard
    is as small as possible: the capacity is found by binary search, packing greedily at each step.

    Sizes that are null or below 1 count as 1. Null orders sort first, and tied rows get adjacent
    slots. Only trailing shards can be empty, when the groups run out. Input columns named
    ``shard`` or ``slot`` are overwritten. Large groups are ranked across multiple tasks.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    offsets_df = _with_group_offsets(rows, size, group, order)
    layout = _PagedGroupLayout(
        offsets_df.select("start", "stop", "rows_before").filter("start IS NOT NULL")
    )
    capacity = _find_min_capacity(layout, num_shards)
    starts = _compute_shard_starts(layout, num_shards, capacity)
    rows_before = [layout.group_at(start, capacity).rows_before for start in starts]
    shard = bisect_last_at_most(
        constant_array(starts, "long"), len(starts), F.col("stop") - 1
    )
    slot = F.col("rank") - constant_array(rows_before, "long")[F.col("shard")]
    output_row = F.col("row").withField("shard", F.col("shard")).withField("slot", slot)
    return (
        offsets_df.withColumn("shard", shard)
        .select(output_row.alias("row"))
        .select("row.*")
    )


def shard_documents(docs: DataFrame, num_shards: int) -> DataFrame:
    """Return each document's ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    The size is the text's byte length (0 if null) plus one for a separator. Identical texts share a
    shard and are positioned by their minimum ID. Texts are read once, one at a time, and never
    shuffled.
    """
    doc_stats = docs.select("doc_id", text_as_bytes().alias("bytes")).select(
        "doc_id",
        (F.length("bytes").cast("long") + 1).alias("size"),
        F.crc32("bytes").alias("text_crc32"),
        F.unhex(F.sha2("bytes", 256)).alias("digest"),
    )
    sharded = assign_shards(
        doc_stats, num_shards, F.col("size"), F.col("digest"), F.col("doc_id")
    )
    return sharded.drop("digest")
