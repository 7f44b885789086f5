"""Match many selections against many series without materializing their cross product.

Spark partitions the series into shards of bounded size and the selections into a few groups. A
*tile* pairs one shard with one group and runs in one task: it loads the shard into arrays, streams
the selections against it and emits only the rows each needs. Spark then merges the shard results.

If every selection is scoped to a single *owner*, such as a category, each owner is sharded
separately. A selection then scans only its owner's shards, regardless of other owners' sizes.
"""

import math
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import cache, lru_cache, partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, explode, lit, pmod, sequence, struct
from pyspark.sql.types import StructType

from macroloom.operators.joins import lookup_join
from macroloom.operators.ranking import with_running_totals
from macroloom.sources.scratch import materialize_with_metric

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SERIES_PER_SHARD = 250_000
# If selections and series have this column, a selection only matches series with the same value.
OWNER_COLUMN = "_owner"

# A selection's filter criteria. The day bounds are numeric, and null without a real-time period.
_PREDICATE_COLUMNS = ["all_of", "none_of", "any_of", "first_day", "last_day"]
# An owner's first tile index, shard count and group count.
_LAYOUT_COLUMNS = ["_tiles_before", "_shards", "_groups"]
_MASK_CACHE_SIZE = 128
_ROWS_PER_BATCH = 20_000

BatchIterator = Iterator[pa.RecordBatch]


class _Shard:
    """Series indexed by ``traits``, with ``valid_from``/``valid_to`` days (null if unlisted)."""

    def __init__(self, series: pa.RecordBatch):
        self.series = series
        traits = series["traits"].flatten().dictionary_encode()
        codes = traits.indices.to_numpy()
        row_indices = pc.list_parent_indices(series["traits"]).to_numpy()[
            codes.argsort(kind="stable")
        ]
        posting_lists = np.split(row_indices, np.bincount(codes).cumsum())
        self._holders = dict(zip(traits.dictionary.to_pylist(), posting_lists))
        self._nobody = row_indices[:0]
        self._unlisted = series["valid_from"].is_null().to_numpy(zero_copy_only=False)
        self._from = series["valid_from"].fill_null(0).to_numpy()
        self._to = series["valid_to"].fill_null(0).to_numpy()
        self.has = lru_cache(_MASK_CACHE_SIZE)(
            partial(_mask, self._holders, len(series))
        )

    def members(self, selections: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Yield each selection's row indices. Consecutive identical trait filters run only once."""
        predicates = zip(*(selections[name].to_pylist() for name in _PREDICATE_COLUMNS))
        for trait_filter, group in groupby(predicates, lambda predicate: predicate[:3]):
            indices = self._with_traits(*trait_filter)
            for *_, first, last in group:
                yield (
                    indices
                    if first is None
                    else indices[self._are_valid(indices, first, last)]
                )

    def _with_traits(
        self, all_of: list, none_of: list, any_of: list | None
    ) -> np.ndarray:
        if any_of == [] or not (all_of or any_of):
            return self._nobody
        if all_of:
            indices = min(
                (self._holders.get(trait, self._nobody) for trait in all_of), key=len
            )
            for trait in all_of:
                if len(indices) and self._holders[trait] is not indices:
                    indices = indices[self.has(trait)[indices]]
            if any_of:
                indices = indices[
                    np.any([self.has(trait)[indices] for trait in any_of], axis=0)
                ]
        else:
            indices = np.flatnonzero(
                np.any([self.has(trait) for trait in any_of], axis=0)
            )
        for trait in none_of or ():
            indices = indices[~self.has(trait)[indices]]
        return indices

    def _are_valid(self, indices: np.ndarray, first: int, last: int) -> np.ndarray:
        overlaps = np.maximum(self._from[indices], first) <= np.minimum(
            self._to[indices], last
        )
        return overlaps | self._unlisted[indices]


def count_tags(
    selections: DataFrame, series: DataFrame, series_count: int
) -> DataFrame:
    """Count the matching series per shard, ``selection`` and ``tag_name`` as ``series_count``.

    Each series has distinct ``tags``, each a ``tag_scope`` and a ``tag_name``. A selection counts
    the tags in its ``tag_scope``, restricted to the ``needed`` names unless that list is null.
    """
    schema = "selection binary, tag_name string, series_count bigint"
    return _map_tiles(selections, series, series_count, _count_shard_tags, schema)


def _count_shard_tags(shard: _Shard, batches: BatchIterator) -> BatchIterator:
    tags = shard.series["tags"].flatten()
    parent_indices = pc.list_parent_indices(shard.series["tags"])
    names = tags.field("tag_name").dictionary_encode()

    @cache
    def get_codes_by_series(scope: str) -> pa.ListArray:
        in_scope = pc.equal(tags.field("tag_scope"), scope)
        offsets = (
            parent_indices.filter(in_scope)
            .to_numpy()
            .searchsorted(np.arange(len(shard.series) + 1))
        )
        return pa.ListArray.from_arrays(offsets, names.indices.filter(in_scope))

    def count_batch_tags(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
        name_filters = batch["needed"]
        codes = pc.index_in(name_filters.values, names.dictionary)
        encoded_filters = pa.ListArray.from_arrays(name_filters.offsets, codes)
        tag_filters = zip(
            batch["tag_scope"].to_pylist(),
            name_filters.is_valid().to_pylist(),
            encoded_filters,
        )
        for indices, (scope, has_name_filter, filter_codes) in zip(
            shard.members(batch), tag_filters
        ):
            tag_codes = get_codes_by_series(scope).take(indices).flatten().to_numpy()
            counts = np.bincount(tag_codes, minlength=len(names.dictionary))
            result_codes = (
                filter_codes.values.drop_null().to_numpy()
                if has_name_filter
                else np.flatnonzero(counts)
            )
            result_codes = result_codes[counts[result_codes] > 0]
            yield result_codes, counts[result_codes]

    for batch in batches:
        for selection_indices, result_codes, counts in _concat_results(
            count_batch_tags(batch)
        ):
            columns = [
                batch["selection"].take(selection_indices),
                names.dictionary.take(result_codes),
                counts,
            ]
            yield pa.record_batch(columns, ["selection", "tag_name", "series_count"])


def find_top_series(
    queries: DataFrame, series: DataFrame, series_count: int
) -> DataFrame:
    """Return each query's top ``reach`` series per shard, with the non-filter columns of both.

    Sorts by the ``order_by`` column in ``sort_order``, with nulls last and ties broken by id.
    If ``by_matches`` is set, the number of matching ``any_of`` traits is the primary sort key.
    """
    query_attributes = queries.drop(*_PREDICATE_COLUMNS, OWNER_COLUMN)
    series_attributes = series.drop("traits", "valid_from", "valid_to", OWNER_COLUMN)
    process_shard = partial(
        _find_shard_top_series, query_attributes.columns, series_attributes.columns
    )
    schema = StructType(
        [*query_attributes.schema, *series_attributes.schema]
    ).toNullable()
    return _map_tiles(queries, series, series_count, process_shard, schema)


def _find_shard_top_series(
    own: list[str], facts: list[str], shard: _Shard, batches: BatchIterator
) -> BatchIterator:
    @cache
    def get_ranks(order_by: str, descending: bool) -> np.ndarray:
        direction = "descending" if descending else "ascending"
        sort_keys = [(order_by, direction), ("series_id", "ascending")]
        return pc.sort_indices(shard.series, sort_keys).to_numpy().argsort()

    def select_top_indices(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
        queries = batch.select([*own, "any_of"]).to_pylist()
        for indices, query in zip(shard.members(batch), queries):
            limit = query["reach"]
            descending = query["sort_order"] == "desc"
            if len(indices) > limit:
                ranks = get_ranks(query["order_by"], descending)[indices]
                if query.get("by_matches"):
                    match_counts = sum(
                        shard.has(trait)[indices] for trait in query["any_of"]
                    )
                    ranks += (-match_counts if descending else match_counts) * len(
                        shard.series
                    )
                indices = indices[ranks.argpartition(limit)[:limit]]
            yield (indices,)

    for batch in batches:
        for query_indices, indices in _concat_results(select_top_indices(batch)):
            query_rows = batch.select(own).take(query_indices)
            series_rows = shard.series.select(facts).take(indices)
            yield pa.record_batch(
                [*query_rows.columns, *series_rows.columns], [*own, *facts]
            )


def _map_tiles(
    selections: DataFrame,
    series: DataFrame,
    series_count: int,
    answer: Callable[[_Shard, BatchIterator], BatchIterator],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``answer`` to each tile, replicating shards just enough to give every core a tile."""
    cores = series.sparkSession.sparkContext.defaultParallelism
    if OWNER_COLUMN in selections.columns:
        layouts, tasks = _plan_owner_layouts(selections, series, cores)
        series = lookup_join(series, layouts, [OWNER_COLUMN], "series_id")
        salted = selections.withColumn("_spread", F.hash(*_PREDICATE_COLUMNS))
        selections = lookup_join(salted, layouts, [OWNER_COLUMN], "_spread").drop(
            "_spread"
        )
        first_tile, shards, groups = map(col, _LAYOUT_COLUMNS)
    else:
        shard_count = max(1, math.ceil(series_count / SERIES_PER_SHARD))
        group_count = math.ceil(cores / shard_count)
        tasks = shard_count * group_count
        first_tile, shards, groups = map(lit, (0, shard_count, group_count))
    shard_id = pmod(F.hash("series_id"), shards)
    group_id = pmod(F.hash(*_PREDICATE_COLUMNS[:3]), groups)
    shard_tiles = sequence(
        first_tile + shard_id * groups, first_tile + (shard_id + 1) * groups - 1
    )
    group_tiles = sequence(
        first_tile + group_id, first_tile + shards * groups - 1, groups
    )

    def replicate_to_tiles(df: DataFrame, side: int, tiles: Column) -> DataFrame:
        tiled = df.withColumn("_side", lit(side)).withColumn("_tile", explode(tiles))
        return tiled.drop(OWNER_COLUMN, *_LAYOUT_COLUMNS)

    return (
        replicate_to_tiles(series, 0, shard_tiles)
        .unionByName(
            replicate_to_tiles(selections, 1, group_tiles), allowMissingColumns=True
        )
        .repartitionById(tasks, "_tile")
        .withColumn("_part", 2 * col("_tile") + col("_side"))
        .sortWithinPartitions("_part", *_PREDICATE_COLUMNS[:3])
        .mapInArrow(partial(_process_tiles, answer), schema)
    )


def _plan_owner_layouts(
    selections: DataFrame, series: DataFrame, cores: int
) -> tuple[DataFrame, int]:
    """Return ``_LAYOUT_COLUMNS`` for each queried owner that has series, and the total task count.

    An owner's shards are replicated until its tiles fill its share of the cores, which is
    proportional to its share of all selection-series pairs.
    """
    series_count = col("_held")
    selection_count = col("_asked")
    series_counts = series.groupBy(OWNER_COLUMN).agg(count("*").alias("_held"))
    selection_counts = selections.groupBy(OWNER_COLUMN).agg(
        count("*").cast("double").alias("_asked")
    )
    owners, totals = materialize_with_metric(
        series_counts.hint("merge").join(selection_counts, OWNER_COLUMN),
        struct(F.sum(series_count), F.sum(series_count * selection_count)),
    )
    total_rows, total_pairs = (total or 1 for total in totals or (0, 0))
    shards = ceil(series_count / SERIES_PER_SHARD)
    groups = ceil(series_count * selection_count / total_pairs * cores / shards)
    tile_counts = owners.withColumns(
        {"_shards": shards, "_groups": groups, "_tiles": shards * groups}
    )
    tile_offsets = with_running_totals(tile_counts, [], [OWNER_COLUMN], ["_tiles"])
    layouts = tile_offsets.select(
        OWNER_COLUMN, *(col(name).cast("int") for name in _LAYOUT_COLUMNS)
    )
    return layouts, max(cores, math.ceil(total_rows / SERIES_PER_SHARD))


def _process_tiles(
    answer: Callable[[_Shard, BatchIterator], BatchIterator], batches: BatchIterator
) -> BatchIterator:
    """Load each tile's series (even ``_part``), then evaluate its selections (next odd one)."""
    shard, expected_part = None, None
    for part, chunks in groupby(
        _split_batches_by_part(batches), lambda chunk: chunk["_part"][0].as_py()
    ):
        if part % 2 == 0:
            shard = _Shard(pa.concat_batches(list(chunks)))
            expected_part = part + 1
        elif part == expected_part:
            yield from answer(shard, chunks)


def _mask(holders: dict[str, np.ndarray], size: int, trait: str) -> np.ndarray:
    mask = np.zeros(size, bool)
    mask[holders.get(trait, [])] = True
    return mask


def _split_batches_by_part(batches: BatchIterator) -> BatchIterator:
    for batch in batches:
        offsets = np.flatnonzero(np.diff(batch["_part"].to_numpy(), prepend=-1))
        yield from (batch[start:end] for start, end in pairwise([*offsets, len(batch)]))


def _concat_results(
    results: Iterable[tuple[np.ndarray, ...]],
) -> Iterator[list[np.ndarray]]:
    """Concatenate consecutive results into batches, with the result index as the first column."""
    buffer, row_count = [], 0
    for index, columns in enumerate(results):
        buffer.append((np.full(len(columns[0]), index), *columns))
        row_count += len(columns[0])
        if row_count >= _ROWS_PER_BATCH:
            yield list(map(np.concatenate, zip(*buffer)))
            buffer, row_count = [], 0
    if row_count:
        yield list(map(np.concatenate, zip(*buffer)))
