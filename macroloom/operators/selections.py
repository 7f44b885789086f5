"""Batch filtering of series by selection, and tag counts over the matches.

A *trait* is a series attribute that requests can filter on, such as a tag, a category or a title
word. Series are numbered, and each trait and tag is indexed as a bitmap over those numbers.
Evaluating a selection takes a few bitmap ANDs and ORs, and counting a tag takes one more AND.

This evaluates every selection against every block, so large batches use ``tiles`` instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_max,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    explode_outer,
    flatten,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    nvl2,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zip_with,
)

from macroloom.functions.core import string_array
from macroloom.operators import bitmaps, tiles
from macroloom.operators.joins import FAN_OUT_ROWS, lookup_join, salted_join
from macroloom.operators.serving import hash_key
from macroloom.operators.sizing import get_shuffle_partitions, estimate_tasks_for_rows
from macroloom.operators.tag_periods import period_to_day_numbers
from macroloom.operators.vintages import PERIOD_COLUMNS, is_valid_in_period, validity
from macroloom.sources.scratch import (
    materialize,
    materialize_with_metric,
    materialize_and_check_broadcast,
)

# The columns that `with_selection` adds.
SELECTION_COLUMNS = ("selection", "all_of", "none_of", "any_of", *PERIOD_COLUMNS)

# Candidate thresholds, in series per block, at which a tag is treated as frequent in that block.
_LEVELS = (1, 4, 16, 64, 256, 1024)
# Maximum product of selections and tag rows for which tags are counted with bitmap joins.
_MOST_PAIRS_JOINED = 20_000_000


def trait(kind: Column | str, value: Column) -> Column:
    """Encode a trait as ``kind=value``, or null if either part is null."""
    return concat(lit(kind), lit("="), value.cast("string"))


def traits(kind: str, values: Column | str) -> Column:
    """Encode each value in an array as a trait of the given kind."""
    return transform(values, lambda value: trait(kind, value))


def extract_traits(rows: DataFrame, *columns: str) -> DataFrame:
    """Unpivot ``columns`` into ``series_id`` and ``trait`` rows, using the column name as the kind."""
    trait_array = array(*(trait(name, col(name)) for name in columns))
    return rows.select("series_id", explode(trait_array).alias("trait"))


def with_selection(
    requests: DataFrame, *extra_key_cols: str, **trait_filters: Column
) -> DataFrame:
    """Add selection columns that filter series by ``all_of``, ``none_of`` and ``any_of`` traits.

    ``all_of`` or ``any_of`` is required. The ``selection`` key also covers the request's real-time
    period, if present, and ``extra_key_cols``.
    """
    defaults = {
        "all_of": string_array([]),
        "none_of": string_array([]),
        "any_of": lit(None).cast("array<string>"),
        **{
            name: lit(None).cast("date")
            for name in PERIOD_COLUMNS
            if name not in requests.columns
        },
    }
    overrides = {
        name: sort_array(array_compact(values))
        for name, values in trait_filters.items()
    }
    with_filters = requests.withColumns(defaults | overrides)
    return with_filters.withColumn(
        "selection", hash_key(*SELECTION_COLUMNS[1:], *extra_key_cols)
    )


class _BitmapIndex:
    """Bitmap index over series: ``numbers`` maps series to integers, ``sets`` has each key's bitmaps.

    Numbers are contiguous within a partition and are materialized to keep them stable. With a
    catalog, ``numbers`` includes ``validity``, and series with equal validity get adjacent numbers.
    """

    def __init__(
        self, members: DataFrame, key: Sequence[str], catalog: DataFrame | None
    ):
        series = members.select("series_id").distinct()
        if catalog is not None:
            series_validity = catalog.select("series_id", validity())
            series = series.join(
                series_validity, "series_id", "left"
            ).sortWithinPartitions("validity")
        self.numbers, can_broadcast = materialize_and_check_broadcast(
            series.withColumn("number", monotonically_increasing_id())
        )
        if can_broadcast:
            numbered = members.join(broadcast(self.numbers), "series_id")
        else:
            with_salt_key = members.withColumn("spread", xxhash64(*key))
            numbered = salted_join(with_salt_key, self.numbers, ["series_id"], "spread")
        self.sets, self._is_small = materialize_and_check_broadcast(
            bitmaps.to_bitmaps(numbered, key)
        )

    def join(
        self, selections: DataFrame, bitmap_rows: DataFrame, on: Sequence[str]
    ) -> DataFrame:
        """Join selections to a subset of ``sets``, broadcasting it if the full index is small enough."""
        if self._is_small:
            return selections.join(broadcast(bitmap_rows), list(on))
        return salted_join(
            selections, bitmap_rows, on, "selection", per_salt=FAN_OUT_ROWS
        )


class Matches:
    """The series in ``series_traits`` that match each query's selection.

    If a ``catalog`` is given, series listed in it must also be valid in the selection's real-time period.
    """

    def __init__(
        self,
        queries: DataFrame,
        series_traits: DataFrame,
        catalog: DataFrame | None = None,
    ):
        self._questions, self._catalog = queries, catalog
        requested_traits = queries.select(
            explode(_referenced_traits()).alias("trait")
        ).distinct()
        self._traits = lookup_join(
            series_traits, requested_traits, ["trait"], spread_by="series_id"
        )

    def series(
        self, attributes: DataFrame, paged: bool = False, owner: str | None = None
    ) -> DataFrame:
        """Inner-join each query to the ``attributes`` rows of its matching series.

        If ``paged``, queries have a sort order and a ``reach`` (see ``tiles.find_top_series``), and
        series that cannot appear on their pages may be pruned. If every query requires exactly one
        trait of kind ``owner``, it is evaluated only against the series with that trait.
        """
        if paged:
            query_cols = self._questions.drop(*SELECTION_COLUMNS).columns
            queries = self._questions.select(*query_cols, *_tile_selection_columns())
            series, series_count = self._with_traits(attributes)
            if owner is not None:
                queries = queries.withColumn(
                    tiles.OWNER_COLUMN, get(_filter_traits_by_kind(owner, "all_of"), 0)
                )
                series = _explode_by_owner(series, owner)
            return tiles.find_top_series(queries, series, series_count)
        index = _BitmapIndex(self._traits, ["trait"], self._catalog)
        members = bitmaps.explode_bitmaps(self._selected(index), "selection")
        series_lookup = index.numbers.select("series_id", "number").join(
            attributes, "series_id"
        )
        enriched = lookup_join(
            members, series_lookup, ["number"], spread_by="selection"
        ).drop("number")
        queries = self._questions.drop(*SELECTION_COLUMNS[1:])
        return lookup_join(enriched, queries, ["selection"], spread_by="series_id")

    def tag_counts(
        self,
        series_tags: DataFrame,
        on: Sequence[str] = (),
        needed: DataFrame | None = None,
    ) -> DataFrame:
        """Count the matching series per ``selection`` and ``tag_name`` as ``series_count``.

        Only tag rows that match the selection on the ``on`` columns are counted. For some selections,
        ``needed`` may list, in a column of the same name, the only tags whose counts are required.
        """
        tags = series_tags.select("series_id", *on, "tag_name")
        selections = self._questions.select(*SELECTION_COLUMNS, *on).distinct()
        selection_count = selections.count()
        tag_row_count, tag_cardinality = tags.agg(
            count("*"), approx_count_distinct("tag_name")
        ).first()
        if selection_count * tag_row_count <= _MOST_PAIRS_JOINED:
            return self._joined_counts(tags, on)
        if needed is None:
            selections = selections.withColumn(
                "needed", lit(None).cast("array<string>")
            )
        else:
            selections = selections.join(needed, "selection", "left")
        tag_scope = (to_json(struct(*on)) if on else lit("")).alias("tag_scope")
        tag_set = collect_set(struct(tag_scope, "tag_name")).alias("tags")
        tags_by_series = (
            tags.dropna(subset="tag_name").groupBy("series_id").agg(tag_set)
        )
        tile_selections = selections.select(
            "selection", *_tile_selection_columns(), tag_scope, "needed"
        )
        spark = tags.sparkSession
        num_partitions = estimate_tasks_for_rows(
            spark, selection_count * tag_cardinality
        ) or get_shuffle_partitions(spark)
        return (
            tiles.count_tags(tile_selections, *self._with_traits(tags_by_series))
            .repartition(num_partitions, "selection", "tag_name")
            .groupBy("selection", "tag_name")
            .agg(F.sum("series_count").alias("series_count"))
        )

    def _with_traits(self, attributes: DataFrame) -> tuple[DataFrame, int]:
        """Return the series with a requested trait in the ``tiles`` input schema, and the row count."""
        traits_by_series = self._traits.groupBy("series_id").agg(
            collect_set("trait").alias("traits")
        )
        series = attributes.join(traits_by_series, "series_id")
        validity_days = [lit(None).cast("bigint")] * 2
        if self._catalog is not None:
            validity_period = col("validity")
            series = series.join(
                self._catalog.select("series_id", validity()), "series_id", "left"
            )
            validity_days = [
                when(validity_period.isNotNull(), day)
                for day in period_to_day_numbers(validity_period)
            ]
        with_validity = series.withColumns(
            dict(zip(("valid_from", "valid_to"), validity_days))
        ).drop("validity")
        materialized, row_count = materialize_with_metric(with_validity, count("*"))
        return materialized, row_count or 0

    def _joined_counts(self, tags: DataFrame, on: Sequence[str]) -> DataFrame:
        """Compute ``tag_counts`` using bitmap joins.

        In each block, a selection is joined to the bitmaps of tags frequent enough for an expected
        overlap of about one series or more, regardless of the actual overlap. Rarer tags would
        mostly have no overlap, so they are looked up from the selection's series instead. In both
        cases, nearly every joined row contributes to the result.
        """
        traits_and_tags = self._traits.unionByName(tags, allowMissingColumns=True)
        index = _BitmapIndex(traits_and_tags, ["trait", *on, "tag_name"], self._catalog)
        size = col("size")
        level = col("level")
        levels = lit(list(_LEVELS))
        selection_level = array_max(
            F.filter(levels, lambda threshold: threshold * size <= bitmaps.BLOCK_SIZE)
        )
        selection_bitmaps = (
            self._selected(index, *on).withColumn("level", selection_level).drop("size")
        )
        tag_bitmaps = index.sets.dropna(subset="tag_name").withColumn(
            "level", explode(levels)
        )
        join_key = [*on, "level"]
        frequent_tags = tag_bitmaps.where(size >= level).select(
            *join_key, "block", "tag_name", col("bitmap").alias("tagged")
        )
        frequent_tag_counts = (
            index.join(selection_bitmaps, frequent_tags, [*join_key, "block"])
            .groupBy("selection", "tag_name")
            .agg(
                bitmaps.sum_intersection_sizes("bitmap", "tagged").alias("series_count")
            )
        )
        rare_tag_matches = lookup_join(
            bitmaps.explode_bitmaps(
                selection_bitmaps.where(level > 1), "selection", *join_key
            ),
            bitmaps.explode_bitmaps(
                tag_bitmaps.where(size < level), "tag_name", *join_key
            ),
            [*join_key, "number"],
            spread_by="selection",
        )
        return (
            frequent_tag_counts.where(col("series_count") > 0)
            .union(rare_tag_matches.select("selection", "tag_name", lit(1)))
            .groupBy("selection", "tag_name")
            .agg(F.sum("series_count").alias("series_count"))
        )

    def _selected(self, index: _BitmapIndex, *kept: str) -> DataFrame:
        """Evaluate each ``selection`` and return its ``block``, ``bitmap`` and ``size`` rows.

        A selection scans only the blocks containing its rarest ``all_of`` trait or, if it has none,
        one of its ``any_of`` traits. A trait shared by half of all series is therefore scanned in
        full only by selections that require nothing more selective.
        """
        trait_bitmaps = index.sets.dropna(subset="trait")
        trait_name = col("trait")
        rarest_trait = col("rarest")
        probes = (
            self._questions.withColumn("trait", explode_outer("all_of"))
            .join(trait_bitmaps.groupBy("trait").count(), "trait", "left")
            .groupBy(*SELECTION_COLUMNS, *kept)
            .agg(min_by("trait", struct("count", "trait")).alias("rarest"))
            .withColumn(
                "trait", explode(nvl2(rarest_trait, array(rarest_trait), col("any_of")))
            )
        )
        # Without a required trait, each `any_of` trait in a block fetches its own bitmap.
        traits_to_fetch = nvl2(
            rarest_trait, _referenced_traits(), array_append("none_of", trait_name)
        )
        block_key = ["trait", "block"]
        candidate_blocks = index.join(
            probes, trait_bitmaps.select(block_key), ["trait"]
        )
        bitmap_lookups = candidate_blocks.withColumn(
            "trait", explode(array_distinct(traits_to_fetch))
        )

        def collect_bitmaps(traits_col: str) -> Column:
            return collect_list(
                when(array_contains(traits_col, trait_name), col("bitmap"))
            )

        any_of_mask = when(
            col("any_of").isNotNull(), bitmaps.union(collect_bitmaps("any_of"))
        )
        filter_masks = array(
            any_of_mask, bitmaps.complement(bitmaps.union(collect_bitmaps("none_of")))
        )
        match_bitmap = when(
            F.size(collect_bitmaps("all_of")) == F.size(array_distinct("all_of")),
            bitmaps.intersection(
                concat(collect_bitmaps("all_of"), array_compact(filter_masks))
            ),
        )
        # The remaining steps are compute-heavy on few rows, so AQE must not coalesce the partitions.
        num_partitions = int(
            trait_bitmaps.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        selection_bitmaps = (
            index.join(
                bitmap_lookups, trait_bitmaps.select(*block_key, "bitmap"), block_key
            )
            .repartition(num_partitions, "selection", "block")
            .groupBy(*SELECTION_COLUMNS, *kept, "block")
            .agg(match_bitmap.alias("bitmap"))
        )
        if self._catalog is not None:
            selection_bitmaps = _mask_invalid_series(selection_bitmaps, index.numbers)
        with_size = selection_bitmaps.withColumn("size", bitmaps.size_of("bitmap"))
        materialized = materialize(
            with_size.select("selection", *kept, "block", "bitmap", "size")
        )
        return materialized.where(col("size") > 0)


def _tile_selection_columns() -> list[Column | str]:
    """Return the selection columns in the ``tiles`` input schema."""
    has_period = coalesce(*PERIOD_COLUMNS).isNotNull()
    first_day, last_day = (
        when(has_period, day) for day in period_to_day_numbers(struct(*PERIOD_COLUMNS))
    )
    return [
        "all_of",
        "none_of",
        "any_of",
        first_day.alias("first_day"),
        last_day.alias("last_day"),
    ]


def _filter_traits_by_kind(kind: str, traits_col: str) -> Column:
    return F.filter(traits_col, lambda name: name.startswith(trait(kind, lit(""))))


def _explode_by_owner(series: DataFrame, kind: str) -> DataFrame:
    """Explode each series into one row per trait of ``kind``, dropping its other traits of that kind."""
    owner_traits = _filter_traits_by_kind(kind, "traits")
    return (
        series.withColumns(
            {
                tiles.OWNER_COLUMN: owner_traits,
                "traits": array_except("traits", owner_traits),
            }
        )
        .withColumn(tiles.OWNER_COLUMN, explode(tiles.OWNER_COLUMN))
        .withColumn("traits", array_append("traits", col(tiles.OWNER_COLUMN)))
    )


def _referenced_traits() -> Column:
    return flatten(array_compact(array("all_of", "none_of", "any_of")))


def _mask_invalid_series(
    selection_bitmaps: DataFrame, series_numbers: DataFrame
) -> DataFrame:
    """Clear the bits of the series that are not valid in their selection's period."""
    validity_masks = (
        bitmaps.pack_into_words(series_numbers, ["validity"])
        .groupBy("block", "word")
        .agg(collect_list(struct("validity", "bits")).alias("groups"))
        .groupBy("block")
        .agg(bitmaps.collect_block_words("groups", lit(None)).alias("validities"))
    )

    def clear_invalid_bits(bits: Column, group: Column) -> Column:
        cleared = bits.bitwiseAND(bitwise_not(group.bits))
        return when(
            (cleared == bits) | is_valid_in_period(group.validity), bits
        ).otherwise(cleared)

    def mask_word(bits: Column, groups: Column) -> Column:
        return when(bits == 0, bits).otherwise(
            aggregate(groups, bits, clear_invalid_bits)
        )

    with_validity = lookup_join(
        selection_bitmaps, validity_masks, ["block"], spread_by="selection"
    )
    masked_bitmap = zip_with("bitmap", "validities", mask_word)
    return with_validity.withColumn(
        "bitmap", nvl2(coalesce(*PERIOD_COLUMNS), masked_bitmap, col("bitmap"))
    )
