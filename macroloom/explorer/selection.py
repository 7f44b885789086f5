"""Base classes for selections: filtering, real-time periods and pagination."""

from dataclasses import dataclass, replace
from typing import ClassVar, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from macroloom.functions.periods import OPEN_END, OPEN_START
from macroloom.operators.ranking import SORT_ORDERS, number_rows
from macroloom.operators.serving import LIST_LIMIT, OBSERVATION_LIMIT
from macroloom.operators.vintages import clip_to_period
from macroloom.options import DateLike, parse_choice, parse_count, parse_period
from macroloom.sources.tables import LandedTables


@dataclass(frozen=True)
class Selection:
    """A set of entities of one type, exposed as the unordered DataFrame ``rows``."""

    landed: LandedTables
    rows: DataFrame

    # Unique key columns. They define the default sort order and break ties in any other order.
    KEY: ClassVar[tuple[str, ...]]
    DEFAULT_LIMIT: ClassVar[int] = LIST_LIMIT

    def where(self, condition: Column | str) -> Self:
        """Filter by an arbitrary Spark condition."""
        return replace(self, rows=self.rows.where(condition))

    def with_ids(self, *ids: object) -> Self:
        """Filter by ID, or keep all rows if no IDs are given."""
        return self.where(col(self.KEY[-1]).isin(*ids)) if ids else self

    def among(self, keys_df: DataFrame) -> Self:
        """Filter with a semi join on all columns of ``keys_df``, which can be of any size."""
        matched_df = self.rows.join(keys_df.distinct(), keys_df.columns, "semi")
        return replace(self, rows=matched_df.select(self.rows.columns))

    def page(
        self,
        order_by: str | None = None,
        sort_order: str = "asc",
        limit: int | None = None,
        offset: int = 0,
    ) -> DataFrame:
        """Return one page of sorted rows. Nulls sort last in both directions."""
        sort_col = col(
            parse_choice(order_by or self.KEY[0], self.rows.columns, "order_by")
        )
        ascending = parse_choice(sort_order, SORT_ORDERS, "sort_order") == "asc"
        sort_keys = [
            sort_col.asc_nulls_last() if ascending else sort_col.desc_nulls_last(),
            *self.KEY,
        ]
        page_size = parse_count(limit or self.DEFAULT_LIMIT, "limit")
        if parse_count(offset, "offset", least=0) + page_size <= OBSERVATION_LIMIT:
            return self.rows.orderBy(*sort_keys).offset(offset).limit(page_size)
        # Use row numbers here: orderBy + limit would pull offset + limit rows into a single task.
        numbered_df = number_rows(self.rows, [], sort_keys)
        page_df = numbered_df.where(
            col("position").between(offset + 1, offset + page_size)
        )
        return page_df.orderBy("position").select(self.rows.columns)

    def _keys(self) -> DataFrame:
        return self.rows.select(*self.KEY)


class DatedSelection(Selection):
    """A selection of entities that have a real-time validity period."""

    def during(self, start: DateLike = OPEN_START, end: DateLike = OPEN_END) -> Self:
        """Keep entities whose validity overlaps the given period, and clip their validity to it."""
        return replace(
            self,
            rows=clip_to_period(
                self.rows, *parse_period(start, end, "real-time period")
            ),
        )
