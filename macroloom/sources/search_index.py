"""A persistent inverted index of the words in every series' title, units, notes and tags.

Postings are bucketed and sorted by word, so a search reads only the buckets for its query words. An
update writes only the postings of changed series, in one atomic write. A stale posting is
overwritten by a tombstone whose counts are all 0.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    xxhash64,
)

from macroloom.functions.core import string_array
from macroloom.functions.text import WORD, words
from macroloom.operators.joins import lookup_join
from macroloom.operators.serving import hash_key
from macroloom.operators.tags import get_distinct_tag_pairs
from macroloom.sources.merging import KeepLastWrite
from macroloom.sources.output import BUCKETS, Output
from macroloom.sources.scratch import materialize_with_metric

TEXT_FIELDS = ("title", "units", "notes")
COUNT_COLUMNS = (*(f"{field}_count" for field in TEXT_FIELDS), "tag_count")

_POSTING_KEY = ["word", "series_id"]


class SearchIndex:
    """The inverted index stored in an output directory.

    Each posting has a ``word``, a ``series_id`` and the ``COUNT_COLUMNS``.
    """

    def __init__(self, output: Output, buckets: int = BUCKETS):
        layout = {"bucket_by": ["word"], "sort_by": _POSTING_KEY, "buckets": buckets}
        self.table = output.table("search_index", KeepLastWrite(_POSTING_KEY), **layout)
        self._indexed = output.table("indexed_series", KeepLastWrite(["series_id"]))

    def update(self, records: DataFrame, series_tags: DataFrame) -> int:
        """Index the series whose text fields or tags are new or changed, and return their count.

        ``indexed_series`` holds a hash of the indexed content. The hash is cleared before the
        postings are written and set afterwards, so the next run repairs an interrupted update
        regardless of how the input changes in between.
        """
        tags = get_distinct_tag_pairs(series_tags)
        tag_hashes = tags.groupBy("series_id").agg(
            bit_xor(xxhash64("tag_name")).alias("tags")
        )
        content_hash = hash_key(*TEXT_FIELDS, "tags").alias("content")
        series_to_index = records.join(tag_hashes, "series_id", "left").select(
            "series_id", *TEXT_FIELDS, content_hash
        )
        if self._indexed.exists():
            series_to_index = series_to_index.join(
                self._indexed.read(), ["series_id", "content"], "anti"
            )
        changed_series, changed_count = materialize_with_metric(
            series_to_index, count("*")
        )
        if self.table.exists() and not changed_count:
            return 0
        changed_ids = changed_series.select("series_id")
        postings = _build_postings(
            changed_series,
            lookup_join(tags, changed_ids, ["series_id"], spread_by="tag_name"),
        )
        if self.table.exists():
            self._indexed.upsert(
                changed_ids.withColumn("content", lit(None).cast("binary"))
            )
            stored_postings = self.table.read(
                lambda rows: lookup_join(rows, changed_ids, ["series_id"], "word")
            )
            existing_keys = stored_postings.where(_has_occurrences()).select(
                _POSTING_KEY
            )
            postings = postings.join(existing_keys, _POSTING_KEY, "full").fillna(
                0, list(COUNT_COLUMNS)
            )
        self.table.upsert(postings)
        self._indexed.upsert(changed_series.select("series_id", "content"))
        return changed_count or 0

    def postings(self, query_words: DataFrame | None = None) -> DataFrame:
        """Return all postings, or only those matching the ``word`` column of ``query_words``."""
        stored_postings = (
            self.table.read()
            if query_words is None
            else self.table.read_keys(query_words.select("word"))
        )
        return stored_postings.where(_has_occurrences())

    def hits(self, query: str) -> DataFrame:
        """Return each ``series_id`` matching any query word, with its ``matched_words`` count."""
        single_row = self.table.spark.range(1)
        query_words = single_row.select(words(lit(query))).first()[0]
        keys = single_row.select(explode(string_array(query_words)).alias("word"))
        # Pushing the words down as a filter also lets Parquet skip most of the data in these files.
        matching_postings = self.table.read_keys(
            keys, lambda rows: rows.where(col("word").isin(query_words))
        )
        match_count = count("*").cast("int").alias("matched_words")
        return (
            matching_postings.where(_has_occurrences())
            .groupBy("series_id")
            .agg(match_count)
        )


def _has_occurrences() -> Column:
    return greatest(*COUNT_COLUMNS) > 0


def _build_postings(records: DataFrame, tags: DataFrame) -> DataFrame:
    """Build postings, counting a word once per occurrence in a text field and once per tag."""
    texts = records.select(
        "series_id", posexplode(array(*TEXT_FIELDS)).alias("field", "text")
    )
    token = explode(regexp_extract_all("text", lit(WORD), 0)).alias("word")
    text_tokens = texts.select("series_id", "field", token).withColumn(
        "word", lower("word")
    )
    tag_tokens = tags.select(
        "series_id", lit(len(TEXT_FIELDS)), explode(words(col("tag_name")))
    )
    counts = (
        count_if(col("field") == field_index).cast("int").alias(name)
        for field_index, name in enumerate(COUNT_COLUMNS)
    )
    return text_tokens.union(tag_tokens).groupBy(_POSTING_KEY).agg(*counts)
