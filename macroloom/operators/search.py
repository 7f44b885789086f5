"""Full-text search on series titles and wildcard search on series ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_max,
    array_remove,
    arrays_overlap,
    col,
    collect_list,
    concat,
    desc,
    explode,
    lit,
    lower,
    min_by,
    posexplode,
    position,
    sequence,
    size,
    sort_array,
    split,
    struct,
)

from macroloom.functions.text import matches_wildcard, words
from macroloom.operators.catalog import popularity_order
from macroloom.operators.joins import lookup_join, salted_join
from macroloom.operators.ranking import number_rows
from macroloom.sources.scratch import materialize

# A search matches either words in titles or a pattern in ids.
SEARCH_TYPES = ("full_text", "series_id")

# Names are padded with a boundary marker at each end and indexed by n-grams of these lengths.
_NGRAM_LENGTHS = (1, 2, 4, 8)
_BOUNDARY_MARKER = "\u0002"


def search_rank_order() -> list[Column]:
    """Return sort expressions for hits: most matched words first, then by popularity."""
    return [desc("matched_words"), *popularity_order()]


def find_text_hits(catalog: DataFrame, search_text: str) -> DataFrame:
    """Return the series whose title contains any search word, with a ``matched_words`` count."""
    match_count = size(array_intersect(words(col("title")), words(lit(search_text))))
    return catalog.withColumn("matched_words", match_count).where(
        col("matched_words") > 0
    )


def find_top_title_hits(
    searches: DataFrame, catalog: DataFrame, key_col: str
) -> DataFrame:
    """Run ``find_top_hits`` against the tokenized catalog titles."""
    title_words = explode(words(col("title"))).alias("word")
    return find_top_hits(
        searches, catalog.select("series_id", "popularity", title_words), key_col
    )


def find_top_hits(
    searches: DataFrame, series_words: DataFrame, key_col: str
) -> DataFrame:
    """Return a superset of the top ``reach`` hits, by search rank, for each search in a batch.

    Each search has a ``key_col``, ``words`` and ``reach``. In the result, ``words`` is replaced by
    ``series_id``, ``popularity`` and ``matched_words``.

    A hit is retrieved through its rarest matching word, so all its other matches are among the
    series' more frequent words. Series that share those words have the same match count in every
    such search, so only the ``reach`` most popular are needed. A word that occurs in a third of all
    series thus yields a few pages of candidates per search rather than a third of the catalog.
    """
    search_terms = searches.select(
        key_col, "words", "reach", explode("words").alias("word")
    )
    word_limits = search_terms.groupBy("word").agg(F.max("reach").alias("deepest"))
    word_matches = materialize(
        lookup_join(series_words, word_limits, ["word"], spread_by="series_id")
    )
    words_by_frequency = sort_array(
        collect_list(struct("count", "word", "deepest")), asc=False
    )
    postings = (
        lookup_join(
            word_matches,
            word_matches.groupBy("word").count(),
            ["word"],
            spread_by="series_id",
        )
        .groupBy("series_id", "popularity")
        .agg(words_by_frequency.alias("title"))
        .select("*", posexplode("title").alias("place", "entry"))
        .select(
            "series_id",
            "popularity",
            "entry.word",
            "entry.deepest",
            F.slice("title.word", 1, col("place") + 1).alias("as_common"),
            F.slice("title.word", col("place") + 2, size("title")).alias("rarer"),
        )
    )
    ranked_postings = number_rows(postings, ["word", "as_common"], popularity_order())
    match_count = size(array_intersect("as_common", "words"))
    return (
        salted_join(
            search_terms,
            ranked_postings.where("position <= deepest"),
            ["word"],
            spread_by=key_col,
        )
        .where((col("position") <= col("reach")) & ~arrays_overlap("rarer", "words"))
        .select(
            key_col,
            "reach",
            "series_id",
            "popularity",
            match_count.alias("matched_words"),
        )
    )


def find_wildcard_hits(
    patterns: DataFrame, names: DataFrame, name_col: str
) -> DataFrame:
    """Join a batch of distinct wildcard ``pattern`` rows to the distinct names they match.

    A matching name contains every literal n-gram of the pattern. Each pattern is therefore
    equi-joined to the names containing its rarest n-gram, and only those candidates are tested.
    """
    boundary = lit(_BOUNDARY_MARKER)
    ngram_lengths = lit(list(_NGRAM_LENGTHS))
    literals = array_remove(
        split(concat(boundary, lower("pattern"), boundary), r"\*"), ""
    )
    max_ngram_length = array_max(
        F.filter(ngram_lengths, lambda length: length <= F.length("text"))
    )
    pattern_literals = patterns.select("pattern", explode(literals).alias("text"))
    pattern_ngrams = materialize(
        _explode_ngrams(pattern_literals.withColumn("length", max_ngram_length))
    )
    padded_names = names.select(
        name_col, concat(boundary, lower(name_col), boundary).alias("text")
    )
    name_ngrams = _explode_ngrams(
        padded_names.withColumn("length", explode(ngram_lengths))
    )
    required_ngrams = pattern_ngrams.select("fragment").distinct()
    ngram_index = materialize(
        lookup_join(name_ngrams, required_ngrams, ["fragment"], spread_by=name_col)
    )
    rarest_ngrams = (
        pattern_ngrams.join(ngram_index.groupBy("fragment").count(), "fragment", "left")
        .groupBy("pattern")
        .agg(min_by("fragment", struct("count", "fragment")).alias("fragment"))
    )
    candidates = salted_join(
        ngram_index, rarest_ngrams, ["fragment"], spread_by=name_col
    )
    return candidates.where(matches_wildcard(col(name_col), col("pattern"))).select(
        "pattern", name_col
    )


def _explode_ngrams(rows: DataFrame) -> DataFrame:
    """Replace ``text`` and ``length`` with one ``fragment`` row per distinct n-gram of that length."""
    text = col("text")
    length = col("length")
    start = col("start")
    return (
        rows.where(F.length(text) >= length)
        .withColumn("start", explode(sequence(lit(1), F.length(text) - length + 1)))
        .withColumn("fragment", text.substr(start, length))
        .where(position("fragment", text) == start)
        .drop("text", "length", "start")
    )
