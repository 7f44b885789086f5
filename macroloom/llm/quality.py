"""Quality rules: counts that expose broken texts, and a likelihood ratio against trusted ones.

Words, runs of punctuation and the pairs of neighbours among them are hashed into a fixed number
of buckets. The trusted documents and the whole corpus each give a multinomial over the buckets,
and a text's score is the mean log ratio of the two over its n-grams (Xie et al., 2023, "Data
Selection for Language Models via Importance Resampling"). Everything is built-in expressions.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    get,
    greatest,
    least,
    lit,
    log,
    pmod,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from macroloom.functions.core import bind_once
from macroloom.llm.columns import (
    WORD,
    find_all,
    null_to_empty,
    array_sum,
    expand_struct,
)
from macroloom.options import parse_count
from macroloom.sources.scratch import materialize

NUM_BUCKETS = 10_000
# The most trusted documents that the target is fitted on. Their ids are broadcast.
MAX_TRUSTED_DOCS = 200_000
# A text passes if its n-grams are, in geometric mean, 80% as likely in trusted as in raw text.
MIN_SCORE = math.log(0.8)
# Added to a bucket's observed and expected trusted count, so that rare buckets say little.
_PSEUDO_COUNT = 10

MIN_WORDS = 10
WINDOW_WORDS = 5
MAX_REPEAT_PERCENT = 20

_SYMBOL = r"[#*$%&|<>]"
# A run of letters and digits, or of anything else but white space.
_TOKEN = r"\p{LD}+|[^\s\p{LD}]+"


def fit_log_ratios(
    docs: DataFrame,
    trusted: DataFrame,
    buckets: int = NUM_BUCKETS,
    max_trusted: int = MAX_TRUSTED_DOCS,
) -> DataFrame:
    """The model: per ``bucket``, its ``raw_count``, ``trusted_count`` and ``log_ratio``.

    The raw counts cover every n-gram of every row, repeats included. The trusted counts cover
    the documents whose ``doc_id`` is in ``trusted``; of more than ``max_trusted`` ids, that many
    are chosen by their hash. Both come from one scan. Without trusted n-grams, as in an empty
    table, every ratio is 0.
    """
    parse_count(buckets, "buckets")
    sample = (
        trusted.select("doc_id")
        .join(docs.select("doc_id"), "doc_id", "semi")
        .distinct()
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(parse_count(max_trusted, "max_trusted"))
        .withColumn("is_trusted", lit(True))
    )
    counts = (
        docs.select("doc_id", "text")
        .join(broadcast(sample), "doc_id", "left")
        .select("is_trusted", explode(_ngram_hashes(col("text"))).alias("ngram"))
        .groupBy(pmod("ngram", lit(buckets)).alias("bucket"))
        .agg(
            F.count("*").alias("raw_count"),
            F.count("is_trusted").alias("trusted_count"),
        )
    )
    every_bucket = docs.sparkSession.range(buckets, numPartitions=1).toDF("bucket")
    model = Window.partitionBy(lit(0))
    trusted_share = try_divide(
        F.sum("trusted_count").over(model), F.sum("raw_count").over(model)
    )
    expected = col("raw_count") * coalesce(trusted_share, lit(0.0))
    ratio = (col("trusted_count") + _PSEUDO_COUNT) / (expected + _PSEUDO_COUNT)
    filled = every_bucket.join(broadcast(counts), "bucket", "left").fillna(0)
    return materialize(filled.withColumn("log_ratio", log(ratio)))


def score_quality(
    docs: DataFrame, model: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add every document's counts, its score and the verdict, without shuffling the documents.

    - ``n_words``, and ``word_chars``, the code points in them.
    - ``n_symbols``: the characters ``#*$%&|<>``.
    - ``n_dup_lines``: lines that have a word and equal an earlier line.
    - ``n_repeat_words``: words inside any five-word window that the text has more than once.
    - ``base_failed``: under 10 words, or over 20% of them in such windows.
    - ``kept``: not ``base_failed``, and the ``quality_score`` is ``min_score`` or more.

    Null and blank texts have all counts and the score 0, and are not kept. Long texts count in
    full, and equal texts get equal verdicts.
    """
    text = null_to_empty("text")
    by_bucket = sort_array(collect_list(struct("bucket", "log_ratio")))["log_ratio"]
    # A subquery may not stand in a lambda, so the ratios reach it through the score's own column.
    score = bind_once(
        col("quality_score"), lambda ratios: _mean_log_ratio(text, ratios)
    )
    counts = bind_once(
        find_all(text, WORD), lambda words: _text_statistics(text, words)
    )
    n_words = col("n_words")
    failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return (
        expand_struct(docs, counts)
        .withColumn("quality_score", model.agg(by_bucket).scalar())
        .withColumns({"base_failed": failed, "quality_score": score})
        .withColumn("kept", ~col("base_failed") & (col("quality_score") >= min_score))
    )


def _ngram_hashes(text: Column) -> Column:
    """A hash of every token, and of every token together with the one before it, if any."""

    def with_pairs(singles: Column) -> Column:
        pairs = transform(singles, lambda one, at: xxhash64(get(singles, at - 1), one))
        return concat(singles, pairs)

    return bind_once(
        transform(find_all(text, _TOKEN), lambda token: xxhash64(token)), with_pairs
    )


def _mean_log_ratio(text: Column, ratios: Column) -> Column:
    def add(so_far: Column, ngram: Column) -> Column:
        return so_far + ratios[pmod(ngram, size(ratios))]

    def mean(ngrams: Column) -> Column:
        return aggregate(ngrams, lit(0.0), add) / greatest(size(ngrams), lit(1))

    return bind_once(_ngram_hashes(text), mean)


def _text_statistics(text: Column, words: Column) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    counts = {
        "n_words": size(words),
        "word_chars": F.length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(_SYMBOL)),
        "n_dup_lines": bind_once(lines, _count_duplicates),
        "n_repeat_words": _words_in_repeated_windows(words),
    }
    return struct(*(count.cast("bigint").alias(name) for name, count in counts.items()))


def _count_duplicates(entries: Column) -> Column:
    """How many entries equal an earlier one."""
    return size(entries) - size(array_distinct(entries))


def _words_in_repeated_windows(words: Column) -> Column:
    def repeated_starts(ordered: Column) -> Column:
        def has_twin(entry: Column, at: Column) -> Column:
            return entry.window.isin(
                get(ordered, at - 1).window, get(ordered, at + 1).window
            )

        return sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        def up_to_next(start: Column, at: Column) -> Column:
            return least(get(starts, at + 1) - start, lit(WINDOW_WORDS))

        return array_sum(transform(starts, up_to_next))

    def window_at(start: Column) -> Column:
        window = array_join(F.slice(words, start, WINDOW_WORDS), " ")
        return struct(window.alias("window"), start.alias("start"))

    # Sorting brings equal windows together. Most texts have none and are spared it.
    windows = transform(sequence(lit(1), size(words) - WINDOW_WORDS + 1), window_at)
    count = bind_once(bind_once(sort_array(windows), repeated_starts), covered)
    return when(
        (size(words) > WINDOW_WORDS) & _may_have_repeated_windows(words), count
    ).otherwise(0)


def _may_have_repeated_windows(words: Column) -> Column:
    """Whether two runs of four words hash alike, as those of any two equal windows do."""

    def with_next(runs: Column, length: int) -> Column:
        later = F.slice(runs, length + 1, size(runs))
        return zip_with(runs, later, lambda run, following: xxhash64(run, following))

    return (
        bind_once(
            bind_once(with_next(words, 1), lambda pairs: with_next(pairs, 2)),
            _count_duplicates,
        )
        > 0
    )
