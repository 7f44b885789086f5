"""Jobs that run the LLM operators on a data directory and return comparable reports.

The directory contains ``documents.parquet`` (``doc_id, text, source``), ``labels.parquet``
(``doc_id, quality, toxic``) and ``embeddings.parquet`` (``vec_id, embedding``). Each job reads
only the data it needs. See the individual operators for edge-case handling.
"""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    arrow_udf,
    asc_nulls_last,
    col,
    concat_ws,
    crc32,
    flatten,
    floor,
    format_string,
    get,
    grouping,
    length,
    lit,
    lower,
    lpad,
    posexplode,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from macroloom.functions.core import integer_divide
from macroloom.llm import (
    licenses,
    mixing,
    near_duplicates,
    pii,
    quality,
    sharding,
    token_counts,
)
from macroloom.llm.columns import null_to_empty, word_count
from macroloom.llm.periodic_runs import MIN_LENGTH, find_periodic_runs
from macroloom.llm.token_files import write_token_file
from macroloom.llm.tokenizer import Batches, Tokenizer, get_tokenizer_path
from macroloom.llm.vector_search import top_k, filter_valid_vectors
from macroloom.llm.whitening import NUM_COMPONENTS, QuantizationGrid, fit_whitening
from macroloom.operators.joins import lookup_join
from macroloom.operators.ranking import number_rows
from macroloom.options import parse_count
from macroloom.sources.output import Output

__all__ = [
    "token_length_profile",
    "token_digests",
    "shard_documents",
    "document_quality",
    "nearest_embeddings",
    "near_duplicate_documents",
    "source_mix_report",
    "personal_data_report",
    "license_report",
    "repetition_report",
    "whitened_embeddings",
    "pack_token_ids",
]

# Standard mix settings: weights are assigned round-robin to sources sorted by name, the target
# size is 1.5x the corpus, and each word is sampled at most twice.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MIX_EPOCHS = 2

PACKED_TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` under ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def score_quality_with_labels(
    docs: DataFrame, data_dir: str, min_score: float = quality.MIN_SCORE
) -> DataFrame:
    """Score documents, using those labeled high-quality and not toxic as the reference set."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    trusted = labels.where((col("quality") == 1) & ~col("toxic").eqNullSafe(1))
    return quality.score_quality(docs, quality.fit_log_ratios(docs, trusted), min_score)


def build_standard_mix(
    docs: DataFrame,
    share: float = MIX_SHARE,
    max_epochs: int = MIX_EPOCHS,
    seed: int = 0,
) -> mixing.Mix:
    """Mix documents, cycling ``SOURCE_WEIGHTS`` over sources in code point order, nulls last."""
    sources = number_rows(
        docs.select("source").distinct(), [], [asc_nulls_last("source")]
    )
    weight = lit(list(SOURCE_WEIGHTS))[(col("position") - 1) % len(SOURCE_WEIGHTS)]
    weights = sources.select("source", weight.alias("weight"))
    return mixing.mix_sources(docs, weights, share, max_epochs, seed=seed)


def token_length_profile(
    spark: SparkSession, data_dir: str, *, tokenizer: str | None = None
) -> DataFrame:
    """Compute exact token length histograms with totals, quantiles and truncated totals.

    Returns one histogram per ``source``, plus a corpus-wide one flagged by ``all_sources``.
    """
    docs = read_table(spark, data_dir, "documents")
    by_source = token_counts.length_histogram(
        docs, Tokenizer(spark, tokenizer), ["source"]
    )
    grouping_sets = [["source", "n_tokens"], ["n_tokens"]]
    histograms = by_source.groupingSets(grouping_sets, "source", "n_tokens").agg(
        (grouping("source") == 1).alias("all_sources"), F.sum("n_docs").alias("n_docs")
    )
    return token_counts.length_profile(histograms, ["all_sources", "source"])


def token_digests(
    spark: SparkSession, data_dir: str, *, tokenizer: str | None = None
) -> DataFrame:
    """Round-trip each document through the tokenizer and return its token count and digests.

    ``ids_sha256`` hashes the token ids as little-endian 32-bit integers. ``decoded_sha256`` hashes
    the decoded text as UTF-8.
    """

    @arrow_udf("struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>")
    def digest_udf(batches: Batches) -> Batches:
        for batch in batches:
            id_lists, texts = batch.flatten()
            packed_ids = (
                ids.values.to_numpy().astype("<u4").tobytes() for ids in id_lists
            )
            yield pa.StructArray.from_arrays(
                [
                    id_lists.value_lengths().cast(pa.int64()),
                    [hashlib.sha256(ids).hexdigest() for ids in packed_ids],
                    [
                        hashlib.sha256(text.encode()).hexdigest()
                        for text in texts.to_pylist()
                    ],
                ],
                ["n_tokens", "ids_sha256", "decoded_sha256"],
            )

    tokenized = Tokenizer(spark, tokenizer).round_trip("text")
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", digest_udf(tokenized).alias("digests")).select(
        "doc_id", "digests.*"
    )


def shard_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    shards: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Shuffle documents into ``shards`` directories of equal row count and return a manifest.

    The manifest is read back from the written files. ``size`` is the text's length in UTF-8 bytes
    plus one separator. ``law`` names the sharding strategy, which balances by row count. Adding a
    shard reassigns every row under this strategy, so ``grown_shard`` is always null.
    """
    assigned = sharding.assign_shards(
        read_table(spark, data_dir, "documents"), shards, seed
    )
    written = sharding.write_shards(
        assigned, Output(spark, output_dir).new_version("shards")
    )
    text_bytes = null_to_empty("text").cast("binary")
    return written.select(
        "doc_id",
        (length(text_bytes).cast("bigint") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def document_quality(
    spark: SparkSession, data_dir: str, *, min_score: float = quality.MIN_SCORE
) -> DataFrame:
    """Return each document's word, symbol and repetition counts, score and ``kept`` flag."""
    scored = score_quality_with_labels(
        read_table(spark, data_dir, "documents"), data_dir, min_score
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored.select(
        "doc_id", *count_columns, "base_failed", "kept", "quality_score"
    )


def nearest_embeddings(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 20,
    query_every: int = 20,
    scale: int = 64,
) -> DataFrame:
    """Find the top ``k`` inner products for each vector whose id is a multiple of ``query_every``.

    Components are multiplied by ``scale`` and rounded down first, so scores are exact integers.
    """
    quantized = transform("embedding", lambda x: floor(x.cast("double") * scale))
    valid_vectors = filter_valid_vectors(read_table(spark, data_dir, "embeddings"))
    vectors = valid_vectors.select("vec_id", quantized.alias("embedding"))
    queries = vectors.where(
        col("vec_id") % parse_count(query_every, "query_every") == 0
    )
    return top_k(queries, vectors, k)


def near_duplicate_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    shingle_words: int = near_duplicates.SHINGLE_WORDS,
    max_distance: int = near_duplicates.MAX_DISTANCE,
) -> DataFrame:
    """Return each document's SimHash, in hex, and the minimum id in its near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    groups = near_duplicates.near_duplicate_groups(docs, shingle_words, max_distance)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def source_mix_report(
    spark: SparkSession,
    data_dir: str,
    *,
    share: float = MIX_SHARE,
    max_epochs: int = MIX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Build the standard mix and count the words sampled from each document."""
    mix = build_standard_mix(
        read_table(spark, data_dir, "documents"), share, max_epochs, seed
    )
    sampled = mix.pieces.select("source", "doc_id", word_count("text").alias("taken"))
    source_key = struct("source").alias("origin")
    per_document = (
        mix.sizes.withColumn("taken", lit(0))
        .unionByName(sampled, allowMissingColumns=True)
        .groupBy(source_key, "doc_id")
        .agg(F.max("size").alias("size"), F.sum("taken").alias("taken"))
    )
    targets = mix.targets.select(source_key, "source_size", "target")
    report = lookup_join(per_document, targets, ["origin"], "doc_id")
    return report.select("doc_id", "size", "source_size", "target", "taken")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans as ``kind:start:end``, with counts per high-confidence kind.

    ``spans`` lists all spans, ordered by kind and position. ``base_sha256`` hashes the same list
    restricted to ``pii.CERTAIN_KINDS``.
    """

    def filter_spans(kind: Column | str) -> Column:
        return F.filter("pii_spans", lambda span: span.kind == kind)

    def format_spans(kinds: tuple[str, ...]) -> Column:
        spans = flatten(transform(lit(list(kinds)), filter_spans))
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    docs = read_table(spark, data_dir, "documents")
    return pii.find_personal_data(docs, pii.corpus_detector(docs)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pii.CERTAIN_KINDS
        ),
        sha2(format_spans(pii.CERTAIN_KINDS), 256).alias("base_sha256"),
        format_spans(pii.KINDS).alias("spans"),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license labels and the positions of its literal license phrases.

    The ``base`` columns, ``first_word`` and ``last_word`` cover phrase matches only. ``score`` is
    the fraction of the text covered by the longest match of any template.
    """
    phrases = F.filter("license_matches", lambda match: match.form == "phrase")
    return licenses.scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(phrases).cast("bigint").alias("n_base"),
        array_min(phrases["first_word"]).alias("first_word"),
        array_max(phrases["first_word"]).alias("last_word"),
        array_join(sort_array(array_distinct(phrases["label"])), ",").alias(
            "base_labels"
        ),
        array_join("licenses", ",").alias("labels"),
        col("license_coverage").alias("score"),
    )


def repetition_report(
    spark: SparkSession, data_dir: str, *, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Report each document's periodic run count, longest run and digests of the full results."""
    return summarize_runs(read_table(spark, data_dir, "documents"), min_length)


def summarize_runs(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Compute the ``repetition_report`` rows for a DataFrame of documents.

    Ties for the longest run go to the earliest one, and its columns are null if there are no runs.
    ``exponent_milli`` is its number of periods, in thousandths. ``runs_sha256`` hashes one
    ``start,length,period`` line per run, and ``collapsed_sha256`` hashes the collapsed text.
    """

    def format_run(run: Column) -> Column:
        return format_string("%s,%s,%s\n", run.start, run.length, run.period)

    lengths = col("runs.length")
    longest = col("longest")
    longest_position = array_position(lengths, array_max(lengths)).cast("int")
    docs_with_runs = find_periodic_runs(docs.select("doc_id", "text"), min_length)
    return docs_with_runs.withColumn(
        "longest", get("runs", longest_position - 1)
    ).select(
        "doc_id",
        size("runs").cast("bigint").alias("n_runs"),
        "longest.*",
        integer_divide(1000 * longest.length, longest.period).alias("exponent_milli"),
        sha2(array_join(transform("runs", format_run), ""), 256).alias("runs_sha256"),
        sha2("collapsed", 256).alias("collapsed_sha256"),
        "n_words",
        "n_dropped",
    )


def whitened_embeddings(
    spark: SparkSession,
    data_dir: str,
    *,
    components: int = NUM_COMPONENTS,
    scale: int = 64,
    zero_point: int = 1_000_000,
) -> DataFrame:
    """Whiten all embeddings, returning one row per vector and leading ``component`` (1-based).

    The model is fitted on the ``n`` distinct vectors quantized with ``scale`` and ``zero_point``.
    """
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    model = fit_whitening(vectors, components, QuantizationGrid(scale, zero_point))
    values = posexplode("whitened").alias("place", "whitened")
    return (
        model.apply(vectors)
        .select("vec_id", "deviation", values)
        .select(
            "vec_id",
            (col("place") + 1).alias("component"),
            lit(model.centre.count).cast("bigint").alias("n"),
            "deviation",
            "whitened",
            lit(model.explained.tolist())
            .cast("array<double>")[col("place")]
            .alias("explained"),
            lit(model.identity_error).alias("identity_error"),
        )
    )


def pack_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tokenizer: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write all documents' token ids to a bit-packed file under ``tokens`` and return a manifest.

    The manifest is read back from the written file. ``start`` is the document's offset in the
    token stream. ``ids_crc32`` is the checksum of its token ids, including ``end_id``, as
    little-endian 32-bit integers.
    """
    docs = read_table(spark, data_dir, "documents")
    output = Output(spark, output_dir)
    tokenizer = tokenizer or get_tokenizer_path(PACKED_TOKENIZER)
    token_file = write_token_file(docs, output.new_version("tokens"), tokenizer, end_id)
    checksum = crc32("token_ids").alias("ids_crc32")
    return token_file.documents(as_bytes=True).select(
        "doc_id", "start", "n_tokens", checksum
    )
