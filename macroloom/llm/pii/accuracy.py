"""Evaluate a PII detector on labelled texts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    exists,
    flatten,
    inline,
    lit,
    struct,
    transform,
    try_divide,
)

from macroloom.llm.pii.detector import Detector
from macroloom.llm.pii.redaction import find_personal_data


def accuracy_by_kind(examples: DataFrame, detector: Detector) -> DataFrame:
    """Return ``labelled`` and ``selected`` span counts, ``recall`` and ``precision`` per ``kind``.

    ``examples`` has a ``text`` column and its ground-truth ``spans``. A ground-truth span is
    recalled if a predicted span of any kind covers it fully, so that none of it remains after
    redaction. A span selected by the detector is a true positive if it overlaps a ground-truth
    span. A metric is null if its denominator is zero.
    """
    true_spans = col("spans")
    predicted_spans = col("pii_spans")
    recall_records = transform(
        true_spans,
        lambda span: struct(
            span.kind.alias("kind"),
            lit(True).alias("is_label"),
            exists(
                predicted_spans, lambda s: (s.start <= span.start) & (span.end <= s.end)
            ).alias("met"),
        ),
    )
    precision_records = transform(
        F.filter(predicted_spans, lambda span: span.margin.isNotNull()),
        lambda span: struct(
            span.kind.alias("kind"),
            lit(False).alias("is_label"),
            exists(
                true_spans, lambda s: (s.start < span.end) & (span.start < s.end)
            ).alias("met"),
        ),
    )
    is_label = col("is_label")
    is_match = col("met")
    return (
        find_personal_data(examples.select("text", "spans"), detector)
        .select(
            inline(flatten(array_compact(array(recall_records, precision_records))))
        )
        .groupBy("kind")
        .agg(
            count_if(is_label).alias("labelled"),
            count_if(~is_label).alias("selected"),
            try_divide(count_if(is_label & is_match), count_if(is_label)).alias(
                "recall"
            ),
            try_divide(count_if(~is_label & is_match), count_if(~is_label)).alias(
                "precision"
            ),
        )
    )
