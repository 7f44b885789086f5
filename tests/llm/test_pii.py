"""Test PII detection against reference regexes and on held-out sentences.

All names, addresses, numbers and credentials in these tests are synthetic.
"""

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import forall, lit

from macroloom.llm import jobs, pii
from macroloom.llm.pii.examples import (
    generate_synthetic_examples,
    generate_injected_examples,
)
from macroloom.options import OptionError
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    write_documents,
    generate_prose,
    with_extra_columns,
)


def extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def is_card(value: str) -> bool:
    digits = extract_digits(value)[::-1]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and checksum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_pii_report(text: str | None) -> tuple:
    spans_by_kind = [
        [
            f"{kind}:{m.start()}:{m.end()}"
            for m in re.finditer(pattern, text or "")
            if is_valid(m[0])
        ]
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
    ]
    return (
        *map(len, spans_by_kind),
        hashlib.sha256(",".join(sum(spans_by_kind, [])).encode()).hexdigest(),
    )


# Context phrases and value formats that do not appear in the training examples.
HELD_OUT_CASES = (
    (
        "local_phone",
        "Cell: |telephone no. |téléphone : ",
        "### ### ####|(0##) ### ####",
    ),
    (
        "payment_card",
        "Mastercard |tarjeta |card no: ",
        "5### #### #### ####|6###############",
    ),
    (
        "bank_account",
        "compte |send it to ",
        "FR## #### #### #### #### #### ###|NL##^^^^##########",
    ),
    ("national_id", "national id |her passport is ", "###-##-####|^## ## ####"),
    ("birth_date", "Birthday: |née le |nacido el ", "#/#/19##|2#-0#-19##|# Oct 19##"),
    (
        "street_address",
        "visit |near ",
        "9# ^~~~~~ Lane|^~~~~gasse 1#|3 chemin du ^~~~~",
    ),
    ("device_address", "host |seen at ", "fd00:%%%%::%|2a02:%%%:%%%%::%%"),
    (
        "secret",
        "passwd: |mot de passe : |API key is |SECRET_KEY=",
        "^~~#~~##~~|~~~~_####_~~",
    ),
    ("login", "mysql://|redis://", "~~~_~~:^~~#!~~@cache|~~:######@host/~~~"),
    ("spelled_email", "reach |mail ", "~~~~[at]~~~~[dot]de|~~.~~~ (at) ~~~~ (dot) io"),
    (
        "person_name",
        "Attn: |Sincerely, |Prof. |written by ",
        "^~~~-^~~~~ ^~~~~|^~~~~ Mac^~~~~",
    ),
    ("surname", "Señora |Prof |Monsieur ", "O'^~~~~~|^~~~~~~~~~~"),
    (
        "",
        "release |model |see |in the year ",
        "~~~##~~~~|#/#/20##|^~~~-^~~~~ ^~~~~|### ### ####",
    ),
    ("", "The secret: |the brand name |key: ", "~~~~~~~~~~~|^~~~~~~~ ^~~~"),
)


@pytest.fixture(scope="module")
def corpus(spark, sample_dir):
    return jobs.read_table(spark, sample_dir, "documents")


@pytest.fixture(scope="module")
def detector(corpus):
    return pii.corpus_detector(corpus.where("pmod(hash(text), 2) = 0"))


def test_rule_based_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        *(
            "a@b.c",
            "x",
            "@",
            "_",
            "+",
            "-",
            ".",
            " ",
            " ",
            "\n",
            "(",
            ")",
            "😀",
            "é",
            "٣",
        ),
        *(
            "1",
            "0",
            "255",
            "256",
            "1.2.3.4",
            "0000000000007.",
            "99999999999.",
            "4111 1111",
        ),
        *("4111111111111111", "+1 (555) 010-0199"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=20)) for _ in range(600)),
    ]
    rows = collect_sorted_by_id(
        jobs.personal_data_report(spark, write_documents(tmp_path, texts))
    )
    assert [row[1:6] for row in rows] == [reference_pii_report(text) for text in texts]
    assert all(sum(row[column] for row in rows) > 40 for column in range(1, 5))
    for row in rows:
        rule_spans = row.spans.split(",")[: sum(row[1:5])]
        assert (
            hashlib.sha256(",".join(rule_spans).encode()).hexdigest() == row.base_sha256
        )


def test_redaction_depends_on_context_and_format(spark, detector):
    redactions = {
        "😀 jo@mail.example.org, 192.0.2.7 or +44 20 7946 0018": "😀 [EMAIL], [IP] or [PHONE]",
        "paid by 4111 1111 1111 1111 today": "paid by [CARD] today",
        "paid by 378282246310005 today": "paid by [PAYMENT_CARD] today",
        "my card number is 4111111111111112": "my card number is [PAYMENT_CARD]",
        "Ring the desk at (415) 555-0123.": "Ring the desk at [LOCAL_PHONE].",
        "her phone is 5550100123": "her phone is [LOCAL_PHONE]",
        "He was born on 12/31/1984 in a van": "He was born on [BIRTH_DATE] in a van",
        "SSN 123-45-6789": "SSN [NATIONAL_ID]",
        "wire it to GB82 WEST 1234 5698 7654 32": "wire it to [BANK_ACCOUNT]",
        "We moved to 42 Maple Hollow Road.": "We moved to [STREET_ADDRESS].",
        "seen from 00:00:5e:00:53:af once": "seen from [DEVICE_ADDRESS] once",
        f'so token = "{"0123abcd" * 5}" it is': 'so token = "[SECRET]" it is',
        "then password=0123456789abcdef01 and": "then password=[SECRET] and",
        "try jo [at] example [dot] org": "try [SPELLED_EMAIL]",
        "Ask Dr. Ilse Quennell first": "Ask Dr. [PERSON_NAME] first",
        "They sent for Dr. Smith at once": "They sent for Dr. [SURNAME] at once",
        "please contact Maria Garcia today": "please contact [PERSON_NAME] today",
        "my password is hunter2secret": "my password is [SECRET]",
        "postgres://admin:hunter22x@localhost/db": "postgres://[LOGIN]@localhost/db",
        "Sie wohnt in der Hauptstraße 12.": "Sie wohnt in der [STREET_ADDRESS].",
        "root@192.0.2.7 and +1 192.0.2.70@a.bc": "[EMAIL] and [PHONE][EMAIL]",
    }
    non_pii_texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(0, 2000),
        "Your order 5550100123 left on 12/31/1984 at 10:45:12.",
        "It sold 4111111111111112 units, or 1 250 000 a day, from 1990-1999.",
        f"Fixed in commit {'0123abcd' * 5}, version 1.2.3.400",
        "Licensed under the Apache License, Version 2.0, in New York.",
        "That is the key: something important. The name New York is old.",
    ]
    docs = with_extra_columns(
        documents(spark, [*redactions, *non_pii_texts] * 2), "PII_spans", "kind"
    )
    redacted_df = pii.redact_personal_data(docs, detector)
    assert "Python" not in redacted_df._jdf.queryExecution().executedPlan().toString()
    assert [row.text for row in collect_sorted_by_id(redacted_df)] == [
        *redactions.values(),
        *non_pii_texts,
    ] * 2


def test_accuracy_and_false_positive_rate_on_held_out_examples(spark, detector):
    detections_df = pii.find_personal_data(
        generate_synthetic_examples(spark, 2000, seed=1), detector
    )
    model_only_rows = detections_df.where(
        forall("pii_spans", lambda span: span.margin.isNotNull())
    ).collect()
    positive_rows = [row for row in model_only_rows if row.spans]
    exact_matches = [
        [span[:3] for span in row.pii_spans] == row.spans for row in positive_rows
    ]
    false_positives = [bool(row.pii_spans) for row in model_only_rows if not row.spans]
    assert sum(exact_matches) > 0.95 * len(exact_matches) > 1000
    assert sum(false_positives) < 0.02 * len(false_positives)


def test_detects_unseen_formats_in_held_out_documents(corpus, detector):
    held_out_df = corpus.where("pmod(hash(text), 2) = 1")
    examples_df = generate_injected_examples(
        held_out_df, 700, seed=1, cases=HELD_OUT_CASES
    )
    metrics = pii.accuracy_by_kind(examples_df, detector).collect()
    assert {row.kind for row in metrics} == set(pii.KINDS) - set(pii.CERTAIN_KINDS)
    assert [row for row in metrics if row.recall < 0.9 or row.precision < 0.9] == []


def test_examples_are_independent_of_duplicates_and_partitioning(spark):
    docs = documents(
        spark, [*EDGE_CASE_TEXTS, *(generate_prose(seed, 200) for seed in range(20))]
    )
    duplicated_df = with_extra_columns(docs.union(docs).repartition(5), "passage", "id")
    first, second = (
        sorted(generate_injected_examples(df, 50).collect())
        for df in (docs, duplicated_df)
    )
    assert first == second and sum(len(row.text) > 300 for row in first) == 20
    synthetic_df = generate_synthetic_examples(spark, 50)
    assert sorted(generate_injected_examples(docs.limit(0), 50).collect()) == sorted(
        synthetic_df.collect()
    )


def test_redaction_avoids_quadratic_time_on_long_runs_and_many_spans(spark, detector):
    runs = [
        "7" * 300_000,
        "a" * 300_000 + " @",
        "1 " * 50_000,
        "1." * 50_000,
        "Ab" * 100_000,
    ]
    texts = [*runs, "a@" + "b." * 100_000, "é a@b.c " * 30_000]
    rows = collect_sorted_by_id(
        pii.redact_personal_data(documents(spark, texts), detector)
    )
    assert [row.text for row in rows[:2]] == runs[:2]
    assert [row.text for row in rows[-2:]] == ["[EMAIL].", "é [EMAIL] " * 30_000]


def test_training_rejects_examples_without_candidates(spark):
    with pytest.raises(OptionError, match="no candidates"):
        pii.train_detector(
            generate_synthetic_examples(spark, 3).withColumn("text", lit("plain"))
        )
