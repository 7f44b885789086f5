"""Labelled training examples for when no annotated corpus is available. All values are synthetic."""

from collections.abc import Sequence
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    greatest,
    length,
    lit,
    pmod,
    regexp_extract,
    replace,
    row_number,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
    xxhash64,
)

from macroloom.functions.core import bind_once, lookup
from macroloom.llm.pii.candidates import passes_luhn
from macroloom.options import parse_count

# Each template placeholder expands to one of its characters; "!" expands to a Luhn check digit.
_PLACEHOLDERS = {
    "#": digits,
    "^": ascii_uppercase,
    "~": ascii_lowercase,
    "%": digits + "abcdef",
    "*": ascii_letters + digits,
}

_PHONES = "(2##) ###-####|(7##) ###-####|4##-###-####|6##.###.####|0## #### ####|0### ### ####"
_BARE_PHONES = (
    "##########|###-####|0# ## ## ## ##|0###/######|### ### ###|0## ### ## ##"
)
_CARDS = (
    "37############!|34## ###### ####!|4###########!|30###########!|4### #### #### ###!"
)
_BARE_CARDS = "4###############|5###-####-####-####|4### #### #### ####|37#############"
_IDS = "1##-2#-####|4##-5#-####"
_BARE_IDS = "#########|### ## ####|^########"
_DATES = "19##-0#-1#|0#/2#/19##|1#.0#.19##|1# March 19##|July #, 19##|200#-1#-0#"
_KEYS = f"AKIA{'^#^^' * 4}|ghp_{'*' * 35}#|sk-#{'*' * 31}|xoxb-####-{'*' * 20}"
_BARE_KEYS = "|".join(["%" * 17 + "#", "%" * 31 + "#", "%" * 39 + "#", "*" * 23 + "#"])
_NAMES = "^~~~ ^~~~~~|^~~~~~ ^. ^~~~~|^~~~~ ^~~~~~~~|^~~ ^~~~~ ^~~~~~"
_NUMBERS = (
    "#### - ####|####-####|1############|#.######|########|## ### ###|############"
)
_NON_PII_PREFIXES = "order |invoice no. |ISBN |serial number |part |tracking id |ticket #|SKU: |ref. |build "

# (kind, or "" for a non-PII look-alike; context words that may precede the value; value templates)
ExampleSpec = tuple[str, str, str]
EXAMPLE_SPECS = (
    ("local_phone", "|or |on |call me on |Tel: |phone ", _PHONES),
    (
        "local_phone",
        "call |Tel. |phone number is |mobile: |fax |Telefon: ",
        _BARE_PHONES,
    ),
    ("payment_card", "|with |using |card |Amex ", _CARDS),
    ("payment_card", "card number |Visa |credit card: |debit card ", _BARE_CARDS),
    (
        "bank_account",
        "|to |IBAN |IBAN: ",
        "DE####################|GB## ^^^^ #### #### #### ##",
    ),
    (
        "bank_account",
        "account |account no. |acct: |Konto ",
        "########|##########|############",
    ),
    ("national_id", "|is |SSN |SSN: ", _IDS),
    ("national_id", "SSN |social security number |passport no. |tax id: ", _BARE_IDS),
    ("birth_date", "born |born on |date of birth: |DOB |geboren am ", _DATES),
    (
        "street_address",
        "|at |to |address: ",
        "1## ^~~~ Street|2# ^~~~~~ Road|4### ^~~ ^~~~ Ave",
    ),
    (
        "street_address",
        "lives at |address: |ship to ",
        "1# ^~~~~ ^~~~~~|3## ^~~ ^~~~~ ^~~~",
    ),
    (
        "street_address",
        "|in der |Adresse: ",
        "^~~~~straße 1#|^~~~~~weg #|^~~~~~str. 2#a",
    ),
    (
        "street_address",
        "|au |en ",
        "1# rue de la ^~~~|#, avenue ^~~~~ ^~~~|Calle ^~~~~ 2#",
    ),
    (
        "device_address",
        "|from |MAC |client ",
        "%%:%%:%%:%%:%%:%%|2001:db8::%%%%|fe80::%%%:%%%%",
    ),
    ("device_address", "|via |IPv6 ", "2001:db8:%%%%:%:%%%%:%%%:%%%%:%%%%"),
    ("secret", "|use |key: |export ID=", _KEYS),
    ("secret", 'password=|token = "|api_key: |secret=\'|Bearer |TOKEN = "', _BARE_KEYS),
    ("secret", "password: |pwd=|Passwort: ", "^~~~~~##|**********|~~~~~~~~"),
    (
        "secret",
        "my password is |the key is |passphrase |secret: ",
        "~~~~~~#~~~~|^~~~~####",
    ),
    (
        "login",
        "postgres://|https://|ftp://",
        "~~~~~:~~~~~##~@localhost/~~|~~~~:********@db:5432",
    ),
    (
        "spelled_email",
        "|or |email |contact: ",
        "~~~~ [at] ~~~~~ [dot] com|~~~.~~~(at)~~~~~.org",
    ),
    (
        "spelled_email",
        "|or |write to ",
        "~~~~~ at ~~~~~~ dot net|~~~## at ~~~~ dot ~~~ dot edu",
    ),
    (
        "person_name",
        "Mr. |Mrs. |Dr. |my name is |Name: |signed by |patient |Regards,\n",
        _NAMES,
    ),
    (
        "person_name",
        "contact |Dear |ask for |Author: |Mrs |Frau ",
        f"{_NAMES}|^~~~ O'^~~~~",
    ),
    ("surname", "Mr |Dr. |with Ms. |Herr |Mme ", "^~~~~~|^~~~|^~~~~-^~~~~~|Mc^~~~~"),
    (
        "",
        "the key: |a secret: |token: |the key is ",
        "~~~~~~~~~|~~~~~~|(~~~~~~~~)|^~~~~~~",
    ),
    ("", "The name |a name like |contact with the |the author of ", _NAMES),
    ("", "|the |it is |with ", "~~~~~~#~~~~|^~~~~####|~~~-##-~~~"),
    ("", _NON_PII_PREFIXES, f"{_PHONES}|{_IDS}"),
    (
        "",
        _NON_PII_PREFIXES,
        f"{_BARE_PHONES}|{_BARE_IDS}|{_BARE_CARDS}|978-#-###-#####-#",
    ),
    ("", "|of |about |= |$", f"{_NUMBERS}|{_BARE_PHONES}|{_BARE_IDS}"),
    ("", "|of |the |and ", _BARE_CARDS),
    ("", "|in |code ", "^^##^^^^####^^^^|^^############"),
    ("", "|on |published |updated: |since ", _DATES),
    ("", "|the |in |all ", "19## ^~~~~ ^~~~|1# ^~~~~~ ^~~~~ ^~~~|# ^~~ ^~~~~~~"),
    ("", "|at |ratio |after ", "1#:##:##|#:#:#|0#:##:##:##"),
    ("", "|commit |sha256: |checksum=|id=|the ", _BARE_KEYS),
    (
        "",
        'mode=|Note: |colour: |title = "|https:',
        "~~~~~~~|^~~~~~~~|//~~~~~.org/~~~|####px",
    ),
    ("", "|the |see |we ", "look at ~~~~ dot ~~~~~|~~~~~ at ~~~~~.com (at once)"),
    ("", "|the |in |by |near |and |de |von ", _NAMES),
    ("", "|of |under the |. ", f"{_NAMES}|^~ ^~|^~~~~~~~~~~ ^~~~~~~~~~~~"),
)
_TEXT_PREFIXES = (
    "|Thanks for asking. |as we said before, |It was noted that\n|see below for more; "
)
_TEXT_SUFFIXES = "|.| and so on.|, as agreed|\nThat is all| (see above)"

# Context length, in code points, on each side of the point where a value is inserted.
_PASSAGE_LENGTH = 160


def generate_synthetic_examples(
    spark: SparkSession,
    count: int,
    seed: int = 0,
    cases: Sequence[ExampleSpec] = EXAMPLE_SPECS,
) -> DataFrame:
    """Generate ``count`` rows of ``text`` and its ``spans`` (``kind``, ``start``, ``end``).

    Each text contains one value, either PII or a look-alike, optionally preceded by context words.
    """
    null_context = dict.fromkeys(("before", "after"), lit(None).cast("string"))
    return _insert_synthetic_values(
        spark.range(count).withColumns(null_context), seed, cases
    )


def generate_injected_examples(
    docs: DataFrame,
    count: int,
    seed: int = 0,
    cases: Sequence[ExampleSpec] = EXAMPLE_SPECS,
) -> DataFrame:
    """Like ``generate_synthetic_examples``, but inject the values into passages of the documents.

    Any other candidate found in a passage serves as a hard negative from the corpus itself.
    Passages with digits, ``@``, ``:`` or ``=`` are excluded, since they may contain unlabelled PII.
    Passages are deduplicated and sampled by text hash, so the result is independent of
    partitioning. Built-in sentence templates are used if the corpus has too few passages, or none.
    """
    parse_count(count, "count")
    text, passage = col("text"), col("passage")
    text_hash = xxhash64(lit(seed), text)
    start = (
        pmod(xxhash64(text_hash), greatest(length(text) - 2 * _PASSAGE_LENGTH, lit(1)))
        + 1
    )
    # Sample during the scan, so only a small multiple of the required documents is processed.
    sample_df = (
        docs.where(pmod(text_hash, lit(max(docs.count(), 1))) < 2 * count)
        .select(
            substring(text, start.cast("int"), 2 * _PASSAGE_LENGTH).alias("passage")
        )
        .where(~passage.rlike("[0-9@:=]") & passage.contains(" "))
        .distinct()
        .orderBy(xxhash64(passage), passage)
        .limit(count)
    )
    split_pattern = rf"(?s)^(.{{0,{_PASSAGE_LENGTH}}} )(.*)"
    passages_df = sample_df.select(
        (row_number().over(Window.orderBy(xxhash64(passage), passage)) - 1).alias("id"),
        regexp_extract(passage, split_pattern, 1).alias("before"),
        regexp_extract(passage, split_pattern, 2).alias("after"),
    )
    return _insert_synthetic_values(
        docs.sparkSession.range(count).join(passages_df, "id", "left"), seed, cases
    )


def _insert_synthetic_values(
    context_df: DataFrame, seed: int, cases: Sequence[ExampleSpec]
) -> DataFrame:
    """Generate one example per ``id``, between the ``before`` and ``after`` text if present."""

    def choose_element(options: Column, *salts: Column | str) -> Column:
        row_hash = xxhash64(lit(seed), "id", *map(lit, salts))
        return bind_once(options, lambda items: items[pmod(row_hash, size(items))])

    def choose_alternative(options: Column, salt: str) -> Column:
        return choose_element(split(options, r"\|"), salt)

    def fill_placeholder(character: Column, index: Column) -> Column:
        return coalesce(
            choose_element(split(lookup(_PLACEHOLDERS, character), ""), index),
            character,
        )

    def fill_check_digit(value: Column) -> Column:
        variants = transform(
            split(lit(digits), ""), lambda d: replace(value, lit("!"), d)
        )
        return when(value.contains("!"), F.filter(variants, passes_luhn)[0]).otherwise(
            value
        )

    spec = col("case")
    leading_text = col("lead")
    value = col("value")
    template = split(choose_alternative(spec[2], "shape"), "")
    span = struct(
        spec[0].alias("kind"),
        length(leading_text).alias("start"),
        # Exclude the host that follows login credentials from the span.
        (length(leading_text) + length(substring_index(value, "@", 1))).alias("end"),
    )
    prefix = coalesce("before", choose_alternative(lit(_TEXT_PREFIXES), "opening"))
    suffix = concat_ws(" ", choose_alternative(lit(_TEXT_SUFFIXES), "closing"), "after")
    return (
        context_df.withColumn(
            "case", choose_element(lit([list(case) for case in cases]), "case")
        )
        .withColumns(
            {
                "lead": concat(prefix, choose_alternative(spec[1], "cue")),
                "value": bind_once(
                    array_join(transform(template, fill_placeholder), ""),
                    fill_check_digit,
                ),
            }
        )
        .select(
            concat(leading_text, value, suffix).alias("text"),
            F.filter(array(span), lambda s: s.kind != "").alias("spans"),
        )
    )
