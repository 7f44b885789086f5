"""64-bit SimHash fingerprints, which differ in few bits for similar texts (Charikar, 2002)."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from macroloom.llm.columns import null_to_empty
from macroloom.options import parse_count

SHINGLE_WORDS = 3
_HASH_SEED = 42


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash fingerprint of the full text as a ``bigint``.

    ASCII letters are lower-cased, and the text is split on ASCII whitespace into word shingles,
    keeping duplicates. A bit is set if it is set in the XXH64 hashes of more than half the
    shingles. A text shorter than ``shingle_words`` forms a single shingle. Null or blank text has
    no shingles and gets fingerprint 0.
    """
    parse_count(shingle_words, "shingle_words")

    @arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(value.as_py(), shingle_words) for value in texts], pa.int64()
        )

    return compute_fingerprints(null_to_empty(text).cast("binary"))


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words, strict=False))
    hashes = b"".join(map(xxhash.xxh64_digest, shingles, repeat(_HASH_SEED)))
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
    majority_bits = bits.sum(axis=0, dtype=np.int32) > len(bits) // 2
    return int.from_bytes(np.packbits(majority_bits).tobytes(), "big", signed=True)
