"""Document fingerprints: bottom-k sketches of shingle hashes.

A text's shingles are its runs of five words. The sketch keeps the ``SKETCH_SIZE`` smallest
distinct hashes, which are a uniform sample of the shingles: two sketches estimate how alike their
texts are, how far one contains the other, and how many distinct shingles there are. The sketch
of a whole is the merge of the sketches of its parts, as long as their shingles are all the
whole's shingles.

Everything is a column expression; a text is hashed in its own row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
SKETCH_SIZE = 128
HASH_BITS = 48


def shingle_hashes(text: Column, n: int = SHINGLE_WORDS) -> Column:
    """Hashes of all runs of ``n`` lower-case words of a text, with repeats.

    A text of fewer words is one shingle. Null, empty and blank texts have none.
    """
    words = F.filter(F.split(F.lower(text), r"[\t-\r ]+"), lambda w: w != "")

    def shingles(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(hashes) - n, F.lit(0)))
        # Positions past a short text's end are null, which the hash skips.
        def run(i: Column) -> Column:
            return F.xxhash64(*[F.get(hashes, i + k) for k in range(n)])

        found = F.transform(starts, lambda i: F.shiftrightunsigned(run(i), 64 - HASH_BITS))
        return F.when(F.size(hashes) > 0, found).otherwise(F.array().cast("array<bigint>"))

    # transform over one element names the word hashes, so that they are computed once.
    hashed = F.array(F.transform(F.coalesce(words, F.array().cast("array<string>")), lambda w: F.xxhash64(w)))
    return F.get(F.transform(hashed, shingles), 0)


def sketch(text: Column, n: int = SHINGLE_WORDS, k: int = SKETCH_SIZE) -> Column:
    """The ``k`` smallest distinct shingle hashes of each whole text, ascending."""
    return F.slice(F.sort_array(F.array_distinct(shingle_hashes(text, n))), 1, k)


def merge(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """The sketch of two parts taken together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def distinct_shingles(a: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact for texts with fewer than ``k``."""
    estimate = (k - 1) * float(1 << HASH_BITS) / F.get(a, F.lit(k - 1))
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise(estimate)


def resemblance(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of all shingles of two texts that both have, from 0 to 1.

    Two texts without shingles are alike (1); one without and one with aren't (0).
    """
    union = merge(a, b, k)
    shared = F.size(F.array_intersect(F.array_intersect(union, a), b))
    return F.when(F.size(union) == 0, 1.0).otherwise(shared / F.size(union))


def containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has; 1 if it has none."""
    both = resemblance(a, b, k) * distinct_shingles(merge(a, b, k), k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), both / distinct_shingles(a, k)))


def fingerprint(a: Column) -> Column:
    """A sketch as text: 12 hexadecimal digits for each hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.lower(F.hex(h)), HASH_BITS // 4, "0")), "")
