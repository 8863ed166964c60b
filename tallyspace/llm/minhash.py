"""Document fingerprints by one-permutation MinHash, in column expressions alone.

Each five-word shingle is hashed once.  The hash picks a bin and a value, and every bin keeps its
smallest value.  An empty bin asks other bins, drawn at random but in the same order for all documents,
until one has a value, so that borrowed values of two texts agree as often as others do.  Only the low-order
bits of each bin are stored; :func:`likeness` takes out the agreement that so few bits show by chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS_LOG2 = 7
BINS = 2**BINS_LOG2
STORED_BITS = 8
DRAWS = 8
DIGITS = STORED_BITS // 4
SPACE = " \t\n\x0b\x0c\r"


def with_fingerprint(docs: DataFrame, text: str, name: str, shingle_words: int = 5) -> DataFrame:
    """``docs`` and a column ``name``: the fingerprint of the column ``text``, two hex digits for each bin.

    Words end at ASCII white space.  A text of fewer words is one shingle, and null counts as empty.  Equal
    texts have equal fingerprints.  Columns whose names begin with ``name`` are replaced.
    """
    words, values, bins = f"{name}_words", f"{name}_values", f"{name}_bins"

    def bin_of(x: Column) -> Column:  # from -BINS / 2, in the order of the sorted hashes
        return F.shiftright(x, 64 - BINS_LOG2)

    def shingle(i: Column) -> Column:  # get() gives null past the end, which the hash passes over
        return F.xxhash64(*(F.get(words, i + k) for k in range(shingle_words)))

    def is_first_of_bin(x: Column, i: Column) -> Column:
        return (i == 0) | (bin_of(x) != bin_of(F.get(values, i - 1)))

    def value_of(j: Column) -> Column:
        return F.get(values, F.array_position(bins, j).cast("int") - 1)

    def own_or_borrowed(j: Column) -> Column:
        asked = (F.pmod(F.hash(j, F.lit(i)), F.lit(BINS)) - BINS // 2 for i in range(DRAWS))
        return F.coalesce(value_of(j), *(value_of(k.cast("long")) for k in asked), borrowed_from_few(j))

    def borrowed_from_few(j: Column) -> Column:  # goes on through all bins, again in an order of bin j's own
        return F.array_min(F.transform(values, lambda x: F.struct(F.hash(bin_of(x), j).alias("place"), x.alias("value"))))["value"]

    plain = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE))
    docs = docs.withColumn(words, F.transform(F.split(plain, r"[\x20\x09-\x0D]+"), lambda w: F.xxhash64(w)))
    last = F.greatest(F.size(words) - shingle_words, F.lit(0))
    docs = docs.withColumn(values, F.sort_array(F.transform(F.sequence(F.lit(0), last), shingle)))
    docs = docs.withColumn(values, F.filter(values, is_first_of_bin)).withColumn(bins, F.transform(values, bin_of))
    every = F.transform(F.sequence(F.lit(-BINS // 2).cast("long"), F.lit(BINS // 2 - 1).cast("long")), own_or_borrowed)
    every = F.when(F.size(values) == BINS, F.col(values)).otherwise(every)
    digits = F.transform(every, lambda x: F.lpad(F.hex(x.bitwiseAND(2**STORED_BITS - 1)), DIGITS, "0"))
    return docs.withColumn(name, F.array_join(digits, "")).drop(words, values, bins)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share, from 0 to 1, of all shingles of two texts that both have, from their fingerprints."""
    same = F.filter(
        F.sequence(F.lit(0), F.lit(BINS - 1)),
        lambda i: F.substring(a, i * DIGITS + 1, DIGITS) == F.substring(b, i * DIGITS + 1, DIGITS),
    )
    by_chance = 2.0**-STORED_BITS
    return F.greatest((F.size(same) / BINS - by_chance) / (1 - by_chance), F.lit(0.0))
