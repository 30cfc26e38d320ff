"""Order MinHash fingerprints: signatures that follow edit distance, built from SQL functions alone.

The k-mers of a text are runs of three words, numbered by occurrence so that
repeats count. A hash deals them into bins and orders each bin. A bin's two
smallest are put back into text order and hashed as a tuple, so a signature
changes both when content changes and when it moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BREAKS = r"[\x20\x09-\x0D]+"
WORDS = 3
TUPLE = 2
# A packed k-mer is a hash of 38 bits, of which the top 6 name one of 64 bins, and a position of 26 bits.
POSITION_BITS = 26
_HASH = f"{(1 << 38) - 1}L"
_POSITION = f"{(1 << POSITION_BITS) - 1}L"


def with_fingerprint(docs: DataFrame, text: str = "text", fingerprint: str = "fingerprint") -> DataFrame:
    """Add array column ``fingerprint``, one entry for each bin that holds a k-mer.

    Equal texts have equal fingerprints. A text of fewer than three words is
    one k-mer, and one without words (or null) has an empty fingerprint. An
    existing column of that name is replaced.
    """
    steps = {
        "_words": f"filter(split(coalesce(`{text}`, ''), r'{BREAKS}'), w -> w != '')",
        # K-mers sorted by hash, then position: equal ones are neighbours.
        "_kmers": f"""sort_array(transform(
            if(size(_words) = 0, array(), sequence(0, greatest(size(_words) - {WORDS}, 0))),
            i -> shiftleft(xxhash64(slice(_words, i + 1, {WORDS})), {POSITION_BITS}) | i))""",
        "_runs": f"""filter(if(size(_kmers) = 0, array(), sequence(0, size(_kmers) - 1)),
            i -> i = 0 or shiftright(_kmers[i], {POSITION_BITS}) != shiftright(_kmers[i - 1], {POSITION_BITS}))""",
        # Each occurrence of a k-mer gets a hash of its own.
        "_numbered": f"""sort_array(flatten(transform(_runs, (first, run) -> transform(
            slice(_kmers, first + 1, coalesce(get(_runs, run + 1), size(_kmers)) - first),
            (kmer, n) -> shiftleft(xxhash64(shiftright(kmer, {POSITION_BITS}), n), {POSITION_BITS}) | (kmer & {_POSITION})))))""",
        "_smallest": f"filter(_numbered, (x, i) -> i < {TUPLE} or shiftright(x, 58) != shiftright(_numbered[i - {TUPLE}], 58))",
        "_bins": """filter(if(size(_smallest) = 0, array(), sequence(0, size(_smallest) - 1)),
            i -> i = 0 or shiftright(_smallest[i], 58) != shiftright(_smallest[i - 1], 58))""",
        fingerprint: f"""transform(_bins, (first, bin) -> concat(
            lpad(hex(shiftright(_smallest[first], 58) & 63), 2, '0'),
            right(hex(xxhash64(transform(
                array_sort(transform(
                    slice(_smallest, first + 1, coalesce(get(_bins, bin + 1), size(_smallest)) - first),
                    x -> struct(x & {_POSITION} as place, shiftright(x, {POSITION_BITS}) & {_HASH} as kmer))),
                x -> x.kmer))), 8)))""",
    }
    kept = docs.drop(fingerprint)
    for name, step in steps.items():
        kept = kept.withColumn(name, F.expr(step))
    return kept.drop(*[name for name in steps if name != fingerprint])


def likeness(a: Column, b: Column) -> Column:
    """Share of equal entries among the bins that either fingerprint fills; 1 for two empty ones."""
    bins = F.array_union(F.transform(a, lambda x: F.left(x, F.lit(2))), F.transform(b, lambda x: F.left(x, F.lit(2))))
    return F.when(F.size(bins) == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / F.size(bins))
