"""Document fingerprints by consistent weighted sampling (Ioffe, 2010), in SQL functions alone.

A text is a bag of lower-cased words, each weighted by its count. Two fingerprints agree in a sample
with a probability equal to the generalised Jaccard similarity of the bags: the sum of the smaller
weights over the sum of the larger.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_repeat,
    array_size,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    get,
    length,
    lit,
    lower,
    lpad,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from wikiloom.functions.text import words

NUM_SAMPLES = 64
# Hex digits per sample. Different samples look alike once in 65,536 times.
DIGITS_PER_SAMPLE = 4

# The lowest draw of a text of n words is above this over n in one of 70 billion samples.
_CEILING = 25.0


def weighted_fingerprints(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), samples: int = NUM_SAMPLES
) -> DataFrame:
    """For every row its ``keys`` and a ``fingerprint`` of ``DIGITS`` hex digits per sample.

    Equal texts have equal fingerprints; null and blank texts share one that resembles no other.
    Words are counted within their row and reduced in the same task, so at most one row per document
    is shuffled. Up to about 90 samples, all of that is one generated loop.

    Repeated rows and null keys each get their row, other columns are ignored, and no rows give
    none.
    """
    names = [f"key_{number}" for number in range(len(keys))]
    text = coalesce("text", lit(""))
    hashes = transform(words(lower(text)), lambda word: xxhash64(word))
    bags = docs.select(
        *(col(key).alias(name) for key, name in zip(keys, names, strict=True)),
        xxhash64(text).alias("digest"),
        sort_array(hashes).alias("terms"),
    )
    lowest = [expr(f"min({_sample_value_sql(sample)})") for sample in range(samples)]
    sampled = (
        _weighted_terms(bags)
        .groupBy(*names, "digest")
        .agg(
            array(*lowest).alias("draws"),
            count_if("is_first").cast("int").alias("rows"),
        )
    )
    fingerprint = lower(array_join(transform("draws", _hash_to_hex), ""))
    return sampled.select(
        *(col(name).alias(key) for key, name in zip(keys, names, strict=True)),
        explode(array_repeat(fingerprint, "rows")).alias("fingerprint"),
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """The share of samples in which two fingerprints agree; null if either is null."""
    first, second = (
        regexp_extract_all(side, lit("." * DIGITS_PER_SAMPLE), 0)
        for side in (left, right)
    )
    agreeing = F.filter(zip_with(first, second, lambda a, b: a == b), lambda same: same)
    return array_size(agreeing) * DIGITS_PER_SAMPLE / length(left)


def _weighted_terms(bags: DataFrame) -> DataFrame:
    """One row per run of equal ``terms``, with its ``term`` and ``weight``; nulls for none."""
    terms = col("terms")
    ends = transform(
        terms, lambda term, at: when(~term.eqNullSafe(get(terms, at + 1)), at + 1)
    )
    runs = bags.withColumn("ends", array_compact(ends)).select(
        "*", posexplode_outer("ends").alias("run", "end")
    )
    start = coalesce(get("ends", col("run") - 1), lit(0))
    return runs.withColumns(
        {
            "term": get(terms, col("end") - 1),
            "weight": (col("end") - start).cast("double"),
            "is_first": start == 0,
            "ceiling": try_divide(lit(_CEILING), size(terms)),
        }
    )


def _sample_value_sql(sample: int) -> str:
    """SQL for a term's value in one sample: exponential with rate ``weight``. The lowest wins.

    The method draws r and c from Gamma(2, 1) and b from (0, 1), takes the step
    t = floor(ln(weight) / r + b), and gives c / exp(r (t - b + 1)). Here c = -ln(x y), r = -ln(u v)
    and b = -ln(u) / r for uniform x, y, u and v, which have exactly those distributions. The value
    depends only on the term and its step, so it stands for that pair in the fingerprint.

    Logarithms are most of the cost. A weight of 1 always has step 0, and a value is left null where
    a bound without any shows it to be above the ``ceiling``.
    """
    u, v, x, y = *_uniform_pair_sql(2 * sample), *_uniform_pair_sql(2 * sample + 1)
    step = f"floor(ln({u} / weight) / ln({u} * {v}))"
    value = f"-ln({x} * {y}) * {v} * if(weight = 1D, 1D, pow({u} * {v}, {step}))"
    may_win = f"(1D - {x} * {y}) * {v} * if(weight = 1D, 1D, {u}) < ceiling * weight"
    return f"if({may_win}, {value}, NULL)"


def _uniform_pair_sql(stream: int) -> list[str]:
    """SQL for two numbers in (0, 1) that depend only on the term and the stream."""
    bits = f"xxhash64(term, {stream})"
    halves = f"shiftrightunsigned({bits}, 32)", f"({bits} & {2**32 - 1}L)"
    return [f"(({half} + 0.5D) * {2.0**-32}D)" for half in halves]


def _hash_to_hex(draw: Column) -> Column:
    return lpad(
        F.hex(pmod(xxhash64(draw), lit(16**DIGITS_PER_SAMPLE))), DIGITS_PER_SAMPLE, "0"
    )
