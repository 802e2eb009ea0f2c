"""Character unigram and bigram counts, bit-packed for fast comparison between lines.

N-grams are hashed into bins, and each bin's count is encoded in four bits so that consecutive counts differ by one bit.
The Hamming distance is therefore a lower bound on the number of unigrams, or bigrams, that two lines do not share.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    bit_or,
    call_function,
    col,
    explode,
    floor,
    get,
    length,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    size,
    split,
    when,
    zip_with,
)

from wardworks.operators.frames import scalar

_BINS_PER_WORD = 16
_SINGLE_BINS = 128
_PAIR_BINS = 512
_CHARS_PER_TASK = 1_000_000


def gram_counts(lines: DataFrame, ignored: str = "") -> DataFrame:
    """Return packed unigram (`singles`) and bigram (`pairs`) counts for each `line_id`.

    `lines` must be materialized and distinct. Characters in `ignored` are excluded from the unigram counts.
    """
    num_partitions = math.ceil(
        (scalar(lines, F.sum(length("line"))) or 1) / _CHARS_PER_TASK
    )
    start = explode(sequence(lit(0), size("characters") - 1)).alias("start")
    char, next_char = (get("characters", col("start") + offset) for offset in (0, 1))
    unigram_bin = when(
        ~F.ascii(char).isin([0, *map(ord, ignored)]),
        pmod(F.ascii(char), lit(_SINGLE_BINS)),
    )
    bigram_bin = when(
        next_char.isNotNull(),
        _SINGLE_BINS + pmod(F.hash(char, next_char), lit(_PAIR_BINS)),
    )

    code = (
        call_function("shiftright", lit(0xF0), (col("count") % 8).cast("int"))
        .bitwiseAND(0xF)
        .cast("long")
    )
    bits = call_function("shiftleft", code, col("bin") % _BINS_PER_WORD * 4)

    def pack_words(first_bin: int, num_bins: int) -> Column:
        word_indices = range(
            first_bin // _BINS_PER_WORD, (first_bin + num_bins) // _BINS_PER_WORD
        )
        return array(
            *(
                bit_or(when(col("word") == i, col("bits")).otherwise(0))
                for i in word_indices
            )
        )

    # All later aggregations group by line_id, so the exploded per-character rows are never shuffled.
    return (
        lines.repartition(num_partitions, "line_id")
        .select("line_id", split(make_valid_utf8("line"), "").alias("characters"))
        .select("*", start)
        .select("line_id", explode(array(unigram_bin, bigram_bin)).alias("bin"))
        .groupBy("line_id", "bin")
        .count()
        .groupBy("line_id", floor(col("bin") / _BINS_PER_WORD).alias("word"))
        .agg(bit_or(bits).alias("bits"))
        .groupBy("line_id")
        .agg(
            pack_words(0, _SINGLE_BINS).alias("singles"),
            pack_words(_SINGLE_BINS, _PAIR_BINS).alias("pairs"),
        )
    )


def count_diff_lower_bound(left_counts: Column, right_counts: Column) -> Column:
    """Return a lower bound on the difference between two lines' unigram (`singles`) or bigram (`pairs`) counts.

    An insertion or deletion changes at most one unigram and three bigrams; a substitution changes at most two and four.
    """
    bit_diffs = zip_with(
        left_counts, right_counts, lambda left, right: bit_count(left.bitwiseXOR(right))
    )
    return aggregate(bit_diffs, lit(0), lambda acc, x: acc + x)
