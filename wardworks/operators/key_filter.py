"""A split-block Bloom filter (Putze, Sanders and Singler, 2007), built as a bounded-size table with Spark built-ins.

Each key hashes to one block (a table row) and sets one bit in each of its words. Spark injects its own runtime filters
only when there is a selective predicate, and never on the side whose unmatched rows the join must preserve.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    getbit,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from wardworks.functions.logic import all_of, holds
from wardworks.storage.scratch import checkpoint

# Caps the bitset at 32 MB. The false positive rate is about 2% at 30 million keys and 50% at 80 million.
MAX_BLOCKS = 1 << 19
MAX_USEFUL_KEYS = 80_000_000

_KEYS_PER_BLOCK = 32
FULL_AT_KEYS = MAX_BLOCKS * _KEYS_PER_BLOCK

_WORDS = [f"_filter_word_{i}" for i in range(8)]
_BLOCK = "_filter_block"


def split_by_keys(
    rows: DataFrame, members: DataFrame, keys: Sequence[str], expected_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches against `members`, without shuffling `rows`.

    The key columns must have the same types on both sides. `expected_keys` sizes the Bloom filter: underestimating
    it increases false positives but never causes false negatives.
    """
    num_blocks = min(MAX_BLOCKS, expected_keys // _KEYS_PER_BLOCK + 1)
    # Align blocks with shuffle partitions: if `members` was grouped by key, each block is shuffled from one partition.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_id = pmod(
        F.hash(*keys), lit(num_blocks - num_blocks % num_partitions or num_blocks)
    )
    bit_positions = {
        word: shiftright(xxhash64(*keys), 6 * i).bitwiseAND(63)
        for i, word in enumerate(_WORDS)
    }

    one = lit(1).cast("long")
    words = (
        bit_or(call_function("shiftleft", one, pos)).alias(word)
        for word, pos in bit_positions.items()
    )
    filter_df = checkpoint(members.groupBy(block_id.alias(_BLOCK)).agg(*words))

    probed_df = rows.join(broadcast(filter_df), block_id == col(_BLOCK), "left")
    might_match = holds(
        all_of(getbit(word, pos) == 1 for word, pos in bit_positions.items())
    )
    return probed_df.filter(might_match).drop(_BLOCK, *_WORDS), probed_df.filter(
        ~might_match
    ).drop(_BLOCK, *_WORDS)
