"""Removing lines that repeat an earlier line of the corpus, exactly or nearly. Built-in functions only.

Occurrences travel as digests. A line is shuffled as text only if it may have an equal or a similar one.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    length,
    lit,
    md5,
    octet_length,
    posexplode,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
)

from wardworks.llm.documents import document_key, keyed_rows
from wardworks.llm.edit_distance import let
from wardworks.llm.edit_join import find_near_duplicate_lines, find_similar_pairs
from wardworks.operators.joins import join_sparse
from wardworks.operators.key_filter import split_by_keys
from wardworks.storage.scratch import materialize

# A short line may differ from its copy by a slip of the pen, a long one by a whole word.
MIN_EDITS = 2
MAX_EDITS = 12
MIN_CHARS = 16

_join_digests = partial(join_sparse, broadcast_share=1 / 8)


def dedup_lines(
    docs: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Each row's `doc_id` and remaining `text`, its `n_lines` and `n_removed`, and the list of `removed` lines.

    See `repeated_lines` for which lines go. A text that loses none is unchanged; a null text stays null and has
    no lines.
    """
    repeats = find_repeated_lines(docs, max_edits, min_chars)
    detail = struct("line_no", "source_doc_id", "source_line_no", "edits", "n_links")
    removals = materialize(
        repeats.groupBy("document").agg(
            sort_array(collect_list(detail)).alias("removed")
        )
    )
    rows = docs.select(document_key(), col("text").cast("string").alias("text"))
    removed = coalesce("removed", array())
    return join_sparse(rows, removals, ["document"], "left").select(
        "document.doc_id",
        _remove_lines(col("text"), col("removed.line_no")).alias("text"),
        coalesce(_count_lines(col("text")), lit(0)).cast("long").alias("n_lines"),
        size(removed).cast("long").alias("n_removed"),
        removed.alias("removed"),
    )


def drop_repeated_lines(
    docs: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS
) -> DataFrame:
    """The documents with all their columns, less their `repeated_lines`. One that had no other content goes.

    As sources and links are not reported, the search for a line ends with the first earlier one that is similar.
    """
    occurrences, copied, comparable = _build_line_index(docs, min_chars)
    later = find_near_duplicate_lines(comparable, max_edits, min_edits=MIN_EDITS)
    # A line with a similar one before it keeps no occurrence; any other keeps its first.
    keepers = materialize(
        copied.unionByName(later, allowMissingColumns=True)
        .groupBy("line_id")
        .agg(when(bool_and(col("first").isNotNull()), F.min("first")).alias("kept"))
    )
    repeats = _join_digests(occurrences, keepers, ["line_id"]).filter(
        ~col("kept").eqNullSafe(_place())
    )
    removals = materialize(
        repeats.groupBy("document").agg(collect_list("line_no").alias("removed"))
    )
    marked = join_sparse(keyed_rows(docs), removals, ["document"], "left")
    text = _remove_lines(col("row.text").cast("string"), col("removed"))
    # The one-row generator keeps the filter from rebuilding the text a second time.
    cleaned = marked.select("row", "removed", explode(array(text)).alias("text"))
    kept = cleaned.filter(col("removed").isNull() | _has_content(col("text")))
    return kept.select(col("row").withField("text", col("text")).alias("row")).select(
        "row.*"
    )


def find_repeated_lines(
    docs: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS
) -> DataFrame:
    """The `document` and `line_no`, from 0, of every line that repeats an earlier one.

    Lines end at `\\n` and are ordered by `doc_id`, null first, then by their place in the text. Texts that tie on
    their id are ordered by a hash; rows equal in id and text are one document. Blank lines never repeat. Another
    line repeats an earlier one that is equal, or similar if both have `min_chars` characters: shorter lines, such as
    "1." and "2.", are close without being copies. Similar lines are within one edit per twelve characters of the
    shorter one; that allowance is at least `MIN_EDITS` and at most `max_edits`.

    `source_doc_id` and `source_line_no` name the earliest such line, and `edits` is the distance to it. `n_links`
    counts the different lines, earlier or later, that are similar to this one.
    """
    occurrences, copied, comparable = _build_line_index(docs, min_chars)
    # A line's id holds its first place, so the links, which can far outnumber the lines, need no join to find it.
    placed = comparable.select(struct("line_id", "place").alias("line_id"), "line")
    links = find_similar_pairs(placed, max_edits, min_edits=MIN_EDITS)
    both_ways = links.union(links.select("other_id", "line_id", "edits"))

    similar = both_ways.select(
        "line_id.line_id", col("other_id.place").alias("first"), "edits"
    )
    equal = copied.select("line_id", "first", lit(0).alias("edits"))
    sources = materialize(
        similar.unionByName(equal)
        .groupBy("line_id")
        .agg(
            F.min(struct("first", "edits")).alias("source"),
            count_if(col("edits") > 0).alias("n_links"),
        )
        .select("line_id", "source.first", "source.edits", "n_links")
    )
    return (
        _join_digests(occurrences, sources, ["line_id"])
        .filter(col("first") < _place())
        .select(
            "document",
            "line_no",
            col("first.document.doc_id").alias("source_doc_id"),
            col("first.line_no").alias("source_line_no"),
            "edits",
            "n_links",
        )
        .distinct()
    )


def _build_line_index(
    docs: DataFrame, min_chars: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All occurrences as digests, and the `first` occurrence of each line that has several.

    Then the distinct lines that have `min_chars` characters, with their text and first `place`.
    """
    lines = _lines(docs)
    occurrences = materialize(lines.drop("line"))
    recurring = materialize(
        occurrences.groupBy("line_id").count().filter(col("count") > 1).drop("count")
    )
    placed = lines.select("line_id", "line", _place().alias("place"))
    maybe_copied, single = split_by_keys(
        placed, recurring, ["line_id"], recurring.count()
    )
    shared = maybe_copied.groupBy("line_id", "line").agg(
        F.min("place").alias("place"), count("*").alias("n")
    )
    shared = materialize(shared, compression="zstd")
    copied = shared.filter(col("n") > 1).select("line_id", col("place").alias("first"))
    return (
        occurrences,
        copied,
        single.union(shared.drop("n")).filter(length("line") >= min_chars),
    )


def _place() -> Column:
    return struct("document", "line_no")


def _lines(docs: DataFrame) -> DataFrame:
    """Every `line` that is not blank, with its place and its 128-bit `line_id`."""
    texts = docs.select(document_key(), col("text").cast("string").alias("text"))
    lines = texts.select(
        "document", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    return lines.filter(_has_content(col("line"))).withColumn(
        "line_id", unhex(md5("line"))
    )


def _has_content(text: Column) -> Column:
    return text.rlike(r"\S")


def _count_lines(text: Column) -> Column:
    return octet_length(text) - octet_length(replace(text, lit("\n"))) + 1


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def remaining(lines: Column) -> Column:
        kept = array_except(sequence(lit(0), size(lines) - 1), line_numbers)
        return array_join(transform(kept, lambda number: lines[number]), "\n")

    return when(line_numbers.isNull(), text).otherwise(
        let(split(text, "\n"), remaining)
    )
