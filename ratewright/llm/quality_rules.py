"""Rule-based quality filters, in built-in functions only: figures of one text, and lines that a host repeats."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    count_distinct,
    crc32,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from ratewright.llm.frames import (
    let,
    evaluate_once,
    aggregate_by_key,
    unique_column_name,
    text_or_empty,
)
from ratewright.session import checkpoint

_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"
_SYMBOL_PATTERN = r"[#*$%&|<>]"


@dataclass(frozen=True)
class QualityThresholds:
    """When a text fails on its own, when a line is boilerplate, and when too little is left without it."""

    min_words: int = 50
    max_repeat_percent: int = 50
    # A line goes if more of a host's documents have it than both of these allow.
    max_line_documents: int = 5
    max_line_share: float = 0.001
    # A document is depleted if it lost a line and keeps less than either of these, in normalised characters.
    min_kept_chars: int = 150
    min_kept_share: float = 0.3


def apply_quality_rules(
    documents: DataFrame,
    limits: QualityThresholds = QualityThresholds(),
    *,
    host: str = "source",
) -> DataFrame:
    """Add the columns of ``measure_texts`` and ``remove_frequent_lines``, and ``kept`` if neither objects."""
    judged = remove_frequent_lines(
        with_text_metrics(documents, limits), limits, host=host
    )
    return judged.withColumn("kept", ~col("base_failed") & ~col("depleted"))


def with_text_metrics(
    documents: DataFrame, limits: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Add each text's own figures, replacing columns of the same names. A null text counts as empty.

    - ``n_words`` between ASCII white space, and the ``word_chars`` in them;
    - ``n_symbols``, the characters of ``#*$%&|<>``;
    - ``n_dup_lines``, the lines with a word that equal an earlier line;
    - ``n_repeat_words``, the words in runs of three that occur twice or more;
    - ``base_failed``, if there are too few words or too many of them are repeats.
    """
    text = text_or_empty()
    words = unique_column_name(documents, "words")
    figures = unique_column_name(documents, "figures")
    lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(_NON_WHITESPACE_PATTERN)
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
        "n_dup_lines": let(
            lines, lambda worded: size(worded) - size(array_distinct(worded))
        ),
        "n_repeat_words": let(col(words), _measure_trigram_repetition),
    }
    together = struct(
        *(count.cast("long").alias(name) for name, count in counts.items())
    )
    split = documents.withColumn(
        words, array_remove(F.split(text, _WHITESPACE_PATTERN), "")
    )
    measured = split.withColumn(figures, evaluate_once(together))
    measured = measured.withColumns({name: col(figures)[name] for name in counts}).drop(
        words, figures
    )
    repetitive = 100 * col("n_repeat_words") > limits.max_repeat_percent * col(
        "n_words"
    )
    return measured.withColumn(
        "base_failed", (col("n_words") < limits.min_words) | repetitive
    )


def remove_frequent_lines(
    documents: DataFrame,
    limits: QualityThresholds = QualityThresholds(),
    *,
    host: str = "source",
) -> DataFrame:
    """Remove the lines that too many distinct documents of one host have, such as menus and footers.

    Lines are compared by a hash that ignores case, spacing and the values of numbers. Documents are
    distinct if their texts are: copies and repeated rows count once and share their result, so nothing
    is removed merely because it was copied. Null hosts form one host, and a null text stays null.

    Every row gains ``n_removed_lines``, ``n_removed_chars``, ``depleted`` and ``clean_text``, which
    replace columns of the same names. Texts are shuffled only if ``clean_text`` or ``text`` is used.
    """
    text = text_or_empty()
    site = xxhash64(col(host).cast("string"))
    identity = struct(
        xxhash64(site, text).alias("hash"), crc32(text.cast("binary")).alias("checksum")
    )
    # Generated code would otherwise hash the whole text again for each of its lines.
    pages = documents.select(
        site.alias("site"), evaluate_once(identity).alias("page"), text.alias("text")
    )
    lines = pages.select(
        "site", "page", posexplode(F.split("text", "\n")).alias("place", "line")
    )
    hashed = let(
        _normalise_line(col("line")),
        lambda line: array(struct(xxhash64("site", line), length(line))),
    )
    lines = lines.select(
        "site", "page", "place", inline(hashed).alias("line", "n_chars")
    ).filter("n_chars > 0")
    lines = checkpoint(lines.distinct())

    allowed = greatest(
        count_distinct("page") * limits.max_line_share, lit(limits.max_line_documents)
    )
    allowances = aggregate_by_key(lines, "site", allowed.alias("allowed"))
    spread = lines.groupBy("site", "line").agg(count_distinct("page").alias("pages"))
    spread = spread.filter(col("pages") > limits.max_line_documents).join(
        allowances, "site"
    )
    frequent = spread.filter(col("pages") > col("allowed")).select(
        "line", lit(True).alias("frequent")
    )

    page = unique_column_name(documents, "page")
    loss = unique_column_name(documents, "loss")
    summary = struct(
        collect_list(when(col("frequent"), col("place"))).alias("places"),
        F.sum(when(col("frequent"), col("n_chars"))).alias("removed"),
        F.sum("n_chars").alias("total"),
    )
    losses = aggregate_by_key(
        lines.join(frequent, "line", "left"), "page", summary
    ).toDF(page, loss)
    places, removed, total = (
        col(loss)[name] for name in ("places", "removed", "total")
    )
    needed = greatest(total * limits.min_kept_share, lit(limits.min_kept_chars))
    results = {
        "n_removed_lines": coalesce(array_size(places), lit(0)).cast("long"),
        "n_removed_chars": coalesce(removed, lit(0)),
        "depleted": coalesce(total - removed < needed, lit(False)),
        "clean_text": when(removed > 0, _remove_lines(text, places)).otherwise(
            col("text")
        ),
    }
    joined = documents.withColumn(page, identity).join(
        losses.filter(removed > 0), page, "left"
    )
    return joined.withColumns(results).drop(page, loss)


def _normalise_line(line: Column) -> Column:
    """Lower case, with single spaces and 0 for every number. Most lines need only the first, which is cheap."""
    tidied = regexp_replace(
        regexp_replace(line, "[0-9]+", "0"), _WHITESPACE_PATTERN, " "
    )
    return lower(
        trim(
            when(line.rlike(r"[0-9\x09-\x0D]") | line.contains("  "), tidied).otherwise(
                line
            )
        )
    )


def _measure_trigram_repetition(words: Column) -> Column:
    """Sorting the 64-bit hashes of all runs of three words puts equal runs side by side."""

    def covered(runs: Column) -> Column:
        def has_twin(run: Column, place: Column) -> Column:
            return (run["hash"] == get(runs, place - 1)["hash"]) | (
                run["hash"] == get(runs, place + 1)["hash"]
            )

        spans = transform(
            F.filter(runs, has_twin),
            lambda run: sequence(run["start"], run["start"] + 2),
        )
        return size(array_distinct(flatten(spans)))

    def count(hashes: Column) -> Column:
        runs = transform(
            hashes,
            lambda value, start: struct(value.alias("hash"), start.alias("start")),
        )
        return when(
            size(array_distinct(hashes)) < size(hashes), let(sort_array(runs), covered)
        ).otherwise(0)

    starts = sequence(lit(0), size(words) - 3)
    hashes = transform(
        starts, lambda start: xxhash64(words[start], words[start + 1], words[start + 2])
    )
    return when(size(words) > 3, let(hashes, count)).otherwise(0)


def _remove_lines(text: Column, places: Column) -> Column:
    def rest(lines: Column) -> Column:
        kept = array_except(sequence(lit(0), size(lines) - 1), places)
        return array_join(transform(kept, lambda place: lines[place]), "\n")

    return let(F.split(text, "\n"), rest)
