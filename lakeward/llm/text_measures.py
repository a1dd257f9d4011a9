"""Per-text metrics for heuristic quality filters, computed as a Spark SQL expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeward.functions.expressions import ColumnOrName, let, make_struct
from lakeward.llm.words import RAW_WORD_PATTERN, raw_words, window_starts

_SYMBOL_PATTERN = "[#*$%&|<>]"
_NGRAM_SIZE = 5


def text_measures(text: ColumnOrName) -> Column:
    """Return a struct of counts over the full ``text``, all 0 if it is null.

    ``n_words`` counts words and ``word_chars`` their code points. ``n_symbols`` counts characters
    typical of markup. ``n_dup_lines`` counts lines that contain a word and duplicate an earlier
    line. ``n_repeat_words`` counts words covered by a 5-gram that occurs more than once.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(RAW_WORD_PATTERN))

    def build_metrics(words: Column) -> Column:
        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_dup_lines": let(lines, _count_duplicates),
            "n_repeat_words": let(_word_ngrams(words), _count_words_in_repeated_ngrams),
        }
        return make_struct(
            **{name: count.cast("long") for name, count in metrics.items()}
        )

    return let(raw_words(text), build_metrics)


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _word_ngrams(words: Column) -> Column:
    return F.transform(
        window_starts(F.size(words) - _NGRAM_SIZE + 1),
        lambda start: F.concat_ws(
            " ", *(words[start + offset] for offset in range(_NGRAM_SIZE))
        ),
    )


def _count_words_in_repeated_ngrams(windows: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    Sorting makes duplicate n-grams adjacent. Most texts have no duplicates and skip the sort.
    """

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def has_duplicate(entry: Column, i: Column) -> Column:
            prev_ngram, next_ngram = (
                F.get(sorted_ngrams, i + offset)["window"] for offset in (-1, 1)
            )
            return (entry["window"] == prev_ngram) | (entry["window"] == next_ngram)

        return F.sort_array(F.filter(sorted_ngrams, has_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        word_counts = F.transform(
            starts,
            lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(_NGRAM_SIZE)),
        )
        return F.aggregate(word_counts, F.lit(0), lambda acc, count: acc + count)

    sorted_ngrams = F.sort_array(
        F.transform(windows, lambda window, i: make_struct(window=window, start=i))
    )
    return F.when(_count_duplicates(windows) == 0, 0).otherwise(
        let(let(sorted_ngrams, find_duplicate_starts), count_covered_words)
    )
