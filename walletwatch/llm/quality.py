"""Quality rules: a table of thresholds, compiled into one expression of built-in functions.

Each document is measured and judged where it is read. Nothing is shuffled and no Python runs on executors.
"""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    call_function,
    coalesce,
    flatten,
    get,
    inline,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from walletwatch.llm.corpus import WORD_PATTERN, bind_once, text_or_empty

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_stop_words",
    "n_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)
SYMBOL_PATTERN = r"[#*$%&|<>]"
BULLET_LINE_PATTERN = r"\A\s*+[-*•]\s"
ELLIPSIS_LINE_PATTERN = r"(\.\.\.|…)\s*+\z"
REPEAT_WINDOW = 3

# The commonest function words of English, French, German and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as be by this at are from
    de la le et les en des un du une que est pour qui dans sur par au pas avec
    der die und in den von zu das mit sich des für auf ist im dem nicht ein als eine
    de la que el en y del los se las un por una no con su para es al lo
    """.split())


class Rule(NamedTuple):
    """Bounds, both included, on one of `MEASURES` or on its ratio to the measure `per`."""

    name: str
    measure: str
    per: str | None = None
    lowest: float | None = None
    highest: float | None = None

    def is_broken(self, measures: Column) -> Column:
        """Whether a struct of measures is out of bounds. A ratio of zero to zero breaks no rule."""
        value = measures[self.measure]
        unit = measures[self.per] if self.per else lit(1)
        too_low = lit(False) if self.lowest is None else value < unit * self.lowest
        too_high = lit(False) if self.highest is None else value > unit * self.highest
        return too_low | too_high


BASE_RULES = (
    Rule("length", "n_words", lowest=50),
    Rule("repeated_words", "n_repeat_words", per="n_words", highest=0.5),
)
PROSE_RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", per="n_words", lowest=3, highest=12),
    Rule("symbols", "n_symbols", per="n_words", highest=0.1),
    Rule("stop_words", "n_stop_words", per="n_words", lowest=0.01),
    Rule("line_length", "n_words", per="n_lines", lowest=3),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", highest=0.5),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", highest=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", highest=0.3),
)


def evaluate_quality(
    documents: DataFrame,
    rules: Sequence[Rule] = PROSE_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add the `MEASURES` of each `text`, the names of its `broken_rules`, and `kept`: whether there are none.

    Lines count only if they hold a word. `n_dup_lines` are those equal to an earlier line, and
    `n_repeat_words` the words inside any run of three that the text has twice or more.

    Every row is judged by itself, repeated ones too, and no column but `text` is looked at. A null text
    is empty and measures 0 throughout. Input columns named like the added ones are replaced.
    """
    unknown = {
        name
        for rule in rules
        for name in (rule.measure, rule.per)
        if name and name not in QUALITY_METRICS
    }
    if unknown:
        raise ValueError(f"rules name unknown measures: {', '.join(sorted(unknown))}")

    def judged(measures: Column) -> Column:
        names = array(
            *(when(rule.is_broken(measures), rule.name) for rule in rules)
        ).cast("array<string>")
        broken = array_compact(names)
        return measures.withField("broken_rules", broken).withField(
            "kept", size(broken) == 0
        )

    verdict = bind_once(_compute_metrics(text_or_empty(), stop_words), judged)
    # Unpacking by `inline` keeps a later filter on `kept` from measuring every text a second time.
    return documents.drop(*QUALITY_METRICS, "broken_rules", "kept").select(
        "*", inline(array(verdict))
    )


def filter_by_quality(
    documents: DataFrame, rules: Sequence[Rule] = PROSE_RULES
) -> DataFrame:
    """The rows that break no rule, with their columns unchanged whatever these are called."""
    packed = documents.select("text", struct("*").alias("record"))
    return evaluate_quality(packed, rules).filter("kept").select("record.*")


def _compute_metrics(text: Column, stop_words: Collection[str]) -> Column:
    def counted(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(
                size(words) > REPEAT_WINDOW, bind_once(words, _count_repeated_words)
            ).otherwise(0),
            "n_stop_words": size(
                F.filter(words, lambda word: lower(word).isin(sorted(stop_words)))
            ),
            "n_lines": size(lines),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(BULLET_LINE_PATTERN))
            ),
            "n_ellipsis_lines": size(F.filter(lines, _ends_in_ellipsis)),
        }
        return struct(
            *(counts[name].cast("long").alias(name) for name in QUALITY_METRICS)
        )

    words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind_once(struct(words.alias("words"), lines.alias("lines")), counted)


def _ends_in_ellipsis(line: Column) -> Column:
    return (line.contains("...") | line.contains("…")) & line.rlike(
        ELLIPSIS_LINE_PATTERN
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated windows by sorting, which stays fast on very long texts.

    A window becomes one number with its hash above its start, so equal windows end up side by side.
    Neighbours with the same hash are then compared word by word.
    """

    def window(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(REPEAT_WINDOW)]

    def with_start_bits(bits: Column) -> Column:
        def shifted(value: Column) -> Column:
            return call_function("shiftleft", value, bits)

        def start_of(key: Column) -> Column:
            return key.bitwiseAND(shifted(lit(1).cast("long")) - 1).cast("int")

        def covered(keys: Column) -> Column:
            def repeats_previous(at: Column) -> Column:
                key = get(keys, at)
                previous = get(keys, at - 1)
                same_hash = (
                    call_function("shiftright", key.bitwiseXOR(previous), bits) == 0
                )
                return same_hash & (
                    array(*window(start_of(key))) == array(*window(start_of(previous)))
                )

            def words_of_both(at: Column) -> Column:
                starts = (start_of(get(keys, at)), start_of(get(keys, at - 1)))
                return array(
                    *(
                        start + offset
                        for start in starts
                        for offset in range(REPEAT_WINDOW)
                    )
                )

            repeats = F.filter(sequence(lit(1), size(keys) - 1), repeats_previous)
            return size(array_distinct(flatten(transform(repeats, words_of_both))))

        starts = sequence(lit(0), size(words) - REPEAT_WINDOW)
        keys = transform(
            starts, lambda start: shifted(xxhash64(*window(start))) + start
        )
        return bind_once(sort_array(keys), covered)

    return bind_once(length(F.bin(coalesce(size(words), lit(0)))), with_start_bits)
