"""Quality filtering by weak supervision, using only built-in DataFrame functions.

Each rule is a labelling function that votes for a document, votes against it, or abstains. No labels
are needed: rule accuracies are estimated by expectation-maximisation from the rules' agreement over
the whole corpus, and documents are filtered on the posterior probability of good quality. A single
negative vote therefore need not remove a document, and unreliable rules get little weight.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbook.llm.documents import (
    WORD_PATTERN,
    bind_once,
    pack_row_struct,
    doc_id,
    identity,
    staged,
    text_or_empty,
)
from reelbook.operators.skew import skew_safe_join

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

_NON_ALPHA_WORD_PATTERN = r"\s[^\s\p{L}]++(?!\S)"
_NON_LETTER_PATTERN = r"\P{L}(?<!\p{M})"
_SENTENCE_END_PATTERN = r"""[.!?…。"']\s*\z"""

# One row per vote combination is collected to the driver; this limit caps that at 3^12 rows.
MAX_RULES = 12
# Each rule's accuracy is smoothed toward this prior, weighted by a pseudo-count of votes.
_PRIOR_ACCURACY = 0.8
_PRIOR_VOTES = 20
# Clamp accuracies so that a rule's vote is never inverted or treated as certain.
_ACCURACY_RANGE = (0.5, 0.99)
_CONVERGENCE_TOLERANCE = 1e-7


@dataclass(frozen=True)
class Rule:
    """SQL conditions on the columns of ``text_statistics``. If neither holds, the rule abstains."""

    name: str
    against: str = "false"
    in_favour: str = "false"

    def vote(self) -> Column:
        return (
            F.when(F.expr(self.against), -1)
            .when(F.expr(self.in_favour), 1)
            .otherwise(0)
        )


RULES = (
    Rule("symbols_per_word", against="n_symbols > 0.1 * n_words"),
    Rule("symbol_characters", against="n_symbols > 0.03 * word_chars"),
    Rule("letterless_words", against="n_letterless_words > 0.2 * n_words"),
    Rule("non_letters", against="n_non_letters > 0.25 * word_chars"),
    Rule("duplicate_lines", against="n_dup_lines > 0.3 * n_lines"),
    Rule("repeated_phrases", against="n_repeat_words > 0.25 * n_words"),
    Rule("stutter", against="n_stutters > 0.2 * n_words"),
    Rule("small_vocabulary", against="n_distinct_words < pow(n_words, 0.8)"),
    Rule("word_length", against="word_chars NOT BETWEEN 2 * n_words AND 15 * n_words"),
    Rule(
        "sentences",
        against="n_finished_lines = 0",
        in_favour="n_finished_lines >= 0.6 * n_lines AND n_symbols + n_stutters < 0.1 * n_words",
    ),
    Rule(
        "plain_prose",
        against="n_symbols + n_stutters + n_repeat_words > 0.4 * n_words",
        in_favour="n_symbols + n_stutters + n_repeat_words < 0.2 * n_words",
    ),
    Rule(
        "varied_prose",
        in_favour="n_distinct_words >= pow(n_words, 0.85) "
        "AND n_symbols <= 0.05 * n_words AND n_stutters <= 0.1 * n_words",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of good quality, and each rule's accuracy when it does not abstain."""

    good_share: float
    accuracies: tuple[float, ...]

    def log_odds(self, votes):
        """Return the log odds of good quality, given votes as numbers or as an array column."""
        weighted_votes = (
            votes[i] * _logit(accuracy) for i, accuracy in enumerate(self.accuracies)
        )
        return sum(weighted_votes, _logit(self.good_share))


def evaluate_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Apply the rules to every document and weight their votes by the fitted accuracies.

    Returns one row per input row: ``doc_id``, its ``identity``, the ``text_statistics``, the
    ``votes``, the ``probability`` of good quality, ``base_failed`` and ``kept``. A text with fewer
    than 10 words, or with over 20% of its words in repeated n-grams, fails regardless of the votes.

    A null text has no words and therefore fails. Duplicate rows get the same result, other columns
    are not read, and empty input gives empty output.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"give between 1 and {MAX_RULES} rules")
    statistics = F.inline(F.array(text_statistics(text_or_empty())))
    doc_stats = docs.select(doc_id(), identity(), statistics)
    doc_votes = staged(doc_stats).rows.withColumn(
        "votes", F.array(*(rule.vote() for rule in rules))
    )
    model = fit_label_model(doc_votes.groupBy("votes").count().collect(), len(rules))

    n_words = F.col("n_words")
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    return (
        doc_votes.withColumn(
            "probability", 1 / (1 + F.exp(-model.log_odds(F.col("votes"))))
        )
        .withColumn("base_failed", (n_words < MIN_WORDS) | too_repetitive)
        .withColumn(
            "kept", ~F.col("base_failed") & (F.col("probability") >= min_probability)
        )
    )


def drop_low_quality(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the rows of ``docs`` that ``evaluate_quality`` keeps, with all their columns."""
    rejected = evaluate_quality(docs, rules).filter("NOT kept").select("identity")
    rows = docs.select(identity(), pack_row_struct(docs, None))
    return skew_safe_join(rows, rejected, "identity", "left_anti").select("row.*")


def fit_label_model(
    vote_counts: Sequence[tuple[Sequence[int], int]], rule_count: int
) -> LabelModel:
    """Fit the label model by expectation-maximisation on document counts per vote combination."""
    model = LabelModel(_PRIOR_ACCURACY, (_PRIOR_ACCURACY,) * rule_count)
    n_docs = sum(count for _, count in vote_counts)
    n_votes = [
        sum(count for votes, count in vote_counts if votes[i])
        for i in range(rule_count)
    ]
    while True:
        n_good, n_correct = 0.0, [0.0] * rule_count
        for votes, count in vote_counts:
            posterior = 1 / (1 + exp(-model.log_odds(votes)))
            n_good += count * posterior
            for i, vote in enumerate(votes):
                if vote:
                    n_correct[i] += count * (posterior if vote > 0 else 1 - posterior)
        old_params = (model.good_share, *model.accuracies)
        model = LabelModel(
            (n_good + 1) / (n_docs + 2),
            tuple(map(_smoothed_accuracy, n_correct, n_votes)),
        )
        new_params = (model.good_share, *model.accuracies)
        if (
            max(abs(new - old) for new, old in zip(new_params, old_params))
            < _CONVERGENCE_TOLERANCE
        ):
            return model


def _smoothed_accuracy(right: float, cast: int) -> float:
    lower, upper = _ACCURACY_RANGE
    return min(
        max((right + _PRIOR_VOTES * _PRIOR_ACCURACY) / (cast + _PRIOR_VOTES), lower),
        upper,
    )


def _logit(probability: float) -> float:
    return log(probability / (1 - probability))


def text_statistics(text: Column) -> Column:
    """Return a struct of word, line and character counts for a whole, non-null text."""

    def build_stats(words: Column, lines: Column) -> Column:
        joined_words = F.concat_ws("", words)
        consecutive_repeats = F.filter(
            words, lambda word, i: word == F.get(words, i - 1)
        )
        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(joined_words),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_finished_lines": F.size(F.filter(lines, _has_terminal_punctuation)),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_stutters": F.size(consecutive_repeats),
            "n_letterless_words": F.regexp_count(
                F.concat(F.lit(" "), text), F.lit(_NON_ALPHA_WORD_PATTERN)
            ),
            "n_non_letters": F.regexp_count(joined_words, F.lit(_NON_LETTER_PATTERN)),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in metrics.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return bind_once(
        all_words,
        lambda words: bind_once(
            non_blank_lines, lambda lines: build_stats(words, lines)
        ),
    )


def _has_terminal_punctuation(line: Column) -> Column:
    return F.right(F.rtrim(line), F.lit(2)).rlike(_SENTENCE_END_PATTERN)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a sliding window that occurs more than once in the text."""

    def count_repeats(windows: Column) -> Column:
        has_duplicates = F.size(F.array_distinct(windows)) < F.size(windows)
        indexed = F.transform(
            windows, lambda text, start: F.struct(text.alias("text"), start.alias("at"))
        )
        return F.when(
            has_duplicates,
            bind_once(
                bind_once(F.sort_array(indexed), _duplicate_window_starts),
                _count_covered_words,
            ),
        ).otherwise(0)

    def build_window(start: Column) -> Column:
        # ``slice`` would copy all of the text's words for each window.
        return F.concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )

    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW), build_window
    )
    return F.when(
        F.size(words) > REPEAT_WINDOW, bind_once(windows, count_repeats)
    ).otherwise(0)


def _duplicate_window_starts(ordered: Column) -> Column:
    """Return the ascending start positions of duplicate windows, given windows sorted by text."""

    def is_duplicate(window: Column, i: Column) -> Column:
        prev_window = F.get(ordered, i - 1)
        next_window = F.get(ordered, i + 1)
        return (window["text"] == prev_window["text"]) | (
            window["text"] == next_window["text"]
        )

    return F.sort_array(F.filter(ordered, is_duplicate)["at"])


def _count_covered_words(starts: Column) -> Column:
    def count_newly_covered(start: Column, i: Column) -> Column:
        return F.least(F.lit(REPEAT_WINDOW), start - F.get(starts, i - 1))

    return F.aggregate(
        F.transform(starts, count_newly_covered), F.lit(0), lambda acc, x: acc + x
    )
