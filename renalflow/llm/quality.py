"""Text quality scoring with weak supervision.

Heuristic rules (labeling functions) vote 'good' or 'bad', or abstain. Their accuracies are learned
without labels from their agreement across the corpus, as in Dawid and Skene, "Maximum Likelihood
Estimation of Observer Error-Rates Using the EM Algorithm" (1979). Documents are filtered on their
posterior probability of being good, so a single noisy rule does not reject a document.

Rows are processed only by built-in DataFrame functions. The model is fitted to the counts of
distinct vote patterns, of which there are at most 3 ** MAX_RULES.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import exp, log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    expr,
    flatten,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
)

from renalflow.llm.batches import WORD_PATTERN
from renalflow.llm.tables import stored

GOOD, ABSTAIN, BAD = 1, 0, -1
MAX_RULES = 12
MIN_WORDS = 50

# Ratios are unreliable for texts with fewer words than this, so all rules abstain on them.
MIN_VOTING_WORDS = 10


class Rule(NamedTuple):
    """A labeling rule of two SQL predicates over `quality_signals`; abstains if neither holds."""

    name: str
    bad: str
    good: str


RULES = (
    Rule("symbols", "n_symbols > 0.1 * n_words", "n_symbols <= 0.02 * n_words"),
    Rule(
        "letters",
        "n_non_letters > 0.25 * word_chars",
        "n_non_letters <= 0.1 * word_chars",
    ),
    Rule(
        "real words", "n_letterless > 0.2 * n_words", "n_letterless <= 0.05 * n_words"
    ),
    Rule("capitals", "n_capitals > 0.4 * word_chars", "n_capitals <= 0.1 * word_chars"),
    Rule("marks", "n_mark_runs > 0.1 * n_words", "n_mark_runs <= 0.02 * n_words"),
    Rule(
        "function words",
        "n_short_words < 0.05 * n_words",
        "n_short_words >= 0.12 * n_words",
    ),
    Rule(
        "word length",
        "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
        "word_chars BETWEEN 3.5 * n_words AND 7 * n_words",
    ),
    Rule(
        "sentence length",
        "n_words NOT BETWEEN 3 * n_sentences AND 80 * (n_sentences + 1)",
        "n_words BETWEEN 5 * n_sentences AND 40 * n_sentences",
    ),
    Rule(
        "repeated lines", "n_dup_lines > 0.3 * n_lines", "n_dup_lines <= 0.1 * n_lines"
    ),
    Rule(
        "repeated phrases",
        "n_repeat_words > 0.35 * n_words",
        "n_repeat_words <= 0.2 * n_words",
    ),
)

# Signals computed by counting regex matches.
_SIGNAL_PATTERNS = {
    "n_symbols": "[#*$%&|<>]",
    "n_non_letters": r"[^\p{L}\p{M}\s]",
    "n_letterless": r"(?:^|\s)[^\p{L}\s]++(?!\S)",
    "n_capitals": r"\p{Lu}",
    "n_mark_runs": r"[!?#*$%&|<>=~^+]{2,}",
    "n_short_words": r"(?:^|\s)\p{L}{1,3}+(?!\S)",
    "n_sentences": r"""[.!?。]["')”]?(?!\S)""",
}


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good document, and each rule's per-class accuracy."""

    good_share: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_bad: tuple[float, ...]

    @property
    def prior_log_odds(self) -> float:
        return log(self.good_share / (1 - self.good_share))

    @property
    def vote_weights(self) -> list[dict[int, float]]:
        """For each rule, the contribution of each possible vote to the log odds of being good."""
        return [
            {
                BAD: log((1 - good_acc) / bad_acc),
                ABSTAIN: 0.0,
                GOOD: log(good_acc / (1 - bad_acc)),
            }
            for good_acc, bad_acc in zip(self.accuracy_on_good, self.accuracy_on_bad)
        ]

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        log_odds = lit(self.prior_log_odds)
        for i, weights in enumerate(self.vote_weights):
            log_odds += lit([weights[BAD], weights[ABSTAIN], weights[GOOD]])[
                votes[i] - BAD
            ]
        return 1 / (1 + F.exp(-log_odds))


def score_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return `doc_id`, the signals, `votes`, `quality`, `base_failed` and `kept` for each row.

    `quality` is the posterior probability. A document fails the baseline filter if it has fewer
    than MIN_WORDS words or over half of them are in repeated trigrams. It is kept if it passes that
    filter and its quality is at least `min_probability`, so null or empty texts are never kept.
    Texts are not truncated. Rows with null or duplicate ids are preserved, and each contributes to
    the fit. Empty input gives empty output, and other columns are ignored.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"there must be 1 to {MAX_RULES} rules")
    votes = array(*map(_vote, rules))
    doc_votes = stored(quality_signals(docs), "signals").withColumn("votes", votes)
    pattern_counts = {
        tuple(votes): n for votes, n in doc_votes.groupBy("votes").count().collect()
    }
    quality = fit_label_model(pattern_counts, len(rules)).probability(col("votes"))
    base_failed = expr(f"n_words < {MIN_WORDS} OR 2 * n_repeat_words > n_words")
    scored = doc_votes.withColumns({"quality": quality, "base_failed": base_failed})
    return scored.withColumn(
        "kept", ~col("base_failed") & (col("quality") >= min_probability)
    )


def quality_signals(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and the counts used by the rules, computed over the full `text`.

    `word_chars` counts the code points in words. `n_lines` counts lines containing a word, and
    `n_dup_lines` those that duplicate an earlier line. `n_repeat_words` counts the words covered by
    any word trigram that occurs more than once.
    """
    texts = docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    tokenized = texts.select(
        "doc_id",
        regexp_extract_all("text", lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        *(
            regexp_count("text", lit(pattern)).alias(name)
            for name, pattern in _SIGNAL_PATTERNS.items()
        ),
    )
    signals = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_trigram_words(col("windows")),
        **{name: col(name) for name in _SIGNAL_PATTERNS},
    }
    return tokenized.withColumn("windows", _sorted_trigrams(col("words"))).select(
        "doc_id", *(signal.cast("long").alias(name) for name, signal in signals.items())
    )


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int], n_rules: int, max_iter: int = 200
) -> LabelModel:
    """Fit the label model by expectation-maximisation on document counts per vote pattern.

    The model is initialised from a prior in which most documents are good, and each rule rarely
    rejects a good document and detects half of the bad ones. The prior is weighted as ten
    pseudo-documents, which breaks the symmetry between classes and stabilises small-corpus fits.
    """
    model = prior = LabelModel(0.8, (0.95,) * n_rules, (0.5,) * n_rules)

    def smooth_rate(prior_rate: float, successes: float, trials: float) -> float:
        return (10 * prior_rate + successes) / (10 + trials)

    def estimate_accuracies(
        prior_rates: Sequence[float], counts: Mapping, label: int
    ) -> tuple[float, ...]:
        return tuple(
            smooth_rate(
                prior_rates[i],
                sum(n for votes, n in counts.items() if votes[i] == label),
                sum(n for votes, n in counts.items() if votes[i] != ABSTAIN),
            )
            for i in range(n_rules)
        )

    for _ in range(max_iter):
        weights = model.vote_weights
        good_counts = {}
        bad_counts = {}
        for votes, count in sorted(pattern_counts.items()):
            log_odds = model.prior_log_odds + sum(map(dict.get, weights, votes))
            good_counts[votes] = count / (1 + exp(-log_odds))
            bad_counts[votes] = count - good_counts[votes]
        previous_model = model
        model = LabelModel(
            smooth_rate(
                prior.good_share,
                sum(good_counts.values()),
                sum(pattern_counts.values()),
            ),
            estimate_accuracies(prior.accuracy_on_good, good_counts, GOOD),
            estimate_accuracies(prior.accuracy_on_bad, bad_counts, BAD),
        )
        if abs(model.good_share - previous_model.good_share) < 1e-9:
            break
    return model


def _vote(rule: Rule) -> Column:
    return (
        when(col("n_words") < MIN_VOTING_WORDS, ABSTAIN)
        .when(expr(rule.bad), BAD)
        .when(expr(rule.good), GOOD)
        .otherwise(ABSTAIN)
    )


def _sorted_trigrams(words: Column) -> Column:
    """Return every word trigram with its position, sorted so that duplicates are adjacent."""
    count = size(words) - 2
    trigrams = arrays_zip(*(F.slice(words, start, count) for start in (1, 2, 3)))
    positions = sequence(lit(0), count - 1)
    indexed_trigrams = arrays_zip(trigrams.alias("words"), positions.alias("place"))
    return when(count > 1, sort_array(indexed_trigrams))


def _count_repeated_trigram_words(trigrams: Column) -> Column:
    def get_word_positions(i: Column) -> Column:
        starts = trigrams[i - 1]["place"], trigrams[i]["place"]
        return array(*(start + offset for start in starts for offset in range(3)))

    indices = sequence(lit(1), size(trigrams) - 1)
    dup_indices = F.filter(
        indices, lambda i: trigrams[i]["words"] == trigrams[i - 1]["words"]
    )
    positions = array_distinct(flatten(transform(dup_indices, get_word_positions)))
    return when(trigrams.isNotNull(), size(positions)).otherwise(0)
