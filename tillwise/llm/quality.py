"""Document quality rules whose cutoffs have a statistical guarantee on the false rejection rate.

Each rule is an upper bound on one signal. Per stratum, a third of the labelled documents is used to estimate the
mean and standard deviation of each signal among good documents, which map a grid of tolerances to nested sets of
cutoffs. On the other two thirds, each set gets an exact binomial test of the null hypothesis that it rejects too
many good documents. Fixed-sequence testing (from most to least lenient, stopping at the first failure) controls
the family-wise error rate within a stratum, and a Bonferroni correction controls it across strata. The guarantee
holds simultaneously for all certified sets, so any of them may be selected.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.expressions import (
    WORD_PATTERN,
    expand_struct,
    bind,
    count_characters,
    coalesce_empty,
    unique_column_name,
    words,
)
from tillwise.operators.frames import alias_columns, scalar_aggregate
from tillwise.sources.storage import checkpoint_as_parquet

WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
SYMBOLS = "#*$%&|<>"

RULES = (
    "symbols",
    "capitals",
    "long_words",
    "short_words",
    "repeated_lines",
    "repeated_phrases",
    "stutter",
)
# cutoff = mean + tolerance * stddev. The stddev is floored at MIN_SCALE so a constant signal still has a margin.
TOLERANCES = tuple(2 ** (step / 4) for step in range(36, 3, -1))
MIN_SCALE = 0.002


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the n-grams that begin at the sorted positions ``starts``."""
    new_word_counts = F.transform(
        starts,
        lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(WINDOW_WORDS)),
    )
    return F.aggregate(new_word_counts, F.lit(0), lambda acc, count: acc + count)


def _filter_duplicates(sorted_items: Column, key_fn=lambda item: item) -> Column:
    """Keep the items of a sorted array that have the same key as an adjacent item."""
    return F.filter(
        sorted_items,
        lambda item, i: key_fn(item).isin(
            *(key_fn(F.get(sorted_items, i + d)) for d in (-1, 1))
        ),
    )


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words in repeated n-grams. Only n-grams with matching hashes are compared as text."""

    def get_ngram(start: Column) -> Column:
        return F.slice(tokens, start, WINDOW_WORDS)

    def find_candidate_starts() -> Column:
        starts = F.sequence(F.lit(1), F.size(tokens) - WINDOW_WORDS + 1)
        packed_keys = F.transform(
            starts, lambda start: F.shiftleft(F.xxhash64(get_ngram(start)), 32) + start
        )
        colliding_keys = bind(
            F.sort_array(packed_keys),
            lambda keys: _filter_duplicates(keys, lambda k: F.shiftright(k, 32)),
        )
        return F.transform(
            colliding_keys, lambda key: key.bitwiseAND(2**32 - 1).cast("int")
        )

    candidate_ngrams = F.transform(
        find_candidate_starts(),
        lambda start: F.struct(
            *alias_columns(text=F.array_join(get_ngram(start), " "), start=start)
        ),
    )
    repeated_ngrams = bind(
        F.sort_array(candidate_ngrams),
        lambda ngrams: _filter_duplicates(ngrams, lambda item: item["text"]),
    )
    return F.when(
        F.size(tokens) > WINDOW_WORDS,
        bind(F.sort_array(repeated_ngrams["start"]), _count_covered_words),
    ).otherwise(0)


def measure(documents: DataFrame) -> DataFrame:
    """Add the counts used by the rules, and ``base_failed`` for texts too short or repetitive for any corpus.

    The counts are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_capitals``, ``n_lines``
    (lines containing a word), ``n_dup_lines`` (those that duplicate an earlier line), ``n_repeat_words`` (words in
    5-grams that occur more than once) and ``n_stutters`` (words equal to the previous word). Each row is measured
    independently. A null or empty ``text`` has all counts 0 and fails the base rules.
    """
    text = coalesce_empty("text")

    def compute_counts(tokens: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.concat_ws("", tokens)),
            "n_symbols": count_characters(text, SYMBOLS),
            "n_capitals": count_characters(text, r"\p{Lu}"),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(tokens),
            "n_stutters": F.size(
                F.filter(tokens, lambda word, i: word == F.get(tokens, i - 1))
            ),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    lines_with_words = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    metrics_df = expand_struct(
        documents,
        bind(
            words(text),
            lambda tokens: bind(
                lines_with_words, lambda lines: compute_counts(tokens, lines)
            ),
        ),
    )
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return metrics_df.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive
    )


def _compute_rule_signals() -> Column:
    """Return a struct of each rule's signal, computed from the ``measure`` columns. Higher is worse."""
    return F.struct(
        *alias_columns(
            symbols=F.try_divide("n_symbols", "word_chars"),
            capitals=F.try_divide("n_capitals", "word_chars"),
            long_words=F.try_divide("word_chars", "n_words"),
            short_words=F.try_divide("n_words", "word_chars"),
            repeated_lines=F.try_divide("n_dup_lines", "n_lines"),
            repeated_phrases=F.try_divide("n_repeat_words", "n_words"),
            stutter=F.try_divide("n_stutters", "n_words"),
        )
    )


def _find_violated_rules(signals: Column, cutoffs: Column) -> Column:
    return F.array_compact(
        F.array(*(F.when(signals[rule] > cutoffs[rule], rule) for rule in RULES))
    )


def binomial_cdf(successes: Column, trials: Column, rate: float) -> Column:
    """Return the exact probability of at most ``successes`` in ``trials``, summed in log space to avoid underflow."""

    def add_term(acc: Column, k: Column) -> Column:
        log_pmf = acc["term"] + F.log((trials - k + 1) / k * (rate / (1 - rate)))
        log_cdf = F.greatest(log_pmf, acc["total"]) + F.log1p(
            F.exp(-F.abs(log_pmf - acc["total"]))
        )
        return F.when(
            k > 0, F.struct(*alias_columns(term=log_pmf, total=log_cdf))
        ).otherwise(acc)

    log_pmf_zero = trials * F.log1p(F.lit(-rate))
    initial_state = F.struct(*alias_columns(term=log_pmf_zero, total=log_pmf_zero))
    return F.exp(
        F.aggregate(F.sequence(F.lit(0), successes), initial_state, add_term)["total"]
    )


def _build_cutoff_grid(good_df: DataFrame) -> DataFrame:
    """Return one row per stratum with an array of grid points, each holding a tolerance and its cutoffs."""

    def compute_cutoff(rule: str, tolerance: Column) -> Column:
        return F.round(
            F.col(f"mean.{rule}")
            + tolerance * F.greatest(f"spread.{rule}", F.lit(MIN_SCALE)),
            6,
        )

    def build_grid_point(tolerance: Column) -> Column:
        cutoffs = F.struct(
            *(compute_cutoff(rule, tolerance).alias(rule) for rule in RULES)
        )
        return F.struct(*alias_columns(tolerance=tolerance, cutoffs=cutoffs))

    def aggregate_signals(agg_fn) -> Column:
        return F.struct(*(agg_fn(f"signals.{rule}").alias(rule) for rule in RULES))

    stats_df = good_df.groupBy("stratum").agg(
        *alias_columns(
            mean=aggregate_signals(F.avg), spread=aggregate_signals(F.stddev_pop)
        )
    )
    return stats_df.select(
        "stratum", F.transform(F.lit(list(TOLERANCES)), build_grid_point).alias("rungs")
    )


def select_cutoffs(
    metrics_df: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    risk: float = 0.05,
) -> DataFrame:
    """Return the selected cutoffs and their test statistics for each stratum with enough labels to certify them.

    With probability ``1 - risk``, the combined cutoffs of every stratum reject at most ``max_false_rejection``
    of the good documents that pass the base rules, provided that the labelled documents are a random sample.
    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). Null IDs and labels are ignored, and a
    document with conflicting labels counts as good. To avoid overfitting to a few bad documents, the most lenient
    tolerance within one standard error of the most accurate one is selected.
    """
    doc_labels_df = (
        labels.groupBy("doc_id").agg((F.max("quality") == 1).alias("good")).dropna()
    )
    labelled_df = checkpoint_as_parquet(
        metrics_df.filter(~F.col("base_failed"))
        .select(
            "doc_id",
            F.struct(stratum).alias("stratum"),
            _compute_rule_signals().alias("signals"),
        )
        .distinct()
        .join(doc_labels_df, "doc_id"),
        "quality-labelled",
    )
    is_train = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    grid_df = checkpoint_as_parquet(
        _build_cutoff_grid(labelled_df.filter(is_train & F.col("good"))),
        "quality-ladders",
    )
    is_good = F.col("good")
    is_rejected = F.size(_find_violated_rules(F.col("signals"), F.col("cutoffs"))) > 0
    test_results_df = (
        labelled_df.filter(~is_train)
        .join(grid_df, "stratum")
        .select("stratum", "signals", "good", F.inline("rungs"))
        .groupBy("stratum", "tolerance", "cutoffs")
        .agg(
            F.count_if(is_good).alias("good"),
            F.count_if(is_good & is_rejected).alias("good_rejected"),
            F.count_if(~is_good & ~is_rejected).alias("bad_kept"),
        )
        .withColumn(
            "p_value",
            binomial_cdf(F.col("good_rejected"), F.col("good"), max_false_rejection),
        )
    )
    stratum_window = Window.partitionBy("stratum")
    tolerance_desc_window = stratum_window.orderBy(F.desc("tolerance"))
    errors = F.col("good_rejected") + F.col("bad_kept")
    min_errors = F.col("fewest_errors")
    return (
        test_results_df.withColumn(
            "adjusted_p_value",
            F.max("p_value").over(tolerance_desc_window)
            * scalar_aggregate(grid_df, F.count("*")),
        )
        .filter(F.col("adjusted_p_value") <= risk)
        .withColumn("fewest_errors", F.min(errors).over(stratum_window))
        .filter(errors <= min_errors + F.sqrt(min_errors))
        .withColumn("place", F.row_number().over(tolerance_desc_window))
        .filter(F.col("place") == 1)
        .drop("place", "fewest_errors")
    )


def apply_cutoffs(metrics_df: DataFrame, cutoffs_df: DataFrame) -> DataFrame:
    """Add ``broken_rules`` and ``kept``. Only the base rules apply to strata without cutoffs."""
    (stratum,) = cutoffs_df.schema["stratum"].dataType.names
    join_key = unique_column_name(metrics_df, "stratum")
    cutoffs_col = unique_column_name(metrics_df, "cutoffs")
    lookup_df = cutoffs_df.select(
        F.col("stratum").alias(join_key), F.col("cutoffs").alias(cutoffs_col)
    )
    return (
        metrics_df.join(lookup_df, F.struct(stratum) == F.col(join_key), "left")
        .withColumn(
            "broken_rules",
            _find_violated_rules(_compute_rule_signals(), F.col(cutoffs_col)),
        )
        .withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))
        .drop(join_key, cutoffs_col)
    )


def evaluate_quality(
    documents: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    **cutoff_options: float,
) -> DataFrame:
    """Compute quality metrics, then select and apply cutoffs, scanning the text only once.

    Returns ``doc_id``, the stratum, the ``measure`` columns, ``broken_rules`` and ``kept`` for every input row,
    including duplicates. Null is treated as its own stratum, and a value equal to its cutoff passes.
    """
    metrics_df = checkpoint_as_parquet(
        measure(documents.select("doc_id", stratum, "text")).drop("text"),
        "quality-counts",
    )
    cutoffs_df = checkpoint_as_parquet(
        select_cutoffs(metrics_df, labels, stratum, **cutoff_options), "quality-cutoffs"
    )
    return apply_cutoffs(metrics_df, cutoffs_df)
