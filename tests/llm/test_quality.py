import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import make_documents_df, generate_text, with_clashing_columns
from tillwise.llm import queries
from tillwise.llm.quality import (
    apply_cutoffs,
    binomial_cdf,
    evaluate_quality,
    measure,
    select_cutoffs,
)
from tillwise.llm.tables import read_corpus_table
from tillwise.operators.frames import create_literal_table
from tillwise.sources.storage import checkpoint_as_parquet

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def plain_counts(text):
    words = re.findall(r"(?a)\S+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"(?a)\S", line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for j in range(5)
        }
    )
    n_symbols, base_failed = len(re.findall(r"[#*$%&|<>]", text or "")), len(
        words
    ) < 10 or 5 * n_repeat_words > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def exact_cdf(k, n, rate):
    log_probs = (
        math.log(math.comb(n, i)) + i * math.log(rate) + (n - i) * math.log1p(-rate)
        for i in range(k + 1)
    )
    return sum(map(math.exp, log_probs))


def make_labels_df(spark, rows):
    return create_literal_table(spark, rows, "doc_id long, quality int")


def test_counts_match_reference_implementation(spark, tables):
    texts = dict(
        read_corpus_table(spark, tables, "documents").select("doc_id", "text").collect()
    )
    rows = queries.quality_verdicts(spark, tables).collect()
    assert {row.doc_id: tuple(row[name] for name in COUNTS) for row in rows} == {
        doc_id: plain_counts(text) for doc_id, text in texts.items()
    }
    assert not any(row.kept and row.base_failed for row in rows)


def test_accuracy_on_held_out_documents(spark, large_tables):
    documents, labels = (
        read_corpus_table(spark, large_tables, name) for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 5 == 0
    evaluated_df = evaluate_quality(documents, labels.filter(~is_held_out)).filter(
        "NOT base_failed"
    )
    held_out_df = evaluated_df.join(labels.filter(is_held_out), "doc_id")
    keep_rates = dict(
        held_out_df.groupBy("quality").agg(F.expr("avg(int(kept))")).collect()
    )
    assert keep_rates[1] >= 0.99 and keep_rates[0] <= 0.1


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 0), (0, 59), (3, 100), (100, 100), (900, 20_000)]
    cdf_df = create_literal_table(spark, cases, "k long, n long").select(
        binomial_cdf(F.col("k"), F.col("n"), 0.05)
    )
    assert [row[0] for row in cdf_df.collect()] == [
        pytest.approx(exact_cdf(*case, 0.05), rel=1e-9) for case in cases
    ]


def test_cutoffs_prioritize_false_rejection_bound_and_require_enough_labels(spark):
    """In one stratum, 10% of the good texts resemble the many bad ones; another stratum has few labels."""
    rows, labels = [], []
    for lang, size in [("clear", 600), (None, 600), ("murky", 600), ("rare", 40)]:
        for n in range(size):
            is_good = n % 2 == 0
            has_symbols = not is_good or (lang == "murky" and n % 20 == 0)
            labels.append((len(rows), int(is_good)))
            rows.append(
                (len(rows), generate_text(n, 30) + " ### $$$ %%%" * has_symbols, lang)
            )
    metrics_df = checkpoint_as_parquet(
        measure(make_documents_df(spark, rows)), "measured"
    )
    cutoffs = checkpoint_as_parquet(
        select_cutoffs(metrics_df, make_labels_df(spark, labels)), "cutoffs"
    )
    for row in cutoffs.collect():
        assert 4 * exact_cdf(row.good_rejected, row.good, 0.05) == pytest.approx(
            row.adjusted_p_value
        )
        assert row.adjusted_p_value <= 0.05
    rejected = apply_cutoffs(metrics_df, cutoffs).filter("NOT kept").collect()
    good_rejected, bad_rejected = (
        Counter(row.lang for row in rejected if labels[row.doc_id][1] == label)
        for label in (1, 0)
    )
    assert good_rejected <= Counter(murky=15)
    assert (bad_rejected["clear"], bad_rejected[None], bad_rejected["rare"]) == (
        300,
        300,
        0,
    )
    assert all(row.broken_rules == ["symbols"] for row in rejected)


def test_handles_edge_case_rows(spark):
    texts = [
        None,
        "",
        " \n \n",
        "a " * 6,
        "a b c d e x a b c d e",
        "😀\xa0<é>\x0bz\r\nz\r\nz\n\n",
        generate_text(0, 30),
    ]
    texts += [generate_text(0, 30), generate_text(1, 60_000), "spam " * 60_000]
    rows = [(None if i < 2 else 1, text, None) for i, text in enumerate(texts)]
    documents = with_clashing_columns(make_documents_df(spark, rows))
    metric_rows = measure(documents).collect()
    assert [tuple(row[name] for name in COUNTS) for row in metric_rows] == list(
        map(plain_counts, texts)
    )
    assert {row.record for row in metric_rows} == {"mine"}
    evaluated_rows = evaluate_quality(
        documents, make_labels_df(spark, [(None, 1), (1, None), (1, 0), (1, 1)])
    ).collect()
    assert Counter(row.kept for row in evaluated_rows) == {True: 3, False: 7}
    assert (
        evaluate_quality(
            make_documents_df(spark, []), make_labels_df(spark, [])
        ).collect()
        == []
    )
