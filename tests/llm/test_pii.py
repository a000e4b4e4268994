"""All addresses, numbers and keys in this module are synthetic test data."""

import hashlib
import random
import re

import pytest

from tests.llm.samples import (
    assert_preserves_input_columns,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)
from tillwise.llm import queries
from tillwise.llm.pii import (
    find_personal_data,
    fit_span_model,
    redact,
    synthetic_examples,
)
from tillwise.llm.tables import read_corpus_table


def extract_digits(match):
    return [int(c) for c in match if c.isdigit()]


def is_card(match):
    digits = extract_digits(match)[::-1]
    return (
        12 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def find_certain_spans(text):
    spans = [
        (kind, match.start(), match.end())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return queries.production_span_model(spark)


def redact_texts(spark, model, texts):
    return [
        row.text
        for row in redact(
            make_documents_df(spark, list(enumerate(texts))), model
        ).collect()
    ]


def test_report_keeps_certain_spans_and_adds_only_secrets(spark, tables):
    texts = dict(
        read_corpus_table(spark, tables, "documents").select("doc_id", "text").collect()
    )
    rows = queries.personal_data_report(spark, tables).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id]
        expected = find_certain_spans(text)
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in expected]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in expected)
            for kind in REFERENCE_RULES
        )
        secrets = re.finditer(
            r'(?i)(?<=password=)\w+|(?<=token = ")\w+|AKIA\w{16}', text
        )
        added_spans = set(filter(None, row.spans.split(","))) ^ set(serialized_spans)
        assert {span.split(":")[0] for span in added_spans} <= {"secret"}
        assert {match.start() for match in secrets} <= {
            int(span.split(":")[1]) for span in added_spans
        }


def test_optimized_patterns_match_reference_rules(spark, model):
    rng = random.Random(0)
    parts = [
        *"0019..  --+@@_(é😀a\n",
        "255",
        "256",
        "a.b",
        "1.2.3",
        "+49 30",
        "4111 1111",
        "0000",
    ]
    texts = ["".join(rng.choices(parts, k=60)) for _ in range(1500)]
    texts += ["a@b.c_d@e.f", "+4111111111119 1.2.3.4.5.6.7.8"]
    rows = find_personal_data(
        make_documents_df(spark, list(enumerate(texts))), model
    ).collect()
    assert {span.kind for row in rows for span in row.spans if span.certain} == set(
        REFERENCE_RULES
    )
    for row in rows:
        assert [
            (span.kind, span.start, span.end) for span in row.spans if span.certain
        ] == find_certain_spans(row.text)


def test_context_distinguishes_pii_from_similar_values(spark, model):
    expected = {
        "You can call 415-555-0132 today.": "You can call [PHONE] today.",
        "Write to jo.doe [at] example [dot] org soon": "Write to [EMAIL] soon",
        "Sam was born on 03/14/1985 in Leeds": "Sam was born on [BIRTH_DATE] in Leeds",
        "😀 my card 4111 1111 1111 1112, mistyped": "😀 my card [CARD], mistyped",
        "SSN 123-45-6789 and password=hunter2x": "SSN [NATIONAL_ID] and password=[SECRET]",
        "Pay to DE89 3704 0044 0532 0130 00 please": "Pay to [IBAN] please",
        "from 2001:db8::8a2e:7334 or 10.0.0.1@example.org": "from [IP] or [EMAIL]",
    }
    non_pii_texts = [
        "Your order 415-555-0132 has shipped.",
        "It was published 03/14/1985 in Leeds",
        "The count reached 4111111111111112 by then",
        "See commit 3f786850e387550fdab836ed7e6dc881de23001b for this. Note: nothing else changed at 12:30:45.",
        "Licensed under the Apache License, Version 2.0, 1998-2024.",
    ]
    assert redact_texts(spark, model, [*expected, *non_pii_texts]) == [
        *expected.values(),
        *non_pii_texts,
    ]


def test_accuracy_on_held_out_examples(spark, model):
    held_out_df = (
        synthetic_examples(spark, 8000).offset(6000).withColumnRenamed("spans", "known")
    )
    rows = find_personal_data(held_out_df, model).collect()
    positives = [row for row in rows if row.known]
    negatives = [row for row in rows if not row.known]
    covered = [
        any(
            s.start <= row.known[0].start and s.end >= row.known[0].end
            for s in row.spans
        )
        for row in positives
    ]
    assert sum(covered) >= 0.95 * len(positives)
    assert sum(
        any(not span.certain for span in row.spans) for row in negatives
    ) <= 0.03 * len(negatives)


def test_redacts_long_texts_in_linear_time_without_recursion(spark, model):
    non_pii_texts = ["7" * 200_000, "a" * 200_000 + "@", "1 " * 100_000]
    texts = [
        *non_pii_texts,
        generate_text(0, 50_000) + " x@example.org",
        "a@b.c " * 5000,
        "a@" + "b." * 50_000 + "c",
    ]
    assert redact_texts(spark, model, texts) == [
        *non_pii_texts,
        generate_text(0, 50_000) + " [EMAIL]",
        "[EMAIL] " * 5000,
        "[EMAIL]",
    ]


def test_handles_edge_case_rows(spark, model):
    documents = with_clashing_columns(
        make_documents_df(spark, [(None, None), (1, ""), (2, "a@b.c"), (2, "a@b.c")])
    )
    assert [
        len(row.spans) for row in find_personal_data(documents, model).collect()
    ] == [0, 0, 1, 1]
    result = redact(documents, model)
    assert_preserves_input_columns(result, documents)
    assert [row.text for row in result.collect()] == [None, "", "[EMAIL]", "[EMAIL]"]
    assert redact_texts(spark, model, []) == []
    with pytest.raises(ValueError, match="nothing to learn"):
        fit_span_model(synthetic_examples(spark, 0))
