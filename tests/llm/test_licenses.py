"""Tests for the license scan's filtered join against a brute-force comparison of all blocks and templates."""

import random

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    get_executed_plan,
    prose,
    words_of,
)
from wardlake.llm.license_templates import NOTICES, TEMPLATES, LicenseTemplate
from wardlake.llm.licenses import scan_licenses


def brute_force_matches(text, templates, threshold):
    words = words_of(text)
    matches = set()
    tokenized_templates = [words_of(template.text) for template in templates]
    stride = max(map(len, tokenized_templates))
    for template_idx, (template, template_words) in enumerate(
        zip(templates, tokenized_templates)
    ):
        if template.verbatim:
            matches |= {
                (template_idx, pos, 1.0)
                for pos in range(len(words))
                if words[pos : pos + len(template_words)] == template_words
            }
            continue
        for pos in range(0, max(1, len(words) - stride), stride):
            containment = len(
                set(template_words) & set(words[pos : pos + 2 * stride])
            ) / len(set(template_words))
            if containment >= threshold:
                matches.add((template_idx, pos, containment))
    return sorted(matches)


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_scan_licenses_matches_brute_force(spark, threshold):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "CC BY-NC cc by nc " * 30,
        "mit license under the",
        "APACHE lİcense",
    ]
    for seed in range(250):
        sampled_words = [
            word
            for word in rng.choice(TEMPLATES + NOTICES).text.split()
            if rng.random() > 0.15
        ]
        texts.append(
            f"{prose(seed, rng.randrange(70))} {' '.join(sampled_words)}\n{prose(-seed, rng.randrange(40))}"
        )
    scanned_df = scan_licenses(create_documents_df(spark, texts), threshold=threshold)
    assert "Python" not in get_executed_plan(scanned_df)
    for row, text in zip(sorted(scanned_df.collect()), texts, strict=True):
        expected = brute_force_matches(text, TEMPLATES, threshold)
        assert [
            (match.template, match.start, match.containment) for match in row.matches
        ] == expected
        assert row.labels == sorted(
            {TEMPLATES[template_idx].label for template_idx, _, _ in expected}
        )
        assert (row.n_words, row.score) == (
            len(words_of(text)),
            max([0.0, *(containment for _, _, containment in expected)]),
        )


def test_supports_custom_templates_with_null_and_duplicate_ids(spark):
    rows = [
        (None, "Frei für ALLE"),
        (None, "nothing"),
        (1, "frei für alle"),
        (1, "frei für alle"),
    ]
    actual = scan_licenses(
        create_documents_df(spark, rows),
        [LicenseTemplate("it's free", "frei für alle", verbatim=True)],
    ).collect()
    expected_labels = ["it's free"]
    assert sorted((row.doc_id or 0, row.labels) for row in actual) == [
        (0, []),
        (0, expected_labels),
        (1, expected_labels),
        (1, expected_labels),
    ]


def test_handles_empty_input_and_rejects_templates_without_words(spark):
    assert scan_licenses(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        scan_licenses(create_documents_df(spark, []), [LicenseTemplate("none", "...")])
