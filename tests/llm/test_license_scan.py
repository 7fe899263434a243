"""Tests that LSH banding finds every match that a brute-force scan of all templates finds."""

import re

import pytest

from marketbars.llm import queries
from marketbars.llm.license_scan import (
    SEGMENT_SIZE,
    WINDOW_SIZE,
    LshBandConfig,
    scan_licenses,
)
from marketbars.llm.license_templates import TEMPLATES, LicenseTemplate
from tests.comparing import get_physical_plan
from tests.llm.corpora import (
    make_documents_df,
    make_near_duplicate,
    random_text,
    collect_row_counts,
)


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return list(zip(words, words[1:], words[2:]))


def brute_force_license_matches(rows):
    best_scores = {}
    shingled_templates = [
        (template.license, shingles(template.text)) for template in TEMPLATES
    ]
    for doc_id, text in rows:
        doc_shingles = shingles(text)
        for name, template_shingles in shingled_templates:
            template_set = set(template_shingles)
            padding = len(template_shingles)
            for start in range(
                0,
                len(doc_shingles) * (not template_set.isdisjoint(doc_shingles)),
                SEGMENT_SIZE,
            ):
                if template_set.intersection(doc_shingles[start : start + WINDOW_SIZE]):
                    region = doc_shingles[
                        max(0, start - padding) : start + WINDOW_SIZE + padding
                    ]
                    containment = len(template_set.intersection(region)) / len(
                        template_set
                    )
                    best_scores[doc_id, name] = max(
                        containment, best_scores.get((doc_id, name), 0)
                    )
    return {
        (*key, containment): 1
        for key, containment in best_scores.items()
        if containment >= 0.8
    }


@pytest.mark.parametrize("containment", [0.5, 0.8, 1.0])
def test_lsh_bands_meet_recall_target_for_all_segment_sizes(containment):
    band_config = LshBandConfig(containment, 0.9999)
    for size in range(1, SEGMENT_SIZE + 1):
        assert band_config.collision_probability(size, band_config.rows(size)) >= 0.9999


def test_detects_embedded_and_edited_licenses(spark):
    rows = [
        (
            100 * n_edits + n,
            f"{random_text(n, n)} {make_near_duplicate(template.text, n, n_edits)} {random_text(-n, 30)}",
        )
        for n, template in enumerate(TEMPLATES)
        for n_edits in (0, 2, 6)
    ]
    mit_text = TEMPLATES[0].text
    fragmented_text = f" {random_text('gap', 200)} ".join(
        re.findall(r"(?:\S+\s*){12}", mit_text)
    )
    rows += [(1_000, None), (1_001, ""), (1_002, "two words"), (1_003, fragmented_text)]
    rows += [(None, "ALL RIGHTS\n# RESERVED!"), (1_004, mit_text), (1_004, mit_text)]
    rows += [(1_005, f"{random_text('long', 100_000)} {mit_text}")]
    matches = scan_licenses(make_documents_df(spark, rows))

    assert not re.search("Python|Pandas|Arrow", get_physical_plan(matches))
    assert collect_row_counts(
        matches, "doc_id", "license", "containment"
    ) == brute_force_license_matches(rows)
    best_matches = collect_row_counts(
        matches.where("is_best AND doc_id < 100"), "doc_id", "license"
    )
    embedded_licenses = {(n, template.license) for n, template in enumerate(TEMPLATES)}
    # The MPL text mentions three GNU licenses, of which the LGPL has the longest title.
    (mpl_doc_id,) = (
        n
        for n, template in enumerate(TEMPLATES)
        if "Secondary License" in template.text
    )
    assert set(best_matches) == embedded_licenses | {(mpl_doc_id, "LGPL-2.1")}


def test_licenses_are_matched_on_full_text(spark):
    full_texts = {
        template.license: template.text
        for template in sorted(TEMPLATES, key=lambda t: len(t.text))
    }
    names = [
        "MIT",
        "ISC",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "Unlicense",
        "Apache-2.0",
        "GPL-2.0",
    ]
    rows = [
        (n, " ".join(full_texts[name].split()[15:])) for n, name in enumerate(names)
    ]
    # This condition is made up for the test.
    condition = "conditions: every use needs the written consent of the author and a yearly fee."
    rows += [(100, full_texts["MIT"].partition("conditions:")[0] + condition)]
    best_matches = collect_row_counts(
        scan_licenses(make_documents_df(spark, rows)).where("is_best"),
        "doc_id",
        "license",
    )
    assert set(best_matches) == set(enumerate(names))


def test_sample_documents_match_brute_force(spark, market_dir):
    rows = (
        queries.read_table(spark, market_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    actual = collect_row_counts(
        queries.license_matches(spark, market_dir), "doc_id", "license", "containment"
    )
    assert actual and actual == brute_force_license_matches(rows)


def test_handles_empty_input_and_rejects_invalid_templates(spark):
    assert scan_licenses(make_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        scan_licenses(
            make_documents_df(spark, []), [LicenseTemplate("X", "X", "too short")]
        )
