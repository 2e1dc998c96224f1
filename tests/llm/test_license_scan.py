import math
import textwrap
import tracemalloc

import pytest

from hooplake.llm import license_scan, queries
from hooplake.llm.license_scan import LicenseScanner, scan_licenses
from hooplake.llm.license_templates import TEMPLATES, Template
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    random_text,
    read_rows,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows, executed_plan

FULL_TEXTS = {
    template.license: template.text for template in TEMPLATES if template.form == "text"
}


@pytest.fixture(scope="module")
def scan():
    return LicenseScanner(TEMPLATES, least_similarity=0.9).scan


def confirmed(findings):
    return [finding.license for finding in findings if finding.confirmed]


@pytest.mark.parametrize(
    "template", TEMPLATES, ids=lambda template: f"{template.license}-{template.form}"
)
def test_identifies_each_template_standalone_and_inside_comment(scan, template):
    wrapped = textwrap.fill(template.text.upper(), 30, break_long_words=False)
    comment = textwrap.indent(wrapped, " * ")
    for text in (
        template.text,
        f"{random_text(1, 50)}\n/*\n{comment}\n */ then {random_text(2, 50)}",
    ):
        [finding] = scan(text)
        assert (finding.license, finding.form) == template[:2]
        assert (
            finding.confirmed and finding.differences == [] and finding.reduction > 0.5
        )


def test_reports_harmless_differences_and_rejects_substantive_ones(scan):
    # These license texts are deliberately altered for the test.
    [harmless] = scan(
        FULL_TEXTS["MIT"].replace("AUTHORS OR COPYRIGHT HOLDERS", "EXAMPLE CLUB")
    )
    assert harmless.confirmed
    assert harmless.differences == ["authors or copyright holders -> example club"]
    [negated] = scan(FULL_TEXTS["MIT"].replace("is hereby", "is not hereby"))
    assert (negated.license, negated.confirmed, negated.differences) == (
        "MIT",
        False,
        ["-> not"],
    )
    [unknown_version] = scan("See the Apache License, Version 1.1, for more.")
    assert (unknown_version.confirmed, unknown_version.differences) == (
        False,
        ["2 -> 1.1"],
    )


@pytest.mark.parametrize(
    "text",
    [
        "They lost their driving license, and the public never heard that version.",
        "This file is not released under the MIT License.",
        "This isn't under the MIT License.",
        "It is not licensed under the terms of the Apache License, Version 2.0.",
        "It is no longer\n * distributed under the GPLv3.",
        "Copyright law grants rights, all of which are reserved for a time.",
    ],
)
def test_does_not_confirm_incidental_or_negated_mentions(scan, text):
    assert confirmed(scan(text)) == []


@pytest.mark.parametrize(
    ("notice", "name"),
    [
        ("Released under MIT License.", "MIT"),
        ("Warranty? No. Under the MIT License.", "MIT"),
        ("No warranty at all, and licensed under the MIT License", "MIT"),
        ("SPDX-License-Identifier: MIT-0", "MIT-0"),
        ("Licensed under Apache License 2.0", "Apache-2.0"),
        ("under the Apache 2.0 licence", "Apache-2.0"),
        ("GNU General Public License v3.0", "GPL-3.0"),
        ("GNU General Public License, version 2 or later", "GPL-2.0-or-later"),
        ("GNU Lesser General Public License v2.1", "LGPL-2.1"),
        ("under the GNU AGPL v3", "AGPL-3.0"),
        ("License: GPLv2", "GPL-2.0"),
        ("Creative Commons Attribution-Share Alike 3.0 Unported", "CC-BY-SA-3.0"),
        ("Creative Commons Attribution-Non-Commercial-NoDerivs 2.5", "CC-BY-NC-ND-2.5"),
    ],
)
def test_confirms_common_notice_variants_regardless_of_surrounding_text(
    scan, notice, name
):
    for seed in range(20):
        assert confirmed(
            scan(f"{random_text(seed, seed)}. {notice}\n{random_text(-seed, seed % 7)}")
        ) == [name]


def test_finds_all_licenses_with_offsets_in_long_notice_file(scan):
    names = [*FULL_TEXTS] * 3
    text = "É\n" + "\n\n".join(FULL_TEXTS[name] for name in names)
    findings = scan(text)
    assert confirmed(findings) == names
    assert text[findings[0].start : findings[0].end] == FULL_TEXTS["MIT"].rstrip(".")


def test_chunked_scan_matches_unchunked_scan(scan, monkeypatch):
    license_texts = [
        *FULL_TEXTS.values(),
        "not made available under the MIT License",
        "CC BY 4.0",
    ] * 4
    text = " ".join(
        f"{random_text(n, n)} {license_text}"
        for n, license_text in enumerate(license_texts)
    )
    monkeypatch.setattr(license_scan, "PASSAGE_WORDS", math.inf)
    unchunked_findings = scan(text)
    monkeypatch.setattr(license_scan, "PASSAGE_WORDS", 1)
    assert (
        len(unchunked_findings) == len(license_texts)
        and scan(text) == unchunked_findings
    )


def test_scan_memory_does_not_grow_with_text_length(scan):
    def measure_peak_memory(num_words):
        text = f"{random_text(1, num_words)} under the MIT License"
        tracemalloc.start()
        try:
            assert confirmed(scan(text)) == ["MIT"]
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_memory(100_000) < 2 * measure_peak_memory(10_000)


def test_handles_edge_case_rows_and_notice_at_end_of_long_text(spark):
    dual_licensed = (
        None,
        "Either the MIT licence or the Apache License 2.0. Or Apache License, version 2.",
    )
    cases = [(doc_id, text, []) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    cases += [(*dual_licensed, ["Apache-2.0", "MIT"])] * 2
    cases.append((99, f"{random_text(1, 100_000)} (CC-BY-SA 4.0)", ["CC-BY-SA-4.0"]))
    docs = with_conflicting_columns(
        table(spark, [case[:2] for case in cases]), "findings", "licenses"
    )
    assert_rows(scan_licenses(docs).select("doc_id", "text", "licenses"), cases)
    assert scan_licenses(table(spark, [])).collect() == []


def test_custom_template_matches_without_standard_license_keywords(spark):
    # A fictional license.
    custom_templates = [
        Template(
            "Court-1.0", "text", "Share this playbook freely with every visiting team"
        )
    ]
    docs = table(
        spark, [(1, "Note: share this playbook freely with every visiting team!")]
    )
    assert scan_licenses(docs, custom_templates).first().licenses == ["Court-1.0"]


def test_query_finds_expected_licenses_without_shuffle(spark, data_dir):
    notices = {
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "GNU General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "the MIT License",
    }
    result = queries.document_licenses(spark, data_dir)
    assert "Exchange" not in executed_plan(result)
    texts = {doc["doc_id"]: doc["text"].lower() for doc in read_rows(data_dir)}
    expected = [
        (doc_id, [name for name in notices if notices[name].lower() in texts[doc_id]])
        for doc_id in texts
    ]
    assert any(names for _, names in expected)
    assert_rows(result.select("doc_id", "licenses"), expected)
