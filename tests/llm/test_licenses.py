import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, clean_text, documents
from tests.support import (
    collect_dicts,
    create_df,
    get_physical_plan,
    collect_sorted_tuples,
)
from wikiloom.llm import license_model, licenses
from wikiloom.llm.license_model import (
    LicenseModel,
    generate_license_examples,
    word_pairs,
)
from wikiloom.llm.license_notices import LICENSE_NAMES, LICENSE_EXCERPTS
from wikiloom.llm.licenses import scan_licenses

NOTICES = {
    "Released under the MIT License.": "mit",
    "Our parser is MIT-licensed, so feel free to embed it.": "mit",
    "Licensed under the Apache License, Version 2.0.": "apache",
    "// SPDX-License-Identifier: Apache-2.0": "apache",
    "This work is licensed under the GNU General Public License, version 3.": "gpl",
    " * under the terms of the GNU Lesser\n * General Public Licence, version 2.1": "lgpl",
    "The server comes under the GNU Affero General Public License.": "agpl",
    "Licensed under CC BY-NC 4.0.": "cc-by-nc",
    "Text is available under CC BY-SA 3.0; other terms may apply.": "cc-by-sa",
    "Photo: CC BY 4.0": "cc-by",
    "All rights reserved.": "proprietary",
    "© 2020 Example Ltd. ALL RIGHTS RESERVED": "proprietary",
    "Licensed under the Sleepy Walrus Public License, version 9.": "unknown",
    "Er kommt mit einer Lizenz. He left MIT without a fishing license.": "unknown",
    "An Apache helicopter flew over the general public.": "unknown",
    "We compared Apache 2.0 and nginx": "unknown",
    "This code is NOT licensed under the MIT License.": "unknown",
    "It isn't available under the terms of the GNU General Public License.": "unknown",
    "Many people find the Mozilla Public License hard to read.": "unknown",
}
# Full license texts installed on Debian-based systems.
SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")
SYSTEM_LICENSE_FAMILIES = {
    **{"Apache-2.0": "apache", "BSD": "bsd", "CC0-1.0": "public-domain"},
    **dict.fromkeys(["GPL-1", "GPL-2", "GPL-3"], "gpl"),
    **dict.fromkeys(["LGPL-2", "LGPL-2.1", "LGPL-3"], "lgpl"),
    **dict.fromkeys(["MPL-1.1", "MPL-2.0"], "mpl"),
    **dict.fromkeys(["Artistic", "GFDL-1.2", "GFDL-1.3"], "unknown"),
}


def reference_notices(text):
    """Yield (paragraph index, license family, evidence score) for each notice in the text."""
    model = license_model.default_model()
    for index, paragraph in enumerate(
        re.split(licenses.PARAGRAPH_BREAK, text, flags=re.ASCII)
    ):
        ngrams = {
            *license_model.words(paragraph),
            *word_pairs(paragraph),
        } & model.weights.keys()
        odds = np.exp(np.sum([model.bias, *map(model.weights.get, ngrams)], axis=0))
        family, probability = model.families[odds.argmax()], odds.max() / odds.sum()
        grant_text = re.sub(
            licenses.NEGATED_GRANT, "not", paragraph.lower(), flags=re.ASCII
        )
        title = re.match(licenses.TITLE_LINES, grant_text)[0]
        grant_text = " and ".join(
            [title, *re.findall(licenses.GRANT_CLAUSE, grant_text, re.ASCII)]
        )
        overlap_counts = [
            count
            for candidate, templates in (
                (paragraph, LICENSE_EXCERPTS),
                (grant_text, LICENSE_NAMES),
            )
            for bigrams in map(word_pairs, templates.get(family, ()))
            if (count := len({*bigrams} & {*word_pairs(candidate)}))
            >= 0.7 * len(bigrams)
        ]
        if overlap_counts and probability >= 0.5:
            yield index, family, max(overlap_counts) * probability * (1 if index else 4)


def assert_scan_matches_reference(spark, texts):
    rows = sorted(
        collect_dicts(scan_licenses(documents(spark, texts))),
        key=lambda row: row["doc_id"],
    )
    for row, text in zip(rows, texts, strict=True):
        expected, family_scores = list(reference_notices(text)), Counter(unknown=1e-6)
        actual = [(n["paragraph"], n["family"], n["evidence"]) for n in row["notices"]]
        assert actual == [
            (*notice[:2], pytest.approx(notice[2])) for notice in expected
        ]
        for _, family, evidence in expected:
            family_scores[family] += 1e-3 if family == "proprietary" else evidence
        assert row["license"] == max(family_scores, key=family_scores.get)
    return [row["license"] for row in rows]


def test_scan_matches_reference(spark):
    texts = [
        "\n\n".join(list(NOTICES)[start : start + 4]) for start in range(len(NOTICES))
    ]
    assert len(set(assert_scan_matches_reference(spark, texts))) > 5


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(), reason="no licence texts are installed"
)
def test_classifies_full_license_texts_despite_mentions_of_other_licenses(spark):
    texts = [
        (SYSTEM_LICENSES_DIR / name).read_text() for name in SYSTEM_LICENSE_FAMILIES
    ]
    families = assert_scan_matches_reference(spark, texts)
    assert (
        dict(zip(SYSTEM_LICENSE_FAMILIES, families, strict=True))
        == SYSTEM_LICENSE_FAMILIES
    )


def test_detects_notices_in_prose_without_python_udfs_or_shuffle(spark):
    texts = [
        f"{clean_text(n)}\n{notice}\n{clean_text(-n)}"
        for n, notice in enumerate(NOTICES)
    ]
    scanned_df = scan_licenses(documents(spark, [*texts, *EDGE_CASE_TEXTS]))
    families = [
        family for _, family in collect_sorted_tuples(scanned_df, "doc_id", "license")
    ]
    assert dict(zip(NOTICES, families)) == NOTICES
    assert set(families[len(NOTICES) :]) == {"unknown"}
    assert not any(
        node in get_physical_plan(scanned_df)
        for node in ("Python", "Arrow", "Exchange")
    )


def test_classifies_held_out_paragraphs_with_calibrated_probabilities(spark):
    examples = generate_license_examples(600, seed=1)
    scanned_df = scan_licenses(documents(spark, [text for text, _ in examples]))
    rows = collect_sorted_tuples(scanned_df, "doc_id", "license", "probability")
    assert sum(family == examples[n][1] for n, family, _ in rows) >= 0.95 * len(rows)
    predictions = [
        (family == examples[n][1], probability)
        for n, family, probability in rows
        if probability
    ]
    num_correct, expected_correct = map(sum, zip(*predictions, strict=True))
    assert expected_correct == pytest.approx(num_correct, rel=0.03)


def test_lists_all_notices_and_prefers_license_over_all_rights_reserved(spark):
    text = "All rights reserved.\nNothing here.\n\n\nReleased under the MIT License."
    (row,) = collect_dicts(scan_licenses(documents(spark, [text])))
    notices = [(notice["paragraph"], notice["family"]) for notice in row["notices"]]
    assert (row["license"], row["containment"]) == ("mit", 1)
    assert notices == [(0, "proprietary"), (2, "mit")]


def test_prediction_requires_template_match(spark):
    examples = [("walrus terms apply", "walrus"), ("nice weather today", "unknown")]
    training_rows = [
        (f"{text} {n}", family) for n in range(40) for text, family in examples
    ]
    model = LicenseModel.fit(
        create_df(spark, "paragraph string, family string", training_rows), 60
    )
    docs = documents(
        spark, ["The walrus terms apply.", "Terms for a walrus that may apply"]
    )
    scanned_df = scan_licenses(docs, model, {"walrus": ["walrus terms apply"]})
    assert collect_sorted_tuples(scanned_df, "doc_id", "license") == [
        (0, "walrus"),
        (1, "unknown"),
    ]
