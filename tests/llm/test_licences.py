"""Tests for licence detection. The notices are synthetic, with wordings absent from the training data."""

import random
import re
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from storytide.llm.licences import CLASSES, learn_licences, scan_licences
from storytide.llm.queries import detect_document_licences
from tests.compare import get_physical_plan
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_no_python_udfs,
    documents,
    generate_text,
)

STANDARD_TEXTS = Path("/usr/share/common-licenses")
NOTICES = {
    "Our library ships under the permissive MIT license, so enjoy.": "MIT",
    "# Permission is hereby granted, free of charge, to any person\n# obtaining a copy of this "
    'software and associated documentation\n# files (the "Software"), to deal in the Software '
    "without restriction, including the rights to use and copy": "MIT",
    "The code may be used under Apache License 2.0 only.": "Apache",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "The firmware is covered by version 2 of the GNU General Public License.": "GPL",
    "We offer this toolkit under the GNU Lesser General Public License 2.1.": "LGPL",
    "SERVER CODE: GNU AFFERO GENERAL PUBLIC LICENSE": "AGPL",
    "These files fall under the Mozilla Public License.": "MPL",
    "Photo by a reader, CC BY 2.0": "CC-BY",
    "Maps are shared under CC BY-SA 2.5.": "CC-BY-SA",
    "Our articles carry a Creative Commons Attribution-NonCommercial licence.": "CC-BY-NC",
    "Lecture notes: CC BY-NC-SA 4.0": "CC-BY-NC-SA",
    "The data are offered under CC0 1.0.": "public-domain",
    "© 2021 Example Press. All rights reserved.": "proprietary",
    "This font is licensed under the Wombat Artistic License, edition 7.": "unknown",
    "He studied physics at MIT before the war.": "none",
    "The general public was not told about the new road.": "none",
    "Apache helicopters flew over the valley.": "none",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    return learn_licences(
        documents(
            spark, EDGE_CASE_ROWS + [(n, generate_text(rng, 9)) for n in range(99)]
        )
    )


def test_classifies_unseen_wordings_by_licence_family(spark, model):
    rows = scan_licences(documents(spark, enumerate(NOTICES)), model).collect()
    assert {row.text: row.licence for row in rows} == NOTICES


def test_classifies_unseen_licences_as_unknown(spark, model):
    rng = random.Random(2)
    templates = [
        "Our fonts come under the {} Font License.",
        "Made available under {} Licence 1.2",
    ]
    texts = [
        template.format(generate_text(rng, 1).title()) for template in templates * 10
    ]
    rows = scan_licences(documents(spark, enumerate(texts)), model).collect()
    findings = [finding for row in rows for finding in row.findings]
    assert [(finding.family, finding.probability > 0.5) for finding in findings] == [
        ("unknown", True)
    ] * 20


def test_scans_every_paragraph_of_long_text(spark, model):
    text = f"All rights reserved.\n{LONG_TEXT}\n\nReleased under the MIT License."
    [row] = scan_licences(documents(spark, [(1, text)]), model).collect()
    assert row.licences == ["MIT", "proprietary"]
    assert [
        (finding.paragraph, finding.text, finding.similarity)
        for finding in row.findings
    ] == [
        (0, "All rights reserved.", 1.0),
        (2, "Released under the MIT License.", 1.0),
    ]
    assert all(0.8 < finding.probability <= 1 for finding in row.findings)


def test_prediction_without_template_match_is_unknown(spark, model):
    text = "Licensed under terms that Apache people like."
    [row] = scan_licences(documents(spark, [(1, text)]), model).collect()
    assert [(finding.family, finding.confirmed) for finding in row.findings] == [
        ("Apache", False)
    ]
    assert (row.licence, row.licences) == ("unknown", [])


def test_lists_dual_licences_and_leaves_negations_and_mentions_unconfirmed(
    spark, model
):
    expected = {
        "SPDX-License-Identifier: MIT OR Apache-2.0": ("MIT", ["Apache", "MIT"]),
        "Under the MIT License.\nUnder the BSD License.": ("BSD", ["BSD", "MIT"]),
        "Dual licensed under the MIT and GPL licenses.": ("MIT", ["GPL", "MIT"]),
        "This is not released under the MIT License.": ("unknown", []),
        "Unlike the MIT License, ours is long.": ("unknown", []),
        "We wrote an essay about the GNU General Public License.": ("unknown", []),
    }
    rows = scan_licences(documents(spark, enumerate(expected)), model).collect()
    assert {row.text: (row.licence, row.licences) for row in rows} == expected


@pytest.mark.skipif(
    not STANDARD_TEXTS.is_dir(), reason="the system has no licence texts"
)
def test_classifies_system_licence_files_by_family(spark, model):
    paths = [path for path in STANDARD_TEXTS.iterdir() if not path.is_symlink()]
    input_df = documents(spark, enumerate(path.read_text() for path in paths))
    actual = {
        paths[row.doc_id].name: row.licence
        for row in scan_licences(input_df, model).collect()
    }
    family_overrides = {"Artistic": "unknown", "CC0-1.0": "public-domain"}
    assert actual == {
        name: family_overrides.get(name, name.partition("-")[0]) for name in actual
    }


def test_probabilities_match_reference_softmax(spark, model):
    for row in scan_licences(documents(spark, enumerate(NOTICES)), model).collect():
        words = re.findall(r"[^\W_]+", row.text.lower())
        ngrams = {*words, *map(" ".join, pairwise(words))} & model.weights.keys()
        exp_logits = np.exp(
            np.sum([model.intercepts, *map(model.weights.get, ngrams)], axis=0)
        )
        expected = [
            (
                CLASSES[exp_logits.argmax()],
                pytest.approx(exp_logits.max() / exp_logits.sum()),
            )
        ]
        assert [finding[2:4] for finding in row.findings] == expected * (
            row.licence != "none"
        )


def test_edge_case_rows_have_no_licence(spark, model):
    rows = scan_licences(documents(spark, EDGE_CASE_ROWS), model).collect()
    assert [(row.doc_id, row.text) for row in rows] == EDGE_CASE_ROWS
    assert all(
        (row.licence, row.findings, row.score) == ("none", [], "mine") for row in rows
    )


def test_trains_on_built_in_examples_when_corpus_is_empty(spark):
    model = learn_licences(documents(spark, []))
    input_df = documents(
        spark, [(1, "Released under the MIT License."), (2, "Hello there.")]
    )
    assert [row.licence for row in scan_licences(input_df, model).collect()] == [
        "MIT",
        "none",
    ]
    assert scan_licences(documents(spark, []), model).collect() == []


def test_query_finds_licence_notices_in_sample(spark, medium_sample):
    phrases = {
        "Apache": "apache license",
        "CC-BY-NC": "cc by-nc",
        "GPL": "general public license",
        "MIT": "mit license",
        "proprietary": "all rights reserved",
    }
    result_df = detect_document_licences(spark, medium_sample)
    assert {row.doc_id: row.licences for row in result_df.collect()} == {
        row["doc_id"]: [
            name for name, phrase in phrases.items() if phrase in row["text"].lower()
        ]
        for row in pq.read_table(f"{medium_sample}/documents.parquet").to_pylist()
    }
    assert_no_python_udfs(result_df)
    assert "Exchange" not in get_physical_plan(result_df)
