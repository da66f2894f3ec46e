from __future__ import annotations

import numpy as np
import pytest

from nightledger.llm import queries
from nightledger.llm.licenses import LicenseModel, summarise_scan
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, read_documents
from tests.support import assert_same_rows

pytestmark = pytest.mark.usefixtures("side_by_side")

# Synthetic license notices; none matches a template verbatim.
NOTICES = {
    "Copyright 2031 Example Ltd. ALL RIGHTS RESERVED": "proprietary",
    "This little tool is released under the MIT license, see COPYING.": "MIT",
    'Licensed under the Apache License, Version 2.0 (the "License");': "Apache",
    " * Distributed under the terms of the GNU Lesser General Public License, version 2.1": "LGPL",
    "The server is licensed under the GNU Affero General Public License.": "AGPL",
    "# SPDX-License-Identifier: GPL-2.0-or-later": "GPL",
    "Photos are licensed under CC BY 3.0 by their authors": "CC-BY",
    "Text is made available under CC BY-NC-SA 3.0": "CC-BY-NC-SA",
    f"{generate_text(1, 80)} Released under the BSD License. {generate_text(2, 80)}": "BSD",
}
# Synthetic negative examples that grant no known license.
OTHER_TEXT = [
    "The prisoner was released under the terms of an amnesty.",
    "Licensed under the Imaginary Community License, version 7.",
    "A general public meeting on the rights of tenants.",
    "Er kam mit dem Zug und mit der Bahn.",
    "The gnu is a large antelope.",
]


@pytest.fixture(scope="module")
def model(spark, sample):
    return LicenseModel.fit(queries.read_table(spark, sample))


def test_detects_paraphrased_notices_without_false_positives(spark, model):
    texts = [*NOTICES, *OTHER_TEXT]
    actual_df = summarise_scan(
        model.scan(documents(spark, list(enumerate(texts))))
    ).select("doc_id", "license")
    assert_same_rows(
        actual_df,
        [(doc_id, NOTICES.get(text, "unknown")) for doc_id, text in enumerate(texts)],
    )


def test_notice_spans_are_line_byte_offsets(spark, model):
    lines = [
        "Ünïcode first",
        "All rights reserved.",
        "",
        generate_text(1, 20_000),
        "Released under the MIT License.",
    ]
    text = "\n".join(lines)
    scan_df = model.scan(documents(spark, [(1, "no line end"), (2, text)])).where(
        "doc_id = 2"
    )
    assert [
        text.encode()[span.start : span.end].decode()
        for span in scan_df.first().notices
    ] == [lines[1], lines[4]]
    assert summarise_scan(scan_df).first().families == "MIT,proprietary"


def test_prediction_without_template_match_is_unconfirmed(spark, model):
    (notice,) = (
        model.scan(documents(spark, [(1, "gnu lesser, lgpl, lesser general")]))
        .first()
        .notices
    )
    assert (notice.family, notice.confirmed) == ("LGPL", False)


def test_unseen_prose_is_unknown_with_high_probability(model, largest):
    paragraphs = [
        text.partition("\n")[0]
        for _, text in read_documents(largest)[-500:]
        if len(text) > 500
    ]
    probabilities = model.probabilities(paragraphs)
    assert probabilities.sum(axis=1) == pytest.approx(1)
    assert np.quantile(probabilities[:, -1], 0.02) > 0.9


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_edge_case_rows_have_unknown_license(spark, rows):
    docs = documents(spark, rows)
    actual_df = summarise_scan(LicenseModel.fit(docs).scan(docs)).select(
        "doc_id", "license", "n_confirmed"
    )
    assert_same_rows(actual_df, [(doc_id, "unknown", 0) for doc_id, _ in rows])


def test_query_detects_license_notices_in_sample(spark, sample):
    markers = {
        "Apache": "Licensed under the Apache License",
        "CC-BY-NC": "Licensed under CC BY-NC",
        "GPL": "licensed under the GNU General Public License",
        "MIT": "Released under the MIT License",
        "proprietary": "All rights reserved",
    }
    rows = read_documents(sample)
    expected = [
        (doc_id, ",".join(name for name in markers if markers[name] in text))
        for doc_id, text in rows
    ]
    assert_same_rows(
        queries.detect_document_licenses(spark, sample).select("doc_id", "families"),
        expected,
    )
