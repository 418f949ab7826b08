"""Test license detection on handwritten variants of known licenses. The copyright holders are fictional."""

import hashlib
import textwrap

from tests.compare import assert_rows_equal
from tests.llm.corpus import make_docs_df, generate_text
from tillbook.llm.known_licenses import MIT, load_known_licenses
from tillbook.llm.licenses import license_digest, scan_licenses


def test_matching_ignores_formatting_but_not_wording(spark):
    reformatted = [
        MIT.upper(),
        f"MIT License\r\n\r\nCopyright (c) 2020 Example Ltd\r\nAll rights reserved.\r\n{MIT}",
        f"© Someone\n{MIT}".replace("sublicense", "sub-licence")
        .replace("HOLDERS", "OWNERS")
        .replace(" and ", " & "),
        *(
            textwrap.indent(textwrap.fill(MIT.replace('"', "”"), width), " * ")
            for width in range(20, 90, 3)
        ),
    ]
    reworded = [
        MIT.replace("free of charge", "for a fee"),
        MIT + "Not for commercial use.",
        MIT[:-50],
    ]
    result = scan_licenses(
        make_docs_df(spark, enumerate(reformatted + reworded))
    ).orderBy("doc_id")
    assert [row.text_license for row in result.collect()] == ["MIT"] * len(
        reformatted
    ) + [None] * len(reworded)


def test_matching_ignores_list_markers(spark):
    text = load_known_licenses(spark).filter("license_id = 'BSD-3-Clause'").first().text
    reformatted = (
        text.replace("\n1.", "\n (a)").replace("\n2.", "\n *").replace("\n3.", "\n(c)")
    )
    assert (
        scan_licenses(make_docs_df(spark, [(1, reformatted)])).first().text_license
        == "BSD-3-Clause"
    )


def test_license_notice_must_match_whole_line(spark):
    rows = [
        (
            1,
            f"{generate_text(1, 200_000)}\n# SPDX-License-Identifier: ISC\nReleased under the MIT Licence",
        ),
        (2, "It was never released under the MIT License."),
    ]
    result = scan_licenses(make_docs_df(spark, rows)).drop("digest")
    assert_rows_equal(result, [(1, None, ["ISC", "MIT"], True), (2, None, [], False)])


def test_handles_edge_case_rows_with_custom_catalogue(spark, no_broadcast):
    entries = [
        ("B", "Do as you like"),
        ("A", "do as you like!"),
        ("C", None),
        ("D", "..."),
        (None, "Other"),
    ]
    catalogue = spark.createDataFrame(entries, "license_id string, text string")
    rows = [
        (1, "Do as you like."),
        (1, "Do as you like."),
        (1, "Other"),
        (None, "Other"),
        (2, None),
        (3, ""),
        (4, "?"),
    ]
    matched_digest, unmatched_digest, empty_digest = (
        hashlib.sha256(text).hexdigest() for text in (b"doasyoulike", b"other", b"")
    )
    expected = [(1, matched_digest, "A", ["A"], True)] * 2 + [
        (doc_id, unmatched_digest, None, [], False) for doc_id in (1, None)
    ]
    expected += [(doc_id, empty_digest, None, [], False) for doc_id in (2, 3, 4)]
    assert_rows_equal(scan_licenses(make_docs_df(spark, rows), catalogue), expected)
    assert (
        not scan_licenses(make_docs_df(spark, rows), catalogue.limit(0))
        .filter("has_license")
        .collect()
    )
    assert not scan_licenses(make_docs_df(spark, [])).collect()


def test_known_licenses_have_unique_digests(spark):
    pairs = (
        load_known_licenses(spark)
        .select("license_id", license_digest("text").alias("digest"))
        .distinct()
        .collect()
    )
    assert len({pair.digest for pair in pairs}) == len(pairs)
