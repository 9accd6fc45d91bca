"""Test that license matching tolerates formatting differences but not changes in wording."""

import textwrap

from pyspark.sql import functions as F

from linemill.llm import queries
from linemill.llm.corpus import load_corpus_table
from linemill.llm.license_texts import (
    APACHE_GRANT,
    FULL_TEXTS,
    MIT,
    default_license_texts,
)
from linemill.llm.licenses import (
    LICENSE_KEYWORDS,
    normalize_license_text,
    default_catalogue,
    find_licenses,
    scan_licenses,
)
from tests.comparison import get_physical_plan, collect_sorted
from tests.llm.texts import (
    LONG_TEXT,
    assert_passed_through,
    documents,
    make_empty_documents,
    make_edge_case_documents,
    generate_text,
)

CATALOGUE_SCHEMA = "license string, category string, text string"


def test_normalize_license_text(spark):
    text = "# Copyright (C) 2020 Nobody\n# All rights reserved.\n# 1. Non-Commercial LICENCE, v2.0 & “Version 2.01”"
    assert (
        documents(spark, [text])
        .select(normalize_license_text(F.col("text")))
        .first()[0]
        == "noncommerciallicense2and201"
    )


def test_each_normalized_default_text_maps_to_one_license(spark):
    license_counts = (
        default_catalogue(spark)
        .groupBy(normalize_license_text(F.col("text")))
        .agg(F.count_distinct("license").alias("n"))
    )
    assert license_counts.agg(F.max("n")).first()[0] == 1


def test_every_default_text_contains_a_prefilter_keyword():
    assert all(
        any(keyword in text.lower() for keyword in LICENSE_KEYWORDS)
        for _, _, text in default_license_texts()
    )


def test_full_texts_match_regardless_of_formatting(spark):
    # The copyright holders are fictional.
    texts = [
        f"The MIT Licence (MIT)\n\nCopyright © 2019-2024 Jane Roe{MIT}",
        textwrap.fill(
            MIT.upper().replace("SUBLICENSE", "SUB-LICENCE"),
            50,
            subsequent_indent=" * ",
        ),
        "Copyright (c) 1999, Example Ltd\r\nAll rights reserved.\r\n"
        + FULL_TEXTS["BSD-3-Clause"]
        .replace("HOLDER OR", "OWNER OR")
        .replace("1.", "*")
        .replace("2.", "(b)"),
        FULL_TEXTS["BSD-2-Clause"],
    ]
    expected = [(0, "MIT"), (1, "MIT"), (2, "BSD-3-Clause"), (3, "BSD-2-Clause")]
    assert collect_sorted(find_licenses(documents(spark, texts))) == [
        (*row, "permissive", "document") for row in expected
    ]


def test_changed_wording_does_not_match(spark):
    texts = [
        MIT + "The Software shall be used for Good, not Evil.",
        MIT.replace("free of charge", "for a fee"),
        "This is not released under the MIT License.",
        "Licensed under the Apache License, Version 2.1.",
    ]
    assert collect_sorted(find_licenses(documents(spark, texts))) == []


def test_finds_embedded_notices_and_reports_strictest_category(
    spark, without_broadcasts
):
    header = textwrap.indent(
        f"Copyright 2020 Example\n{APACHE_GRANT}\n    http://example.org/\n",
        "// ",
        bool,
    )
    texts = [
        f"{header}\nint main() {{}}",
        f"Released under the MIT License.\n{LONG_TEXT}\nlicensed under cc by-nc 4.0",
    ]
    docs = documents(spark, texts)
    assert collect_sorted(find_licenses(docs).drop("category")) == [
        (0, "Apache-2.0", "paragraph"),
        (1, "CC-BY-NC-4.0", "line"),
        (1, "MIT", "line"),
    ]
    assert collect_sorted(scan_licenses(docs).drop("text")) == [
        (0, ["Apache-2.0"], "permissive"),
        (1, ["CC-BY-NC-4.0", "MIT"], "non_commercial"),
    ]


def test_custom_catalogue_does_not_require_keywords(spark):
    rows = [
        ("Beer", "odd", "Buy me a beer."),
        ("Ale", "permissive", "buy me a BEER"),
        ("Blank", None, "..."),
    ]
    rows.append((None, None, None))
    docs = documents(spark, [f"{generate_text(9, 0)}\nBuy me a beer!", "", "?"])
    assert collect_sorted(
        scan_licenses(docs, spark.createDataFrame(rows, CATALOGUE_SCHEMA)).drop("text")
    ) == [
        (0, ["Ale", "Beer"], "odd"),
        (1, [], "unknown"),
        (2, [], "unknown"),
    ]


def test_query_finds_license_notices_in_sample_data(spark, sample_tables):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Released under the MIT License.": "MIT",
    }
    docs = load_corpus_table(spark, sample_tables, "documents").collect()
    expected = {
        doc.doc_id: ",".join(name for line, name in notices.items() if line in doc.text)
        for doc in docs
    }
    result = queries.document_licenses(spark, sample_tables)
    assert "Python" not in get_physical_plan(result)
    assert {row.doc_id: row.licenses for row in result.collect()} == expected


def test_edge_case_rows(spark):
    catalogue = spark.createDataFrame(
        [
            ("A", "copyleft", generate_text(60, 1)),
            ("B", "copyleft", generate_text(60, 3)),
        ],
        CATALOGUE_SCHEMA,
    )
    docs = make_edge_case_documents(spark).withColumn("category", F.lit(7))
    for row in assert_passed_through(scan_licenses(docs, catalogue)):
        assert row.licenses == {
            generate_text(60, 1): ["A"],
            generate_text(60, 3): ["B"],
        }.get(row.text, [])
        assert row.category == ("copyleft" if row.licenses else "unknown")
    assert (
        scan_licenses(
            make_empty_documents(spark), spark.createDataFrame([], CATALOGUE_SCHEMA)
        ).count()
        == 0
    )
