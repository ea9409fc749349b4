"""License detection tests. All notices and typos are synthetic."""

import re

from tests.llm.brute_force import lower_ascii
from tests.llm.corpora import (
    make_corpus_df,
    read_document_texts,
    edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, collect_sorted_rows
from weekpulse.llm import queries
from weekpulse.llm.licenses import Notice, scan_notices

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def summarize_exact_matches(doc_id: int, text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    matches = {
        start: label
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + phrase.count(" ") + 1] == phrase.split()
    }
    position_bounds = min(matches, default=None), max(matches, default=None)
    return (
        doc_id,
        len(words),
        len(matches),
        *position_bounds,
        ",".join(sorted(set(matches.values()))),
    )


def scan_matches(spark, texts: list[str], *notices: list[Notice]) -> list[list[dict]]:
    scanned = scan_notices(make_corpus_df(spark, enumerate(texts)), *notices).orderBy(
        "doc_id"
    )
    return scanned.toArrow()["matches"].to_pylist()


def test_exact_match_positions_agree_with_brute_force(spark, folders, tmp_path):
    edge_case_texts = [
        "CC-BY-NC cc by nc\ncc_by_nc",
        "acc by nc, cc by ncc, cc by nc\xa0, ćc by nc",
        "under the under the MIT License under the MIT license.",
        "Apache License,\n\tVersion 2.0 apache license version 20",
        "undr the mit license under the mit licence under the mit license",
        generate_text(50_000, 1) + " under the MIT license",
    ]
    rows = [
        *read_document_texts(folders["sf0.01"]),
        *enumerate(edge_case_texts, 5000),
        *edge_case_rows(),
    ]
    make_corpus_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_sorted_rows(queries.license_notices(spark, str(tmp_path)))
    assert_same_rows(
        [row[:6] for row in actual], [summarize_exact_matches(*row) for row in rows]
    )
    for *_, base_labels, labels, score in actual:
        assert set(base_labels.split(",")) - {""} <= set(labels.split(","))
        assert score == 1 if base_labels else (0 < score <= 1) == bool(labels)


def test_fuzzy_match_tolerates_two_edits_at_any_position(spark):
    phrase = "mozilla public license"
    positions = [(a, b) for b in range(len(phrase)) for a in range(b)]
    replace_delete_variants = [
        f"{phrase[:a]}x{phrase[a + 1 : b]}{phrase[b + 1 :]}" for a, b in positions
    ]
    insert_variants = [f"{phrase[:a]}x{phrase[a:b]}é{phrase[b:]}" for a, b in positions]
    texts = [
        f"see {variant} today" for variant in replace_delete_variants + insert_variants
    ]
    for matches in scan_matches(spark, texts, [Notice("mpl", phrase, 2)]):
        assert [(match["label"], match["edits"] in (1, 2)) for match in matches] == [
            ("mpl", True)
        ]


def test_span_offsets_refer_to_original_text(spark):
    text = "😀 Voilà -- GNU Genral Public\n  Licence! All rights reserved"
    [matches] = scan_matches(spark, [text])
    assert [
        (m["label"], m["edits"], m["word"], text[m["start"] : m["stop"]])
        for m in matches
    ] == [
        ("gpl", 2, 2, "GNU Genral Public\n  Licence"),
        ("all-rights-reserved", 0, 6, "All rights reserved"),
    ]


def test_other_licenses_and_too_many_edits_do_not_match(spark):
    texts = [
        "Apache License Version 1.1",
        "CC BY-ND",
        "under the BSD license",
        "al right reserved",
    ]
    assert scan_matches(spark, texts) == [[]] * 4


def test_empty_corpus_produces_no_rows(spark):
    assert scan_matches(spark, []) == []
