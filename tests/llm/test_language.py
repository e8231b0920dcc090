"""Test language identification on synthetic languages."""

from __future__ import annotations

import pytest

from marquee.llm.language import LanguageIdentifier
from tests.llm.corpus import (
    SYLLABLES,
    collect_by_id,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (i, generate_text(i, 200, lang), lang)
        for i, lang in enumerate([*SYLLABLES, "bb"] * 15)
    ]
    edge_cases = [
        (None, generate_text("x", 50), "aa"),
        (100, None, "aa"),
        (101, "words", None),
        (102, "123", "digits"),
        rows[0],
    ]
    return LanguageIdentifier.fit(
        with_clashing_columns(
            create_documents_df(spark, rows + edge_cases), "word", "place", "count"
        )
    )


def test_identifies_unseen_documents_from_full_text(spark, identifier):
    rows = [
        (i, generate_text(("new", i), 40, lang).upper(), lang)
        for i, lang in enumerate([*SYLLABLES] * 10)
    ]
    rows.append(
        (99, generate_text(1, 2_000, "aa") + generate_text(2, 50_000, "bb"), "bb")
    )
    for row in collect_by_id(
        identifier.identify(create_documents_df(spark, rows))
    ).values():
        assert (row["lang_pred"], row["rejected"]) == (row["lang"], False)
        assert 0.5 < row["score"] <= 1


def test_texts_without_letters_are_undetermined(spark, identifier):
    rows = [(1, None), (2, ""), (3, "12 + 3 😀"), (3, "12 + 3 😀"), (None, "x")]
    actual = collect_by_id(
        identifier.identify(
            with_clashing_columns(create_documents_df(spark, rows), "score", "Rejected")
        )
    )
    assert {
        (actual[i]["lang_pred"], actual[i]["score"], actual[i]["rejected"])
        for i in (1, 2, 3)
    } == {("und", 0, True)}
    assert actual[None]["lang_pred"] in SYLLABLES


def test_tie_predicts_more_frequent_language_and_is_rejected(spark, identifier):
    assert list(identifier.dictionaries) == ["bb", "aa", "cc"]
    tied_identifier = LanguageIdentifier(
        dict.fromkeys(("zz", "aa"), identifier.dictionaries["aa"])
    )
    row = tied_identifier.identify(
        create_documents_df(spark, [(1, generate_text(0, 100))])
    ).first()
    assert (row.lang_pred, row.margin, row.rejected) == ("zz", 0, True)


@pytest.mark.parametrize(
    ("known", "expected"), [((), ("und", True)), (("aa",), ("aa", False))]
)
def test_fewer_than_two_languages(spark, identifier, known, expected):
    subset_identifier = LanguageIdentifier(
        {lang: identifier.dictionaries[lang] for lang in known}
    )
    row = subset_identifier.identify(
        create_documents_df(spark, [(1, generate_text("new", 100))])
    ).first()
    assert (row.lang_pred, row.rejected) == expected


def test_fit_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 2"):
        LanguageIdentifier.fit(
            create_documents_df(spark, [(i, "text", str(i)) for i in range(3)]),
            max_languages=2,
        )
