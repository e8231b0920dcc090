"""Test boilerplate line removal on synthetic pages."""

from __future__ import annotations

from marquee.llm.line_dedup import drop_boilerplate_lines, url_host
from tests.llm.corpus import collect_by_id, create_documents_df, with_clashing_columns


def test_boilerplate_is_detected_by_document_frequency_per_host(spark):
    small_host_rows = [
        (i, f"HTTPS://A.example/{i}", f"menu\nown {i}\n\n menu \r" + "\nhalf" * (i < 2))
        for i in range(4)
    ]
    large_host_rows = [
        (i, f"http://b.example/{i}", "menu\n" * (i < 13) + f"own {i}\nown {i}\nown {i}")
        for i in range(10, 20)
    ]
    rows = [*small_host_rows, *large_host_rows, (30, "http://c.example", "menu")]
    pages = spark.createDataFrame(rows, "doc_id long, url string, text string")
    actual = collect_by_id(
        drop_boilerplate_lines(pages, url_host("url"), ratio=0.5, min_pages=2)
    )
    assert [actual[i]["text"] for i in (0, 3, 30)] == [
        "own 0\n\nhalf",
        "own 3\n",
        "menu",
    ]
    assert (actual[0]["n_lines"], actual[0]["n_dropped_lines"]) == (5, 2)
    assert all(actual[i]["text"] == text for i, _, text in large_host_rows)


def test_handles_edge_case_rows_and_clashing_columns(cluster_like):
    long_text = "\n".join(f"line {i}\nfooter" for i in range(40_000))
    rows = [
        (1, None),
        (2, ""),
        (3, "footer"),
        (4, "a\nfooter"),
        (4, "a\nfooter"),
        (None, "footer\nb"),
        (5, long_text),
    ]
    docs = with_clashing_columns(
        create_documents_df(cluster_like, rows), "N_LINES", "site", "line", "place"
    )
    cleaned = drop_boilerplate_lines(docs, ratio=0.5)
    actual = collect_by_id(cleaned)
    assert {i: row["text"] for i, row in actual.items() if i != 5} == {
        1: None,
        2: "",
        3: "",
        4: "a",
        None: "b",
    }
    assert actual[5]["text"] == long_text.replace("\nfooter", "")
    assert (actual[1]["n_lines"], actual[1]["a.b"], actual[1]["_dropped"]) == (
        0,
        "mine",
        "mine",
    )
    assert cleaned.count() == len(rows)
