"""Personal data in texts that are awkward for pattern matching. All texts are made up for the tests."""

from __future__ import annotations

import pytest

from sellerscope.llm.surrogates import replace_personal_data

SCHEMA = "doc_id long, text string, row string, new string, type string"


@pytest.fixture(scope="module")
def replaced(spark):
    texts = {
        1: "mail a@b" + ".c" * 50_000,
        2: "mail a@b" + ".cc" * 35_000 + " end",
        3: "Dr " * 20_000 + "Smith",
        4: "+1 " * 30_000,
        5: "Mr John Smith wrote to jane.doe@mail.example",
        6: "1234 " * 20_000,
        7: "x@" * 50_000,
    }
    rows = [(k, text, "kept", "kept too", None) for k, text in texts.items()]
    found = replace_personal_data(spark.createDataFrame([*rows, rows[4]], SCHEMA), "a key for tests")
    assert found.columns == ["doc_id", "row", "new", "type", "text", "n_replaced"]
    return texts, sorted(found.collect(), key=lambda r: r.doc_id)


def test_every_text_survives(replaced):
    texts, found = replaced
    assert [r.doc_id for r in found] == [1, 2, 3, 4, 5, 5, 6, 7]
    assert all((r.row, r.new, r.type) == ("kept", "kept too", None) for r in found)
    by_id = {r.doc_id: r for r in found}
    assert by_id[1].text == texts[1] and by_id[7].text == texts[7]
    assert by_id[2].n_replaced == 1 and by_id[2].text.startswith("mail ") and by_id[2].text.endswith(".cc end") and by_id[2].text != texts[2]
    assert by_id[3].text.startswith("Dr " * 20_000) and "Smith" not in by_id[3].text


def test_repeated_rows_get_the_same_text(replaced):
    first, second = [r.text for r in replaced[1] if r.doc_id == 5]
    assert first == second and "Smith" not in first and "jane.doe" not in first and first.startswith("Mr ")
