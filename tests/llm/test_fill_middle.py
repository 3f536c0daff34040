"""Fill-in-the-middle texts against plain string slicing, and back; all texts are made up."""

import hashlib

from dropgrid.llm.fill_middle import FillMiddle, exchange, fill_middle, restore

TEXTS = ["", None, "a", "é日本 text", "ends with <", "<P", "has <M> inside", "two\nlines " * 30, "x" * 1_000_000]


def sliced(doc_id: int | None, text: str) -> tuple:
    """Form and output by slicing the text."""
    digits = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, c, d = (int(digits[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or "<M>" in text or c % 100 >= 90:
        return "plain", text
    first, second = sorted((a % (len(text) + 1), b % (len(text) + 1)))
    prefix, middle, suffix = "<P>" + text[:first], "<M>" + text[first:second], "<S>" + text[second:]
    return ("spm", suffix + prefix + middle) if d % 100 < 20 else ("psm", prefix + suffix + middle)


def test_blocks_change_places():
    buffer = bytearray(b"..abcde.")
    exchange(buffer, 2, 4, 7)
    assert buffer == b"..cdeab."


def test_every_form_and_back(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "extra") for i in range(300)] + [(None, "no id", "extra"), (2, "a", "extra")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string").repartition(3)
    found = restore(fill_middle(docs)).collect()
    assert len(found) == len(rows) and {r.form for r in found} == {"plain", "psm", "spm"}
    texts = {i: text or "" for i, text, _ in rows}
    for r in found:
        assert (r.form, r.output) == sliced(r.doc_id, texts[r.doc_id])
        assert r.restored == texts[r.doc_id] and r.n == len(texts[r.doc_id])
        assert (r.prefix_chars is None) == (r.form == "plain")


def test_shares_of_forms():
    how = FillMiddle(plain=50, suffix_first=100)
    forms = [how.transform(i, "some text")[1] for i in range(2000)]
    assert set(forms) == {"plain", "spm"} and 900 < forms.count("plain") < 1100


def test_no_documents(spark):
    assert fill_middle(spark.createDataFrame([], "doc_id long, text string")).collect() == []
