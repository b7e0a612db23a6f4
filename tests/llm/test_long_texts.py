"""Texts with very many matches are searched in time that grows with their length."""

import re
import time

from courtside.llm import personal_data, secrets


def test_many_addresses_in_one_text(spark):
    text = "".join(f"a{i}@example.com, " for i in range(100_000))
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    start = time.monotonic()
    found = {r["doc_id"]: r["entities"] for r in personal_data.find_entities(docs).collect()}
    assert time.monotonic() - start < 60
    assert [(e["start"], e["stop"]) for e in found[1]] == [m.span() for m in re.finditer(r"a\d+@example\.com", text)]
    assert found[2] == []


def test_long_runs_before_an_address():
    start = time.process_time()
    assert secrets.secret_spans("a." * 200_000 + "=") == []
    assert time.process_time() - start < 20


def test_weak_parts_inside_a_long_assignment_are_listed_once():
    # A made-up assignment that holds four made-up hexadecimal keys and an address part.
    value = "/".join(["0123456789abcdef01234567"] * 4) + "/user=someone"
    found = secrets.secret_spans(f"login: somebody password={value}")
    assert [kind for kind, *_ in found] == ["identifier", "assign", "hex", "hex", "hex", "hex"]
