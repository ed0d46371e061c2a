"""Pages whose markup misleads, and credentials in long runs. All pages, keys and tokens are made up for these tests."""

from __future__ import annotations

import random

import pytest

from orderlens.llm import page_text, secret_scan

ARTICLE = "<h1>Title</h1><p>First part of the story.</p><p>Second part of the story.</p>"
TEXT = "Title\nFirst part of the story.\nSecond part of the story."


@pytest.mark.parametrize("page", [
    f"<form id=page><nav>Home</nav><article>{ARTICLE}</article><input name=q></form>",
    f"<form><div>{ARTICLE}</div></form>",
    f"<main><div class='text-widget'><article>{ARTICLE}</article></div></main>",
    f"<div class='sidebar-layout'><main>{ARTICLE}</main><div class=sidebar>Links</div></div>",
    f"<article>{ARTICLE}</article><div class=comments><article>One reader says</article><article>Another one says {'so ' * 99}</article></div>",
    f"<div class=banner><h1>Our site</h1></div><article>{ARTICLE}</article><form><p>Write to us</p></form>",
    f"<aside><h1>Old story</h1>{'old ' * 99}</aside><article>{ARTICLE}</article>",
])
def test_marks_are_hints_only(page):
    assert page_text.main_text(f"<html><body>{page}</body></html>", None) == TEXT


def test_headings_that_all_articles_have(spark):
    def page(k):
        return (f"<html><body><article><h1>Cake {k}</h1><h2>Ingredients</h2><p>Flour and {k} eggs</p><p>Print this page</p>"
                f"<h2>More cakes</h2></article><div><h2>Newest</h2>Cake {k + 1}</div></body></html>")

    pages = spark.createDataFrame([(k, "http://cakes.example/", page(k)) for k in range(12)], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in page_text.extract_main_text(pages).collect()}
    assert found == {k: f"Cake {k}\nIngredients\nFlour and {k} eggs" for k in range(12)}


def test_secrets_equal_a_scan_from_left_to_right():
    rng, automaton = random.Random(3), secret_scan.keyword_automaton()
    pieces = ["eyJ", "eyJhIjoxfQ", "EYJ", ".", ".", "a-", " ", "token", "=", "AKIA", "Q" * 9, "0af1" * 3, "-----BEGIN PRIVATE KEY-----",
              "-----END PRIVATE KEY-----", "\n", "api_key: ", "é"]
    kinds = set()
    for _ in range(4000):
        text = "".join(rng.choices(pieces, k=rng.randrange(30)))
        expected = [(m.start(), m.end(), "hex") for m in secret_scan.HEX.finditer(text)]
        for kind, (pattern, accepted) in secret_scan.ANCHORED.items():
            expected += [(m.start(), m.end(), kind) for m in pattern.finditer(text) if accepted(m)]
        found = secret_scan.find_secrets(text, automaton)
        assert sorted(found) == sorted(expected)
        kinds |= {kind for _, _, kind in found}
    assert kinds >= {"assign", "access", "hex", "web_token", "private_key"}


def test_long_runs_and_checksums():
    automaton = secret_scan.keyword_automaton()
    assert secret_scan.find_secrets("eyJ" * 500_000, automaton) == []
    body = "a1B2" * 7 + "xy"
    right = f"ghp_{body}{secret_scan.crc_in_base62(body)}"
    assert secret_scan.find_secrets(f"{right} {right[:-1]}!", automaton) == [(0, 40, "checksum_token")]
    assert secret_scan.find_secrets("-----BEGIN PRIVATE KEY-----\n \n-----END PRIVATE KEY-----", automaton) == []
