"""Personal data and main text. All names, numbers and pages here are made up for the tests."""

import re

import numpy as np

from pressledger.llm import main_text, personal_data

STRICT = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def expected(text: str | None) -> list[tuple[str, int, int]]:
    found = []
    for kind, pattern in STRICT.items():
        for match in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", match[0])
            right = {
                "email": lambda: True,
                "ip": lambda m=match: all(int(part) <= 255 for part in m[0].split(".")),
                "card": lambda d=digits: 16 <= len(d) <= 19 and luhn(d),
                "phone": lambda d=digits: 8 <= len(d) <= 15,
            }[kind]
            if right():
                found.append((kind, *match.span()))
    return found


def test_strict_spans_match_plain_search(documents):
    texts = [
        None, "", "nothing here", "é a.b@c.de_f@g.hi.", "a@b a@b. a@b.c.", "1.2.3.4.5.6.7.8 256.1.1.1 001.02.3.255", "4111 1111 1111 1111 and 4111111111111112",
        "4111-1111-1111-1111 4111-1111-1111-1111", "call +1 (504) 555-2652 or +12 or +1234567890123456", "x" * 20000 + "@", "1" * 20000, "a@" + "b." * 9000 + "c",
    ]
    rows = {r.doc_id: r for r in personal_data.find_personal_data(documents([*enumerate(texts), (3, texts[3])])).collect()}
    for i, text in enumerate(texts):
        assert [(s["kind"], s["start"], s["end"]) for s in rows[i].base] == expected(text)
        assert {(s["kind"], s["start"], s["end"]) for s in rows[i].spans} >= set(expected(text))


def test_strict_spans_without_runs_of_digits(documents):
    texts = ["resolver 8.8.8.8", "1.2.3.4", "paid by 411 111 111 111 111 1", "4-1-1-1-1-1-1-1-1-1-1-1-1-1-1-1", "call +1 5 0 4 5 5 5 2 6 5 2", "one 1 only"]
    rows = {r.doc_id: r for r in personal_data.find_personal_data(documents(list(enumerate(texts)))).collect()}
    for i, text in enumerate(texts):
        assert [(s["kind"], s["start"], s["end"]) for s in rows[i].base] == expected(text)
    assert [len(rows[i].base) for i in range(6)] == [1, 1, 1, 1, 1, 0]


def with_check_digit(digits: str) -> str:
    return next(f"{digits}{d}" for d in range(10) if luhn(f"{digits}{d}"))


def test_the_words_before_a_candidate_decide(documents):
    """Numbers after "card" have a right check digit here, those after "order" a wrong one."""
    rng = np.random.default_rng(4)
    numbers = [with_check_digit("4" + "".join(map(str, rng.integers(0, 10, 14)))) for _ in range(400)]
    wrong = [f"{number[:-1]}{(int(number[-1]) + 5) % 10}" for number in numbers]
    rows = [*(f"paid with card {number} today" for number in numbers), *(f"see order {number} of today" for number in wrong)]
    open_ones = ["paid with card 3700 123456 12345 today", "see order 3700 123456 12345 of today"]
    found = {r.doc_id: r for r in personal_data.find_personal_data(documents(list(enumerate([*rows, *open_ones])))).collect()}
    assert [(s["kind"], s["start"], s["end"]) for s in found[800].spans] == [("card", 15, 32)] and not found[800].base
    assert not found[801].spans


def test_thresholds_count_every_match(spark, monkeypatch):
    """30,000 made-up card numbers, every other one with a wrong check digit."""
    found = "if(id % 2 = 0, '4111111111111111', '4111111111111112') as found"
    columns = ["id as row", "'card' as kind", "id > 0 as strict", "id as start", "id + 16 as end", found, "'card ' as before", "id % 2 = 0 as base", "false as touches"]
    candidates = spark.range(30_001).selectExpr(*columns)
    seen = []
    monkeypatch.setattr(personal_data, "thresholds", lambda ranked: seen.extend(ranked) or {})
    personal_data.accept(candidates)
    held_out = candidates.where("strict and pmod(xxhash64(row, end), 5) = 0")
    assert (sum(step[2] for step in seen), sum(step[3] for step in seen)) == (held_out.where("base").count(), held_out.count())


def test_of_overlapping_spans_the_first_and_those_free_of_it_stay(spark):
    spans = [(1, "card", 0, 10), (1, "phone", 5, 15), (1, "ip", 12, 20), (1, "ip", 20, 25), (2, "ip", 3, 4), (None, "ip", 3, 4)]
    kept = personal_data.without_overlaps(spark.createDataFrame(spans, "row int, kind string, start bigint, end bigint")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted((span for span in spans if span[1] != "phone"), key=str)


def test_empty_table_has_no_personal_data(documents):
    assert personal_data.find_personal_data(documents([])).count() == 0


ARTICLE = "<html><head><title>t</title></head><body><nav><a>Home</a></nav><article><header><h1>A &amp; B</h1></header><p>First  <b>bold</b>line<p>Second<br>line<div class='comments'>Nice!</div></article><footer>(c)</footer></body>"
PLAIN = "<body><div>Welcome to the site</div><div>{}</div><div>All rights kept</div></body>"


def test_main_text_of_declared_and_undeclared_articles(spark):
    pages = [
        (1, "http://a.example/x/1", ARTICLE), (2, "http://a.example/x/2", ARTICLE), (3, None, None), (4, "http://a.example/x/4", "<p>cut off &am"),
        (5, "http://b.example/n/1", PLAIN.format("The first page tells a story of its own")), (6, "http://www.b.example/n/2?q=1", PLAIN.format("The second page tells quite another one")), (7, "http://c.example/n/3", PLAIN.format("Alone")),
    ]
    found = {r.page_id: r.text for r in main_text.main_text(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()}
    assert found == {
        1: "A & B First boldline Second line", 2: "A & B First boldline Second line", 3: "", 4: "cut off &am",
        5: "The first page tells a story of its own", 6: "The second page tells quite another one", 7: "Welcome to the site Alone All rights kept",
    }


def test_common_lines_are_a_longest_common_subsequence():
    rng = np.random.default_rng(3)
    for _ in range(200):
        page, other = (rng.integers(0, 6, rng.integers(0, 14)) for _ in range(2))
        longest = np.zeros((len(page) + 1, len(other) + 1), int)
        for i, a in enumerate(page, 1):
            for j, b in enumerate(other, 1):
                longest[i, j] = longest[i - 1, j - 1] + 1 if a == b else max(longest[i - 1, j], longest[i, j - 1])
        shared = page[main_text.common_lines(page, other)].tolist()
        rest = iter(other.tolist())
        assert len(shared) == longest[-1, -1] and all(line in rest for line in shared)


def test_a_menu_goes_from_short_pages_and_between_copies(spark):
    menu = "".join(f"<div>Menu entry {i}</div>" for i in range(12))

    def page(story: str) -> str:
        return f"<body>{menu}<p>{story} begins with this sentence.</p><p>{story} ends with another one.</p></body>"

    stories = ["Apple", "Bread", "Cloud", *["Daisy"] * 12, "Eagle"]
    rows = [(i, f"http://a.example/{i:02d}", page(story)) for i, story in enumerate(stories)]
    found = {r.page_id: r.text for r in main_text.main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert found == {i: f"{story} begins with this sentence. {story} ends with another one." for i, story in enumerate(stories)}


def test_declared_articles_are_compared_with_their_neighbours(spark):
    def page(story: str, quote: str = "") -> str:
        return f"<body><div>Open until nine today</div><article><p>{story} begins with this sentence.</p>{quote}<p>Read more of our stories</p></article></body>"

    quote = "<p>All that glitters is not gold.</p>"
    rows = [(i, f"http://a.example/{i}", page(story, quote if i in (1, 2) else "")) for i, story in enumerate(["Apple", "Bread", "Cloud", "Daisy"])]
    rows.append((4, "http://a.example/4", "<body><div>Open until nine today</div><p>Eagle begins with this sentence.</p><p>Read more of our stories</p></body>"))
    found = {r.page_id: r.text for r in main_text.main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert found == {
        0: "Apple begins with this sentence.", 1: "Bread begins with this sentence. All that glitters is not gold.",
        2: "Cloud begins with this sentence. All that glitters is not gold.", 3: "Daisy begins with this sentence.", 4: "Eagle begins with this sentence.",
    }


def test_pages_at_the_ends_of_blocks_have_all_neighbours(spark, monkeypatch):
    rows = [(i, f"http://a.example/{i:02d}", f"<article><p>Story number {i} is told in this sentence.</p><p>Read more</p></article>") for i in range(40)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    monkeypatch.setattr(main_text, "BLOCK", 9)
    assert {r.page_id: r.text for r in main_text.main_text(pages).collect()} == {i: f"Story number {i} is told in this sentence." for i in range(40)}


def test_no_pages(spark):
    assert main_text.main_text(spark.createDataFrame([], "page_id bigint, url string, html string")).count() == 0
