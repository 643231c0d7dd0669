"""Quality rules, personal data, languages and url rules on made-up rows."""

from __future__ import annotations

import random
import re

import pytest
from odd_rows import TEXTS, documents, empty

from custvalue.llm import language_id, line_quality, personal_data, url_filter

PROSE = "Every morning the old baker opens his shop and greets the people who pass by on their way to work."


def test_lines_and_documents_that_fail():
    draw = random.Random(7)
    sentences = (" ".join(f"word{draw.randrange(5_000)}" for _ in range(12)) + "." for _ in range(8))
    good = "\n".join([PROSE, *sentences])
    menu = "Home | News | Sport | Weather | Contact"
    assert line_quality.judge(good.encode())[-2:] == (True, good)
    assert line_quality.judge(f"{menu}\n{good}\nRead more".encode())[-2:] == (True, good)
    assert not line_quality.judge(("\n".join([menu + str(i) for i in range(60)] + [PROSE])).encode())[-2]
    assert not line_quality.judge(re.sub(" ", "### ", good).encode())[-2]
    assert not line_quality.judge(PROSE.encode())[-2]


def test_long_menus_and_notices_fail_but_long_prose_passes():
    # Made-up lines of several hundred words.
    menu = " | ".join(f"Page{i}" for i in range(300))
    wide_menu = " > ".join(f"All about page{i}" for i in range(150))
    notice = " ".join(
        f"Part {i} of this text may not be copied without written permission, and its owner gives no warranty."
        for i in range(20)
    )
    prose = " ".join(f"On day {i} the baker opened his shop early and sold bread to {i} people." for i in range(30))
    for line in (menu, wide_menu, f"All rights reserved. {notice}"):
        assert len(line.split()) > 300 and line_quality.line_fails(line.encode())
        assert not line_quality.judge(f"{line}\n{PROSE}".encode())[-2]
    short = "The council said that its new privacy policy would be read out in the town hall."
    assert line_quality.line_fails(b"All rights reserved. No part may be copied without permission.")
    assert not line_quality.line_fails(short.encode()) and not line_quality.line_fails(f"{short} {PROSE}".encode())
    for line in (prose, f"{prose} Then he wrote a privacy policy.", f"Home | News | Sport | {prose}"):
        assert len(line.split()) > 300 and not line_quality.line_fails(line.encode())


def test_measures_match_their_definitions(spark):
    rows = line_quality.clean_lines(documents(spark)).where("doc_id is not null").collect()
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert row.n_words == len(words) and row.word_chars == sum(map(len, words))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text)) and row.n_repeat_words == len(covered)
        assert row.kept is False or len(words) >= 50
    assert line_quality.clean_lines(empty(spark)).count() == 0


def test_personal_data_is_found_and_redacted(spark):
    # Made-up addresses and numbers; the last card number fails its check.
    texts = [
        "😀 mail a.b@mail.example.com, a@b.c_d@e.f or call +1 (555) 555-0100 now",
        "host 10.0.0.256 is not 10.0.0.25; card 4111 1111 1111 1111 is, 4111 1111 1111 1112 is not",
        "signed Dr Anna Example on page 3",
        "Nothing here. The End Of It",
        "a" * 100_000 + "@" + "b." * 20_000 + "c",
    ]
    rows = {r.doc_id: r for r in personal_data.personal_spans(documents(spark, texts)).collect()}
    found = {i: [(s.kind, texts[i][s.start : s.end]) for s in rows[i].spans if s.base] for i in range(len(texts))}
    assert found[0] == [("email", "a.b@mail.example.com"), ("email", "a@b.c"), ("email", "_d@e.f"), ("phone", "+1 (555) 555-0100")]
    assert found[1] == [("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111")]
    assert found[3] == [] and rows[3].spans == [] and found[4] == [("email", texts[4])]
    clean = {r.doc_id: r.text for r in personal_data.redact(documents(spark, texts)).collect()}
    assert clean[0] == "😀 mail <email>, <email><email> or call <phone> now"
    assert clean[3] == texts[3] and clean[4] == "<email>"
    assert personal_data.redact(documents(spark)).count() == len(TEXTS) + 3
    assert personal_data.personal_spans(empty(spark)).count() == 0


def plain_base_spans(text: str) -> list[tuple]:
    """The base kinds by plain patterns, one after the other."""
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def valid(kind: str, match: str) -> bool:
        digits = re.sub("[^0-9]", "", match)
        doubled = [int(d) * (1 + at % 2) for at, d in enumerate(reversed(digits))]
        return {
            "email": True,
            "ip": kind != "ip" or all(int(part) <= 255 for part in match.split(".")),
            "card": 12 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0,
            "phone": 9 <= len(digits) <= 15,
        }[kind]

    return sorted(
        (m.start(), kinds, m.end())
        for kinds, (kind, pattern) in enumerate(patterns.items())
        for m in re.finditer(pattern, text)
        if valid(kind, m[0])
    )


def test_base_spans_match_plain_patterns(spark):
    # Made-up runs of the characters that the patterns are sensitive to.
    draw = random.Random(5)
    parts = ["4111 1111 1111 1111", "10.0.0.1", "+44 20 7946 0000", "a@b.c", ".", "@", " ", "-", "7", "256", "+", "x", "\n", "é", "("]
    texts = ["".join(draw.choices(parts, k=30)) for _ in range(300)]
    rows = personal_data.personal_spans(documents(spark, texts)).where("doc_id is not null").collect()
    for row in rows:
        assert [(s.start, s.rank, s.end) for s in row.spans if s.base] == plain_base_spans(texts[row.doc_id])


def test_secrets_are_told_from_other_digests(spark):
    # Made-up tokens and checksums.
    draw = random.Random(3)
    digests = ["".join(draw.choices("0123456789abcdef", k=40)) for _ in range(80)]
    texts = [f'{PROSE} {("token =", "commit")[i % 2]} "{digest}" and so on' for i, digest in enumerate(digests)]
    table = documents(spark, texts).selectExpr("*", "'mine' AS spans")
    clean = {r.doc_id: r for r in personal_data.redact(table).where("doc_id is not null").collect()}
    for i, text in enumerate(texts):
        assert clean[i].text == (text if i % 2 else text.replace(digests[i], "<secret>")) and clean[i].spans == "mine"


def test_reliable_labelers_decide():
    likely = personal_data.estimate({(1, 1, 1): 80, (1, 0, 1): 40, (-1, 0, 0): 90, (-1, -1, 0): 60, (1, 0, 0): 20})
    assert likely[1, 1, 1] > 0.95 and likely[-1, -1, 0] < 0.05


def test_languages_of_held_out_texts(spark):
    # Made-up sentences from frequent words of each language.
    words = {
        "en": "the and of that with this have from they which would there their what about people",
        "de": "der und nicht mit eine sich auch werden für können über wenn schon immer haben wird",
        "fr": "les des une pour dans qui sur avec plus par nous cette être fait leurs même aussi",
        "es": "los una para con que por más como pero sus este cuando muy sobre también hasta donde",
    }
    draw = random.Random(1)
    rows = [(i, " ".join(draw.choices(words[lang].split(), k=25)), lang) for i, lang in enumerate(list(words) * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.learn_languages(docs.where("doc_id < 160"))
    found = {r.doc_id: r for r in language_id.identify_languages(docs, model).collect()}
    assert sum(found[i].lang_pred == lang for i, _, lang in rows[160:]) >= 78
    assert all(0 <= r.score <= 1 for r in found.values())
    odd = {r.doc_id: r.lang_pred for r in language_id.identify_languages(documents(spark), model).collect()}
    assert [odd[i] for i in range(3)] == ["und"] * 3 and odd[5] == "en"
    kept = language_id.keep_identified(documents(spark), model)
    assert kept.columns == documents(spark).columns and kept.where("trim(text) = ''").count() == 0
    untrained = language_id.learn_languages(empty(spark))
    assert {r.lang_pred for r in language_id.identify_languages(docs, untrained).collect()} == {"und"}
    with pytest.raises(ValueError, match="no row had"):
        language_id.keep_identified(docs, untrained)
    assert language_id.keep_identified(empty(spark), untrained).count() == 0
    three = language_id.learn_languages(docs.where("doc_id < 160 and lang <> 'es'"))
    stay = {r.doc_id for r in language_id.keep_identified(docs.where("doc_id >= 160"), three).collect()}
    assert stay == {i for i, _, lang in rows[160:] if lang != "es"}


def test_longest_url_rule_wins(spark):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}
    expected = {
        "http://a.WWW.example.com/en/1?x=/": ("a.www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "https://shop.example.com/en/": ("shop.example.com", "/en/", "example.com/en/", "block"),
        "https://myexample.com/en/#top": ("myexample.com", "/en/", "com/", "allow"),
        "http://b.net/es": ("b.net", "/es", None, "allow"),
        "http://b.net/es/1": ("b.net", "/es/1", "net/es/", "block"),
        "http://c.com?x": ("c.com", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, url, "mine") for i, url in enumerate(expected)], "page_id long, url string, rule string")
    rows = sorted(url_filter.judge_urls(pages, rules).collect())
    assert [tuple(row)[1:] for row in rows] == list(expected.values())
    assert url_filter.judge_urls(pages.where("false"), rules).count() == 0
    assert {r.verdict for r in url_filter.judge_urls(pages, {}, default="block").collect()} == {"block"}
