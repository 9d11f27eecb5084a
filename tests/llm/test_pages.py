"""Main texts, URL verdicts and chat lines on small made-up rows."""

import json

from wikistow.llm import chat, main_text, url_filter

WORDS = "The river runs past the old mill and on to the sea."
# Made-up pages: (html, main text).
PAGES = [
    (f"<html><head><title>T</title></head><body><nav><a href=/>Home page</a></nav><article><h1>A &amp; B</h1>"
     f"<p>{WORDS}<br><p>x\n  <b>y</b>z</article><footer>bye now</footer>", f"A & B\n{WORDS}\nx yz"),
    (f"<body><div class='site-header'><a>One</a> <a>Two</a></div><div id=content><p>{WORDS}</p><p>{WORDS}</p></div>"
     f"<div class='comments'><p>{WORDS}</p></div><script>var t='</p>'</script>", f"{WORDS}\n{WORDS}"),
    ("<main><form>Your name</form><aside>Side</aside><p>Short.</p><div class='ad'>Buy</div></main>", "Short."),
    (f"<div class='banner'><article class='post'><p>{WORDS}</p></article><article class='comment'><p>No!</p></article>"
     f"</div>", WORDS),
    (f"<div class='page has-sidebar'><p>{WORDS}</p><div class='left sidebar'><p>{WORDS}</p></div></div>", WORDS),
    (f"<article><h1 id=social-impact>Impact</h1><p>{WORDS}<h2 id='related-work'>Work</h2><section id=search-methods><p>{WORDS}"
     f"</section><div class='share-buttons'>Share!</div><p class=notice>Note!<p>{WORDS}<ul><li class=ad>Buy!<li>One</ul></article>",
     f"Impact\n{WORDS}\nWork\n{WORDS}\n{WORDS}\nOne"),
    (f"<div><h2 id=search>Search</h2><p id=notice>{WORDS}<p>{WORDS}</div>", f"Search\n{WORDS}\n{WORDS}"),
    ("<p>" + "long " * 20000, ("long " * 20000).strip()),
    ("", ""), (None, ""), ("<nav>Menu</nav>", ""),
]


def test_main_text(spark):
    rows = [(i, f"http://x.test/{i}", html, i) for i, (html, _) in enumerate(PAGES)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    got = {r.page_id: r.text for r in main_text.page_texts(pages).collect()}
    assert got == {i: text for i, (_, text) in enumerate(PAGES)}
    assert main_text.page_texts(pages.limit(0)).count() == 0


def test_links_at_the_borders_of_an_article_stay(spark):
    words, tags = main_text.fit_weights(spark.createDataFrame([(html,) for html, _ in PAGES], "html string"))
    assert words.get("a", main_text.LINK_WORD) < 0
    html = (f"<nav><a>Home</a> <a>News</a></nav><main><article><p><a href=x>All about the river and the old mill</a><p>{WORDS}"
            f"<x-{'y' * 60}>{WORDS}</x-{'y' * 60}><ul><li><a>First of the links</a><li><a>Second of the links</a></ul></article>"
            f"<div><a>Read</a> <a>next</a></div></main><footer><a>Terms</a></footer>")
    assert main_text.main_text(html, words, tags).split("\n") == [
        "All about the river and the old mill", WORDS, WORDS, "First of the links", "Second of the links"]


URLS = [
    ("http://EXAMPLE.org/es/1?x#y", "example.org", "/es/1", "example.org/es/", "block"),
    ("https://www.example.org/en/17", "www.example.org", "/en/17", "example.org/en/1", "block"),
    ("https://notexample.org/es/1", "notexample.org", "/es/1", "org/", "allow"),
    ("http://a.com/fr/casino", "a.com", "/fr/casino", "com/fr/", "allow"),
    ("http://casino.net", "casino.net", "", None, "block"),
    ("http://occasions.net/casinoesque", "occasions.net", "/casinoesque", None, "allow"),
    ("http://occasions.net/casinos", "occasions.net", "/casinos", None, "block"),
    ("http://ads-track.net/1", "ads-track.net", "/1", None, "block"),
    ("http://adserver.net/x", "adserver.net", "/x", None, "block"),
    ("http://farm.net/farms", "farm.net", "/farms", None, "allow"),
    ("http://rail.net/track/9?utm_source=a", "rail.net", "/track/9", None, "allow"),
    ("http://free.net/free-free", "free.net", "/free-free", None, "allow"),
    ("http://free.net/bets", "free.net", "/bets", None, "block"),
    ("no url", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_url_verdicts(spark):
    pages = spark.createDataFrame([(i, u[0]) for i, u in enumerate(URLS)], "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages).collect()}
    assert got == {i: u[1:] for i, u in enumerate(URLS)}


def test_chat_lines(spark):
    tools = {"add": {"type": "object", "required": ["a"], "properties": {"a": {"type": "integer"}}}}
    # Made-up messages: the result of call x is stored before its call.
    rows = [(1, 0, "tool", "3", "x", None, None), (1, 1, "user", "hi", None, None, None),
            (1, 2, "assistant", None, "x", "add", '{"b": [1, 2], "a": 1}'), (1, 3, "assistant", "", "y", "add", '{"a": "1"}'),
            (1, 4, "tool", "?", "z", None, None), (2, 0, "assistant", "", "x", "add", "{"), (None, None, None, None, None, None, None)]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, call_id string, tool string, arguments string")
    got = sorted(chat.chat_lines(df, tools).collect(), key=lambda r: (r.conv_id or 0, r.turn or 0, r.step))
    assert [(r.conv_id, r.turn, r.step, r.problem) for r in got[1:]] == [
        (1, 1, 0, None), (1, 2, 0, None), (1, 2, 1, None), (1, 3, 0, "arguments.a: not of type integer"),
        (1, 4, 2, "result without a call"), (2, 0, 0, "arguments: not JSON")]
    assert got[2].line == ('{"content":"","role":"assistant","tool_call":'
                           '{"arguments":{"a":1,"b":[1,2]},"id":"x","name":"add"}}')
    assert all(chat.canonical_json(json.loads(r.line)) == r.line for r in got)


def test_results_follow_their_own_calls(spark):
    # Made-up messages: one turn makes three calls, and call b has two results.
    rows = [(1, 2, "assistant", "", c, "add", "{}") for c in "cab"] + [(1, 3, "tool", t, t[0], None, None) for t in ("b2", "c1", "a1", "b1")]
    rows.append((1, 2, "assistant", "Let me see.", None, None, None))
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, call_id string, tool string, arguments string")
    lines = [json.loads(r.line) for r in chat.chat_lines(df.repartition(3), {"add": {}}).collect()]
    assert [x["content"] or x["tool_call"]["id"] for x in lines] == ["Let me see.", "a", "a1", "b", "b1", "b2", "c", "c1"]


CHAINED = "conv_id long, turn int, role string, text string, call_id string, tool string, arguments string, waits_for string"


def test_calls_follow_the_results_they_wait_for(spark):
    # Made-up calls: c99 is logged first and waits for c98, and so on down to c0; each has a result.
    rows = [(1, 99 - i, "assistant", "", f"c{i}", "add", "{}", f"c{i - 1}" if i else "none such") for i in range(100)]
    rows += [(1, 0, "tool", "", f"c{i}", None, None, None) for i in range(100)]
    # A circle of two with a third call behind it, one that waits for itself, and one in another conversation.
    waits = [("a", "b"), ("b", "a"), ("c", "b"), ("d", "d"), ("e", None), ("f", "e"), ("g", "e")]
    rows += [(2, i, "assistant", "", c, "add", "{}", w) for i, (c, w) in enumerate(waits)]
    rows += [(3, 7, "assistant", "", "a", "add", "{}", "e"), (None, 1, "assistant", "", "a", "add", "{}", "a")]
    got = chat.chat_lines(spark.createDataFrame(rows, CHAINED).repartition(5), {"add": {}}).collect()
    assert [(r.call_id, r.depth, r.step) for r in got if r.conv_id == 1] == [(f"c{i}", i, s) for i in range(100) for s in (0, 1)]
    circle, alone = "calls wait for each other", "call without a result"
    assert [(r.turn, r.call_id, r.depth, r.problem) for r in got if r.conv_id == 2] == [
        (0, "a", 0, circle), (1, "b", 0, circle), (2, "c", 0, circle), (3, "d", 0, circle),
        (4, "e", 0, alone), (5, "f", 1, alone), (6, "g", 1, alone)]
    assert [(r.turn, r.depth) for r in got if r.conv_id == 3] == [(7, 0)]
    assert len(got) == len(rows)
    assert chat.chat_lines(spark.createDataFrame([], CHAINED), {}).collect() == []


def test_arguments_that_cannot_be_written(spark):
    # Made-up calls: a number out of range, half a surrogate pair, deep nesting, and a schema with two types.
    tools = {"set": {"type": "object", "properties": {"n": {"type": ["integer", "null"]}}}}
    arguments = ['{"n":1e999}', '{"m":"\\ud800"}', "[" * 100000, '{"n":null}', '{"n":"x"}', None]
    rows = [(1, i, "assistant", "", str(i), "set", a) for i, a in enumerate(arguments)]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, call_id string, tool string, arguments string")
    got = chat.chat_lines(df, tools).collect()
    assert [r.problem for r in got] == ["arguments: not JSON"] * 3 + [
        "call without a result", "arguments.n: not of type integer or null", "arguments: not JSON"]
    assert json.loads(got[0].line)["tool_call"]["arguments"] == arguments[0]
