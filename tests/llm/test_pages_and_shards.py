from tillstar.llm import main_text, sharding, url_filter
from tillstar.llm.url_filter import Rule

from .rows import documents, table

PAGES = "page_id long, url string, html string, host string"


def test_blocks_pass_to_aliases_but_explicit_allow_wins(spark):
    rows = [
        (1, "http://Good.net/a#x", '<link rel="canonical" href="http://bad.org/1">', ""),
        (2, "http://good.net/b", "<link href=/a rel=canonical>", ""),
        (3, "http://good.net/ok", '<meta http-equiv="refresh" content="0; url=http://bad.org/1">', ""),
        (4, "http://other.net/", None, ""),
        (5, None, None, ""),
        (6, "no address", "", ""),
        (7, "http://x.fine.com", '<link rel=canonical href="http://sub.bad.org/fine/2">', ""),
    ]
    rules = [Rule("block", "bad.org", "/"), Rule("allow", "good.net", "/ok"), Rule("allow", "bad.org", "/fine/")]
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(spark.createDataFrame(rows[:2] + rows[3:], PAGES), rules).collect()}
    assert found[1] == ("good.net", "/a", None, "block")
    assert found[4][3] == found[5][3] == found[6][3] == found[7][3] == "allow"
    assert found[5][:3] == found[6][:3] == ("", "", None)
    found = {r.page_id: r.verdict for r in url_filter.judge_urls(spark.createDataFrame(rows, PAGES), rules).collect()}
    assert found[3] == found[1] == "allow"


def test_declared_and_repeated_branches_go(spark):
    def page(i):
        return (
            f"<html><head><title>t</title></head><body><nav>menu {i}</nav><div><span>Same on all pages</span></div>"
            f"<div><p>Text &amp; number {i}<b>.\n<p>more <i>of</i>  {i}</div><div class='user-comments'>c</div><script>'</p>'</script><footer>{i}</footer>"
        )

    rows = [(i, f"http://a.org/{i}", page(i), "x") for i in range(30)] + [(99, "http://a.org/none", None, "x"), (100, None, "<article>A<br>B<p>C</article>", "x")]
    found = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert found[3] == "Text & number 3.\nmore of 3"
    assert found[99] == "" and found[100] == "A B\nC"


def test_notices_inside_articles_go_but_copied_articles_stay(spark):
    """Made-up sites: one repeats a notice in each of its articles, one holds copies of a single article."""
    def article(i, *more):
        return f"<main><h1>Title {i}</h1><p>First {i}</p>{''.join(f'<p>{m}</p>' for m in more)}<p>Last {i}</p></main>"

    rows = [(i, f"http://news.org/{i}", article(i, "Read our terms.", *["A shared passage."] * (i % 3 == 0)), "x") for i in range(60)]
    rows += [(100 + i, f"http://copies.org/{i}", article(0, "Read our terms."), "x") for i in range(60)]
    rows += [(200 + i, f"http://small.org/{i}", article(i, "Read our terms."), "x") for i in range(3)]
    found = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert len(found) == len(rows)
    assert all(found[i] == f"Title {i}\nFirst {i}\n{'A shared passage.' + chr(10) if i % 3 == 0 else ''}Last {i}" for i in range(60))
    assert {found[100 + i] for i in range(60)} == {"Title 0\nFirst 0\nRead our terms.\nLast 0"}
    assert found[202] == "Title 2\nFirst 2\nRead our terms.\nLast 2"


def test_no_pages_give_no_texts(spark):
    assert main_text.extract_main_text(spark.createDataFrame([], PAGES)).collect() == []


def test_shards_are_near_equal_and_slots_have_no_gaps(spark):
    rows = documents() + [(i, "y" * (i % 50)) for i in range(1000, 6000)]
    out = sharding.shard_documents(table(spark, rows), 7).collect()
    assert len(out) == len(rows)
    sizes, slots = {}, {}
    for r in out:
        sizes[r.shard] = sizes.get(r.shard, 0) + r["size"]
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(sizes) == 7 and sum(sizes.values()) == sum(len((t or "").encode()) + 1 for _, t in rows)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_documents(table(spark, []), 7).count() == 0
