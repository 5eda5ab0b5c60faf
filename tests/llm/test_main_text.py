import html
import re

from pyspark.sql import functions as F

from cohortlens.llm import jobs, main_text

MODEL = main_text.train()


def test_unseen_layouts():
    # Made-up pages.
    text = "A long line about nothing in particular, which goes on for a while and then stops. " * 2
    page = (f"<body><header>Site</header><div class=ad>{text}</div><article><h1>Tea &amp; cake</h1><p><b>One\n two<br>three"
            f"<p>{text}<p>End</article><div id=comments><p>{text}</div><form>Name</form><script>x<p></script><footer>{text}</footer>")
    assert main_text.extract([page, "", "plain <", "<nav><a>x</a></nav>"], MODEL)[0] == (
        f"Tea & cake\n\nOne two three\n\n{text.strip()}\n\nEnd")
    assert main_text.extract(["", "<nav><a href='/'>Home</a></nav>"], MODEL) == ["", ""]


def test_open_heads_and_forms_around_pages():
    # Made-up pages.
    text = "A long line about nothing in particular, which goes on for a while and then stops. " * 2
    article = f"<article><h1>Tea</h1><p>{text}</article>"
    menu = "<nav><a href='/'>Home</a></nav>"
    pages = [f"<html><head><title>x</title><body>{menu}{article}", f"<head><meta charset=utf-8><title>x</title>{menu}{article}",
             f"<head><noscript><p>Turn it on</p></noscript><title>x</title></head><body><form id=page>{menu}{article}</form></body>",
             f"<body><form>{menu}<div id=content><h1>Tea</h1><p>{text}</p></div><label>Search</label></form>",
             f"<body>{menu}<article><h1>Tea</h1><p>{text}</p><form><label>Your name</label><input></form></article>"]
    assert main_text.extract(pages, MODEL) == [f"Tea\n\n{text.strip()}"] * len(pages)


def test_pages_table(spark, sf01):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{sf01}/pages.parquet").collect()}
    rows = jobs.extract_main_text(spark, sf01).collect()
    assert len(rows) == len(pages)
    for r in rows:
        article = re.search(r"<article>(.*?)</article>", pages[r.page_id], re.S)[1]
        blocks = [" ".join(html.unescape(re.sub(r"</?b>|<br>", " ", b)).split()) for b in re.split(r"</?p>|</?h1>", article)]
        assert r.text.split() == " ".join(filter(None, blocks)).split()
        assert r.n_chars == len(r.text)


def test_null_and_empty(spark):
    rows = spark.createDataFrame([(None,), ("",)], "html string")
    assert [r.x for r in rows.select(main_text.main_text_column(F.col("html"), MODEL, spark).alias("x")).collect()] == ["", ""]
